"""Jobs that build individual dashboard reports or publish them together in a daily refresh."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from beatcast.models.base import CountModel
from beatcast.models.search import ChosenModel
from beatcast.models.seasonal import SeasonalRegressor
from beatcast.models.storage import has_model, load_model
from beatcast.operators.cleaning import is_complete, has_district_and_day
from beatcast.operators.series import (
    daily_counts,
    union_with_label,
    weekly_counts,
    roll_up_to_weeks,
)
from beatcast.plans import ingest, tuning
from beatcast.plans.defaults import LISTED_DISTRICTS, OUTSIDE_DISTRICT, RUN_DATE
from beatcast.plans.inputs import load_feed_counts, read_boundaries, read_history
from beatcast.reports import dashboard, forecast
from beatcast.sources.boundaries import boundary_features
from beatcast.sources.portal_http import HttpPortal
from beatcast.sources.sinks import write_dataset
from beatcast.sources.tables import read_required, read_table, read_tables
from beatcast.workspace import map_concurrently, materialize, resolve_output_dir

# Maps report names to builder functions. Building is deferred because it may trigger Spark jobs.
type Reports = Mapping[str, Callable[[], DataFrame]]


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
    outside_district: str = OUTSIDE_DISTRICT,
) -> DataFrame:
    """Recompute and overwrite all six published reports, and return their row counts.

    The forecast model is retrained unless a saved model is provided. Inputs are validated before anything is written,
    and an interrupted run is safe to retry.
    """
    feed = read_required(
        spark, data_dir, "incident_feed", list(dashboard.DISPLAY_NAMES)
    )
    boundaries = read_boundaries(spark, data_dir, None)
    if model_dir:
        model_or_history = load_model(spark, model_dir)
    else:
        model_or_history = read_required(
            spark, data_dir, "incident_history", forecast.SERIES_INPUTS
        )
    reports = _build_daily_reports(
        feed, _count(feed), boundaries, model_or_history, run_date, outside_district
    )
    return _count_report_rows(
        _publish_reports(
            spark, reports, resolve_output_dir(spark, output_dir, "daily_refresh")
        )
    )


def daily_refresh_from_raw(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    portal: HttpPortal | None = None,
    history_dir: str | None = None,
    boundaries_dir: str | None = None,
    outside_district: str = OUTSIDE_DISTRICT,
) -> DataFrame:
    """Publish the six daily reports using portal responses as the feed and CSV snapshots as the history.

    If ``portal`` is provided, responses are fetched in one resumable scan per run date. If the scan is incomplete, the
    job fails and leaves the existing reports intact. No input tables are needed if CSV and GeoJSON directories are
    also provided. Ingested and quarantined records are stored under ``loaded``.
    """
    folder = resolve_output_dir(spark, output_dir, "raw_refresh")
    boundaries = read_boundaries(spark, data_dir, boundaries_dir)
    if portal:
        feed = ingest.portal_live_scan(
            spark, data_dir, f"{folder}/loaded/scan-{run_date}", portal
        )
    else:
        feed = ingest.portal_page_ingest(spark, data_dir, f"{folder}/loaded")
    history = ingest.snapshot_load(spark, data_dir, f"{folder}/loaded", history_dir)
    reports = _build_daily_reports(
        feed, _count(feed), boundaries, history, run_date, outside_district
    )
    return _count_report_rows(_publish_reports(spark, reports, folder))


def chosen_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
    history_dir: str | None = None,
    legacy_dir: str | None = None,
    boundaries_dir: str | None = None,
    outside_district: str = OUTSIDE_DISTRICT,
    listed_districts: Sequence[str] = LISTED_DISTRICTS,
) -> DataFrame:
    """Run the daily refresh with the selected model and return its estimates by district and day.

    ``model_dir`` points to the ``chosen`` model from a model selection run. If omitted, the first run selects a model
    and saves it under ``selection`` for later runs to load. Publishes the six daily reports, ``backcast``,
    ``forecast_pivot`` and ``district_outlook``. Districts found only in the legacy system are not forecast.
    """
    folder = resolve_output_dir(spark, output_dir, "chosen_refresh")
    feed = read_required(
        spark, data_dir, "incident_feed", [*dashboard.DISPLAY_NAMES, "latitude"]
    )
    boundaries = read_boundaries(spark, data_dir, boundaries_dir)
    if not model_dir and not has_model(
        spark, model_dir := f"{folder}/selection/chosen"
    ):
        tuning.model_selection(
            spark,
            data_dir,
            f"{folder}/selection",
            history_dir=history_dir,
            legacy_dir=legacy_dir,
        )
    model = load_model(spark, model_dir)
    if not isinstance(model, ChosenModel):
        raise ValueError(f"{model_dir} is not the chosen model of a selection")
    history = read_history(spark, data_dir, history_dir, f"{folder}/loaded").where(
        is_complete() & has_district_and_day()
    )
    model = replace(
        model,
        districts=materialize(
            history.select(col("police_district").alias("district")).distinct()
        ),
    )

    counts = _count(feed, complete=count_if(is_complete()))
    reports = {
        **_build_daily_reports(
            feed, counts, boundaries, model, run_date, outside_district
        ),
        "backcast": lambda: forecast.backcast(counts, model),
        "forecast_pivot": lambda: forecast.pivot_forecast(
            model, forecast.forecast_days(run_date), listed_districts
        ),
        "district_outlook": lambda: forecast.district_outlook(counts, model, run_date),
    }
    outlook = _publish_reports(spark, reports, folder)["district_outlook"]
    model_columns = lit(model.family).alias("family"), lit(model.settings).alias(
        "best_params"
    )
    return outlook.select(
        "district",
        "day",
        *model_columns,
        "actual",
        "estimate",
        "prediction",
        "day_total",
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily incident counts with a five-day moving average and two placeholder days for the forecast."""
    return dashboard.daily_trend(load_feed_counts(spark, data_dir))


def district_trends(
    spark: SparkSession, data_dir: str, outside_district: str = OUTSIDE_DISTRICT
) -> DataFrame:
    """Return each district's daily counts, aligned to the daily trend's date axis."""
    return dashboard.district_trends(
        materialize(load_feed_counts(spark, data_dir)), outside_district
    )


def top_districts(
    spark: SparkSession, data_dir: str, outside_district: str = OUTSIDE_DISTRICT
) -> DataFrame:
    """Return the top three districts by incident count, which the district chart shows by default."""
    return dashboard.get_top_districts(
        materialize(load_feed_counts(spark, data_dir)), outside_district
    )


def weekly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's count for its second-to-last week, with its geometry and the colour scale maximum."""
    feed, boundary_files = read_tables(
        spark, data_dir, "incident_feed", "boundary_files"
    )
    return dashboard.weekly_map(weekly_counts(feed), boundary_features(boundary_files))


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest incident reports with columns renamed for display."""
    return dashboard.latest_reports(read_table(spark, data_dir, "incident_feed"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent categories in the feed."""
    return dashboard.top_categories(
        dashboard.count_by_category(read_table(spark, data_dir, "incident_feed"))
    )


def chart_series_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outside_district: str = OUTSIDE_DISTRICT,
) -> DataFrame:
    """Export all chart series as JSON arrays with nulls preserved, overwriting the previous export."""
    series = dashboard.chart_series(
        materialize(load_feed_counts(spark, data_dir)), outside_district
    )
    return write_dataset(
        series,
        f"{resolve_output_dir(spark, output_dir, 'charts')}/chart_series",
        "json",
    )


def _count(feed: DataFrame, **measures: Column) -> DataFrame:
    return materialize(daily_counts(feed, **measures))


def _build_daily_reports(
    feed: DataFrame,
    counts: DataFrame,
    boundaries: DataFrame,
    model_or_history: CountModel | DataFrame,
    run_date: date,
    outside_district: str,
) -> Reports:
    """Return builders for the six daily reports, given a fitted model or history to train the default model on."""

    def get_model() -> CountModel:
        return (
            model_or_history
            if isinstance(model_or_history, CountModel)
            else SeasonalRegressor().fit(
                forecast.build_production_series(model_or_history)
            )
        )

    return {
        "daily_trend": lambda: dashboard.daily_trend(counts),
        "district_trends": lambda: dashboard.district_trends(counts, outside_district),
        "weekly_map": lambda: dashboard.weekly_map(
            roll_up_to_weeks(counts), boundary_features(boundaries)
        ),
        "latest_reports": lambda: dashboard.latest_reports(feed),
        "top_categories": lambda: dashboard.top_categories(
            dashboard.count_by_category(feed)
        ),
        "forecast_overlay": lambda: forecast.forecast_overlay(
            counts, get_model(), run_date
        ),
    }


def _publish_reports(
    spark: SparkSession, reports: Reports, folder: str
) -> dict[str, DataFrame]:
    """Write the reports concurrently and return the DataFrames read back from storage."""
    written_dfs = map_concurrently(
        spark, lambda name: write_dataset(reports[name](), f"{folder}/{name}"), reports
    )
    return dict(zip(reports, written_dfs))


def _count_report_rows(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        "report",
        {name: df.agg(count("*").alias("n_rows")) for name, df in report_dfs.items()},
    )
