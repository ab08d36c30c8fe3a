"""Jobs that build extracts, time series and district profiles from the history snapshot and the legacy system."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from beatcast.functions.calendar import format_day
from beatcast.operators import series
from beatcast.operators.cleaning import (
    TRAINING_COLUMNS,
    drop_incomplete,
    has_district_and_day,
)
from beatcast.operators.recency import newest_rows, get_latest_fraction
from beatcast.operators.smoothing import smooth
from beatcast.reports import districts, eras, forecast, sketches
from beatcast.sources.boundaries import boundary_features
from beatcast.sources.tables import read_table, read_tables
from beatcast.workspace import materialize

WINDOW_COLUMNS = (
    "row_id",
    "incident_date",
    "incident_datetime",
    "police_district",
    "incident_category",
)


def recent_window(spark: SparkSession, data_dir: str, n: int = 15_000) -> DataFrame:
    """Return the latest ``n`` reports, using the same selection as the daily fetch."""
    return newest_rows(
        read_table(spark, data_dir, "incident_history").select(*WINDOW_COLUMNS), n
    )


def recent_share_window(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return exactly the latest ``share`` of all reports (70% by default), so the window grows with the data."""
    return get_latest_fraction(
        read_table(spark, data_dir, "incident_history").select(*WINDOW_COLUMNS), share
    )


def complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that have the category, location and district required for training."""
    reports = drop_incomplete(read_table(spark, data_dir, "incident_history"))
    return reports.select(
        "row_id", *TRAINING_COLUMNS, format_day("incident_datetime").alias("day_text")
    )


def daily_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per district and day, and add each day's overall total."""
    return districts.with_day_totals(
        series.daily_counts(read_table(spark, data_dir, "incident_history"))
    )


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily counts of complete reports for each district."""
    return forecast.build_complete_series(
        read_table(spark, data_dir, "incident_history")
    )


def trim_unsettled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series without each district's latest ten days, whose reports are still being approved."""
    return forecast.build_settled_series(
        drop_incomplete(read_table(spark, data_dir, "incident_history"))
    )


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled weekly report counts for each district."""
    return series.resample_weekly(
        series.weekly_counts(read_table(spark, data_dir, "incident_history"))
    )


def district_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily district counts with a five-row trailing mean, before and after backfilling leading nulls."""
    return smooth(_load_district_counts(spark, data_dir), by=["district"])


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each district's date range and peak day."""
    return districts.summarize_coverage(
        materialize(_load_district_counts(spark, data_dir))
    )


def district_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's ten most frequent categories, with their district-level and overall shares."""
    return districts.compute_category_mix(
        read_table(spark, data_dir, "incident_history")
    )


def approx_busiest_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty intersections by approximate report count, with bounded error."""
    return sketches.get_top_intersections(
        read_table(spark, data_dir, "incident_history")
    )


def latest_reports_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's five latest reports from the merged history and feed."""
    return districts.get_latest_by_district(
        *read_tables(spark, data_dir, "incident_history", "incident_feed")
    )


def weekly_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map data for every week in the history, with a colour scale and ranking per week."""
    history, boundary_files = read_tables(
        spark, data_dir, "incident_history", "boundary_files"
    )
    return districts.build_weekly_map_history(
        series.weekly_counts(history), boundary_features(boundary_files)
    )


def stack_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily series from the current and legacy systems, resampling each independently."""
    return eras.stack_eras(
        *read_tables(spark, data_dir, "incident_history", "legacy_incidents")
    )


def long_run_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed weekly series per district across both source systems, without double-counting the overlap."""
    return eras.build_long_run_weekly_trend(
        *read_tables(spark, data_dir, "incident_history", "legacy_incidents")
    )


def _load_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_counts(
        read_table(spark, data_dir, "incident_history").where(has_district_and_day())
    )
