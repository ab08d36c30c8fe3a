"""Jobs that forecast daily incident counts. Each retrains its model unless a saved model is provided."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, date_sub, lit, when

from beatcast.functions.calendar import date_range
from beatcast.models.neighbors import NeighborsRegressor
from beatcast.models.seasonal import FullTreeRegressor, SeasonalRegressor
from beatcast.models.storage import save_model
from beatcast.operators.cleaning import is_complete
from beatcast.operators.series import daily_counts, fill_gaps
from beatcast.operators.versions import get_current_reports
from beatcast.plans.defaults import LISTED_DISTRICTS, RUN_DATE
from beatcast.plans.inputs import (
    load_feed_counts,
    load_or_train_model,
    train_on_history,
)
from beatcast.reports import forecast
from beatcast.reports.dashboard import collect_chart_series, unpivot_overall_series
from beatcast.sources.sinks import write_dataset
from beatcast.sources.tables import read_table, read_tables
from beatcast.workspace import materialize, resolve_output_dir


def production_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the production model, save it under ``model`` and return its estimates for dates seen in training."""
    model = train_on_history(spark, data_dir)
    save_model(model, f"{resolve_output_dir(spark, output_dir, 'production')}/model")
    return model.leaves()


def district_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each district's counts from ten days before the run date through the day after it."""
    return forecast.predict_districts(
        load_or_train_model(spark, data_dir, model_dir),
        forecast.forecast_days(run_date),
    )


def forecast_pivot(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
    listed_districts: Sequence[str] = LISTED_DISTRICTS,
) -> DataFrame:
    """Pivot the twelve-day forecast to one column per listed district, plus an overall total."""
    model = load_or_train_model(spark, data_dir, model_dir)
    return forecast.pivot_forecast(
        model, forecast.forecast_days(run_date), listed_districts
    )


def forecast_overlay(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Join observed daily totals to the twelve-day forecast, with a shared point connecting the chart lines."""
    return forecast.forecast_overlay(
        load_feed_counts(spark, data_dir),
        load_or_train_model(spark, data_dir, model_dir),
        run_date,
    )


def forecast_series_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Export the overlay's actual and forecast chart series as JSON arrays, overwriting the previous export."""
    series = collect_chart_series(
        unpivot_overall_series(forecast_overlay(spark, data_dir, run_date, model_dir))
    )
    return write_dataset(
        series,
        f"{resolve_output_dir(spark, output_dir, 'charts')}/forecast_series",
        "json",
    )


def backcast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and observed totals for every date in the daily trend."""
    return forecast.backcast(
        load_feed_counts(spark, data_dir),
        load_or_train_model(spark, data_dir, model_dir),
    )


def knn_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast twelve days of overall totals using k-nearest neighbours (k=20) instead of the tree model."""
    model = train_on_history(spark, data_dir, NeighborsRegressor(k=20))
    return forecast.predict_daily_totals(model, forecast.forecast_days(run_date))


def full_tree_year_ahead(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast one year per district with the unlimited-depth tree, including dates unseen for that district."""
    forecast_dates = date_range(
        lit(run_date), date_sub(add_months(lit(run_date), 12), 1)
    )
    predictions = forecast.predict_districts(
        train_on_history(spark, data_dir, FullTreeRegressor()), forecast_dates
    )
    seen_prediction = when(col("seen"), col("estimate")).alias("seen_prediction")
    return predictions.select(
        "district", "day", "seen", seen_prediction, col("estimate").alias("prediction")
    )


def retrained_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast district counts after retraining on the merged history and feed, excluding provisional days."""
    reports = get_current_reports(
        *read_tables(spark, data_dir, "incident_history", "incident_feed"),
        is_complete(),
    )
    model = SeasonalRegressor().fit(forecast.build_settled_series(reports))
    predictions = forecast.predict_districts(
        model, forecast.forecast_days(run_date)
    ).drop("seen")
    return predictions.withColumn(
        "day_total", F.sum("prediction").over(Window.partitionBy("day"))
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's forecast error on the days observed after the history ends."""
    history, feed = read_tables(spark, data_dir, "incident_history", "incident_feed")
    counts = materialize(daily_counts(history, complete=count_if(is_complete())))
    series = fill_gaps(
        counts.where("complete > 0").withColumn("n", col("complete")), ["district"]
    )
    model = SeasonalRegressor().fit(forecast.drop_unsettled_rows(series))
    return forecast.compute_forecast_errors(
        feed, model, counts.agg(F.max("day")).scalar()
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-sample error by retraining at the start of each month and scoring the next twelve days."""
    return forecast.backtest_seasonal_model(
        forecast.build_complete_series(read_table(spark, data_dir, "incident_history"))
    )
