"""Forecasts and accuracy metrics for any fitted model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    month,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from beatcast.functions.calendar import date_spine
from beatcast.models.base import CountModel
from beatcast.models.errors import regression_errors
from beatcast.operators.cleaning import drop_incomplete, is_complete
from beatcast.operators.series import (
    daily_counts,
    date_axis,
    drop_last_periods,
    drop_tail,
    extend_horizon,
    resample_daily,
)
from beatcast.reports.dashboard import compute_observed_totals
from beatcast.workspace import materialize

# Number of most recent rows excluded from training because late approvals leave them undercounted.
UNSETTLED_ROWS = 10

# Report columns required to build the training series.
SERIES_INPUTS = (
    "incident_datetime",
    "police_district",
    "incident_category",
    "latitude",
)


def build_complete_series(reports: DataFrame) -> DataFrame:
    """Build the gap-filled daily series of complete reports used to train every model."""
    return resample_daily(drop_incomplete(reports))


def build_production_series(history: DataFrame) -> DataFrame:
    """Build the published forecast's training series, dropping the last ten rows ordered by district and day.

    This usually trims only the district whose name sorts last. ``build_settled_series`` trims every district instead.
    """
    return drop_unsettled_rows(build_complete_series(history))


def drop_unsettled_rows(series: DataFrame) -> DataFrame:
    """Drop the last ten rows of a series, ordered by district and day."""
    return drop_tail(series, UNSETTLED_ROWS, ["district", "day"])


def build_settled_series(complete_reports: DataFrame) -> DataFrame:
    """Build a daily series from complete reports, dropping the last ten days of each district."""
    return drop_last_periods(
        resample_daily(complete_reports), UNSETTLED_ROWS, by=["district"]
    )


def forecast_days(run_date: date) -> Column:
    """Return the twelve dates from ten days before ``run_date`` through the day after it."""
    return date_spine(lit(run_date))


def predict_districts(model: CountModel, days: Column) -> DataFrame:
    """Return the ``estimate`` for each district and day, plus ``prediction``, the estimate truncated to an integer."""
    estimates = model.transform(model.districts.withColumn("day", explode(days)))
    return estimates.withColumn("prediction", col("estimate").cast("long"))


def predict_daily_totals(model: CountModel, days: Column) -> DataFrame:
    """Sum the districts' integer predictions (``forecast``) and untruncated estimates (``uncut``) per day."""
    total_exprs = (
        F.sum("prediction").alias("forecast"),
        F.sum("estimate").alias("uncut"),
    )
    return _group_predictions_by_day(model, days).agg(*total_exprs).fillna(0)


def pivot_forecast(
    model: CountModel, days: Column, districts: Sequence[str]
) -> DataFrame:
    """Pivot to one row per day, with a column for each of ``districts``, ``unlisted`` for the rest, and ``total``."""
    district = col("district")
    prediction = col("prediction")
    return _group_predictions_by_day(model, days).agg(
        *(
            F.sum(when(district == name, prediction)).alias(
                name.lower().replace(" ", "_")
            )
            for name in districts
        ),
        zeroifnull(F.sum(when(~district.isin(*districts), prediction))).alias(
            "unlisted"
        ),
        zeroifnull(F.sum(prediction)).alias("total"),
    )


def anchor_forecast(series: DataFrame) -> DataFrame:
    """Start the forecast at the preceding actual count so that the two chart lines connect."""
    is_day_before_forecast = (
        isnull("forecast") & lead("forecast").over(Window.orderBy("day")).isNotNull()
    )
    return series.withColumn(
        "forecast",
        when(is_day_before_forecast, col("actual")).otherwise(col("forecast")),
    )


def forecast_overlay(counts: DataFrame, model: CountModel, run_date: date) -> DataFrame:
    """Join the observed daily totals and the twelve-day forecast on a shared date axis."""
    actuals = compute_observed_totals(counts).withColumnRenamed("n", "actual")
    forecast = predict_daily_totals(model, forecast_days(run_date)).drop("uncut")
    return anchor_forecast(actuals.join(forecast, "day", "full_outer"))


def backcast(counts: DataFrame, model: CountModel) -> DataFrame:
    """Return the predicted and actual totals for every date on the trend's axis."""
    daily_totals = materialize(
        extend_horizon(compute_observed_totals(counts)).withColumnRenamed("n", "actual")
    )
    return daily_totals.join(
        predict_daily_totals(model, date_axis(daily_totals)), "day"
    )


def district_outlook(counts: DataFrame, model: CountModel, run_date: date) -> DataFrame:
    """Return per-district estimates and their ``day_total`` for all trend and forecast dates.

    The ``complete`` column of ``counts`` holds the feed's complete report count, used as ``actual`` on observed days.
    """
    daily_totals = materialize(extend_horizon(compute_observed_totals(counts)))
    days = array_union(
        coalesce(date_axis(daily_totals), array()), forecast_days(run_date)
    )
    scored = predict_districts(model, days).join(
        counts.drop("n"), ["district", "day"], "left"
    )
    return scored.join(daily_totals, "day", "left").select(
        "district",
        "day",
        when(isnotnull("n"), zeroifnull("complete")).alias("actual"),
        "estimate",
        "prediction",
        F.sum("prediction").over(Window.partitionBy("day")).alias("day_total"),
    )


def compute_forecast_errors(
    feed: DataFrame, model: CountModel, trained_through: Column
) -> DataFrame:
    """Compute per-district errors on the feed's days after ``trained_through``, counting complete reports only."""
    out_of_sample = feed.where(to_date("incident_datetime") > trained_through)
    counts = materialize(daily_counts(out_of_sample, actual=count_if(is_complete())))
    scored = predict_districts(model, date_axis(counts)).join(
        counts, ["district", "day"], "left"
    )
    return (
        scored.fillna(0, ["actual"])
        .groupBy("district")
        .agg(
            count("*").alias("n_days"),
            *regression_errors(actual="actual"),
            avg("actual").alias("mean_actual"),
            avg("estimate").alias("mean_estimate"),
        )
    )


def backtest_seasonal_model(
    series: DataFrame, horizon_days: int = 12, warmup_days: int = 365
) -> DataFrame:
    """Run a rolling-origin backtest of the seasonal model, as if it were retrained at the start of every month.

    Each origin's estimates are running means over the preceding months, which avoids refitting the model.
    ``total_mae`` is the error of the published overall forecast; the other metrics are per district and day.
    """
    if not 1 <= horizon_days <= 28:
        raise ValueError("The horizon must lie within the month that it starts")
    with_origin = series.withColumn("origin", trunc("day", "month"))

    def mean_before_origin(*keys: Column) -> Column:
        origin_window = Window.partitionBy("district", *keys).orderBy(
            unix_date("origin")
        )
        return avg("n").over(origin_window.rangeBetween(Window.unboundedPreceding, -1))

    estimate = coalesce(
        mean_before_origin(month("day"), dayofmonth("day")), mean_before_origin()
    )
    # Take the minimum of a struct so that both plan branches read the same columns and the reports are scanned once.
    first_day = series.agg(F.min(struct("day", "n"))).scalar()["day"]
    is_scored = (dayofmonth("day") <= horizon_days) & (
        datediff("origin", first_day) >= warmup_days
    )
    scored = with_origin.withColumn("estimate", estimate).where(
        is_scored & isnotnull("estimate")
    )
    daily_errors = scored.groupBy("origin", "day").agg(
        count("*").alias("n_scored"),
        *regression_errors(),
        F.abs(F.sum("n") - F.sum(col("estimate").cast("long"))).alias("total_error"),
    )
    return daily_errors.groupBy("origin").agg(
        F.sum("n_scored").alias("n_scored"),
        *(
            (F.sum(col(metric) * col("n_scored")) / F.sum("n_scored")).alias(metric)
            for metric in ("mae", "mse")
        ),
        avg("total_error").alias("total_mae"),
    )


def _group_predictions_by_day(model: CountModel, days: Column) -> GroupedData:
    """Group predictions by day, keeping a group for each of ``days`` even if the model has no districts."""
    all_days = model.districts.sparkSession.range(1, numPartitions=1).select(
        explode(days).alias("day")
    )
    return (
        predict_districts(model, days)
        .unionByName(all_days, allowMissingColumns=True)
        .groupBy("day")
    )
