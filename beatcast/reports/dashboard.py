"""Descriptive reports for the daily dashboard.

Most take ``counts``, the feed's report counts per district and day (see ``operators.series.daily_counts``), so
that they can share a single scan of the feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, upper

from beatcast.functions.calendar import format_day
from beatcast.operators.ranking import first_per_key, nth_latest, top_rows
from beatcast.operators.series import (
    align_to_axis,
    count_rows,
    date_axis,
    drop_first_period,
    extend_horizon,
    resample_weekly,
    collect_series_arrays,
    sum_counts,
)
from beatcast.operators.smoothing import smooth

# Columns of the latest reports list, mapped to their display names.
DISPLAY_NAMES = {
    "row_id": "row_id",
    "incident_datetime": "incident_date",
    "police_district": "district",
    "incident_category": "incident_category",
    "incident_subcategory": "subcategory",
    "incident_description": "description",
    "resolution": "resolution",
    "intersection": "intersection",
}


def compute_observed_totals(counts: DataFrame) -> DataFrame:
    """Return total reports per day, excluding the earliest day, which is truncated by the fetch's row limit."""
    return drop_first_period(sum_counts(counts, "day"))


def add_moving_average(totals: DataFrame) -> DataFrame:
    """Add a five-row moving average to the daily totals."""
    return smooth(totals).select("day", "n", "moving_avg")


def daily_trend(counts: DataFrame) -> DataFrame:
    """Return the observed totals and their moving average, padded with two empty days for the forecast."""
    return extend_horizon(add_moving_average(compute_observed_totals(counts)))


def district_trends(counts: DataFrame, excluded_district: str) -> DataFrame:
    """Return a count for every observed day and every district except ``excluded_district``."""
    return align_to_axis(
        counts.where(col("district") != excluded_district),
        date_axis(compute_observed_totals(counts)),
        ["district"],
    )


def get_top_districts(
    counts: DataFrame, excluded_district: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` districts by report count on observed days, ignoring ``excluded_district``."""
    is_observed = col("day") > counts.agg(F.min("day")).scalar()
    totals = sum_counts(
        counts.where(is_observed & (col("district") != excluded_district)), "district"
    )
    return top_rows(totals, k, [desc("n"), "district"])


def chart_series(counts: DataFrame, excluded_district: str) -> DataFrame:
    """Return the total, moving average and per-district series as ``points`` arrays over the same ``days``."""
    trend = daily_trend(counts).withColumnsRenamed(
        {"n": "total", "moving_avg": "average"}
    )
    district_series = extend_horizon(
        district_trends(counts, excluded_district), by=["district"]
    ).select(
        lit("district").alias("kind"),
        col("district").alias("name"),
        "day",
        col("n").alias("value"),
    )
    return collect_chart_series(
        unpivot_overall_series(trend).unionByName(district_series)
    )


def unpivot_overall_series(daily_metrics: DataFrame) -> DataFrame:
    """Unpivot every column except ``day`` into a region-wide series, using the column name as its ``kind``."""
    return daily_metrics.unpivot("day", None, "kind", "value").withColumn(
        "name", lit("all")
    )


def collect_chart_series(series: DataFrame) -> DataFrame:
    """Collect ``(kind, name, day, value)`` rows into one row per series, with ordered ``days`` and ``points`` arrays."""
    points = series.withColumns(
        {"days": format_day("day"), "points": col("value").cast("double")}
    )
    return collect_series_arrays(points, ["kind", "name"], "days", "points")


def get_settled_week_counts(weekly_counts: DataFrame) -> DataFrame:
    """Return each district's count for its second-to-last week, as the last week's reports are still being approved.

    ``scale_max``, the largest of these counts, is the upper bound of the map's colour scale.
    """
    settled_counts = nth_latest(
        resample_weekly(weekly_counts), 2, ["district"], ["week_end"]
    )
    return settled_counts.withColumn(
        "scale_max", settled_counts.agg(F.max("n")).scalar()
    )


def attach_boundaries(df: DataFrame, features: DataFrame) -> DataFrame:
    """Left join the first feature whose id matches the upper-cased district name. Unmatched districts get nulls."""
    boundaries = first_per_key(features, ["feature_id"], ["file_id", "feature_no"])
    return df.withColumn("feature_id", upper("district")).join(
        boundaries, "feature_id", "left"
    )


def weekly_map(weekly_counts: DataFrame, features: DataFrame) -> DataFrame:
    """Return the settled week's counts joined with their district boundaries."""
    return attach_boundaries(get_settled_week_counts(weekly_counts), features).select(
        "district",
        "feature_id",
        "week_end",
        "n",
        "scale_max",
        "file_id",
        "feature_no",
        "geometry_type",
        "geometry",
    )


def latest_reports(reports: DataFrame, k: int = 5) -> DataFrame:
    """Return the latest ``k`` reports, with columns renamed for display.

    The ids are collected first so that long text columns are read only from the matching row groups.
    """
    newest_first = [desc("incident_datetime"), desc("row_id")]
    row_ids = [
        row.row_id for row in reports.orderBy(*newest_first).select("row_id").take(k)
    ]
    latest = top_rows(reports.where(col("row_id").isin(row_ids)), k, newest_first)
    return latest.select(
        "place",
        *(col(name).alias(display_name) for name, display_name in DISPLAY_NAMES.items())
    )


def count_by_category(reports: DataFrame) -> DataFrame:
    """Count reports per category, excluding null categories."""
    return count_rows(
        reports.where(isnotnull("incident_category")),
        col("incident_category").alias("category"),
    )


def top_categories(category_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by report count, breaking ties by name in ascending order."""
    return top_rows(category_counts, k, [desc("n"), "category"])
