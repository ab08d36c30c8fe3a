"""District profiles over the whole history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    first,
    isnotnull,
    isnull,
    min_by,
    rank,
    struct,
    upper,
)

from beatcast.operators.cleaning import has_district_and_day
from beatcast.operators.distribution import broadcast_if_small
from beatcast.operators.ranking import nth_latest, top_rows_per_key
from beatcast.operators.series import count_rows, resample_weekly
from beatcast.operators.versions import get_current_reports

LATEST_REPORTS_PER_DISTRICT = 5


def with_day_totals(counts: DataFrame) -> DataFrame:
    """Add ``day_total`` to each district's daily count. The total includes reports with a null district."""
    with_totals = counts.withColumn(
        "day_total", F.sum("n").over(Window.partitionBy("day"))
    )
    return with_totals.where(isnotnull("district"))


def summarize_coverage(counts: DataFrame) -> DataFrame:
    """Summarize each district's date range, peak day and lag behind the latest data."""
    coverage = counts.groupBy("district").agg(
        F.sum("n").alias("n"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("active_days"),
        min_by("day", struct(-col("n"), "day")).alias("peak_day"),
        F.max("n").alias("peak_n"),
    )
    return coverage.withColumn(
        "days_behind", datediff(counts.agg(F.max("day")).scalar(), "last_day")
    )


def compute_category_mix(reports: DataFrame, k: int = 10) -> DataFrame:
    """Return each district's top ``k`` categories with their district-level and region-wide shares."""
    district_categories = reports.select(
        col("police_district").alias("district"),
        col("incident_category").alias("category"),
    )
    counts = count_rows(
        district_categories.where(isnotnull("district") & isnotnull("category")),
        "district",
        "category",
    )
    overall_share = (
        F.sum("n").over(Window.partitionBy("category"))
        / counts.agg(F.sum("n")).scalar()
    )
    district_share = col("n") / F.sum("n").over(Window.partitionBy("district"))
    shares = counts.withColumn("overall_share", overall_share).withColumn(
        "share", district_share
    )
    ranked = top_rows_per_key(shares, k, ["district"], [desc("n"), "category"])
    return ranked.select("district", "place", "category", "n", "share", "overall_share")


def newest_by_district(
    reports: DataFrame, k: int = LATEST_REPORTS_PER_DISTRICT
) -> DataFrame:
    """Return the latest ``k`` reports per district, with their rank in ``place``."""
    newest_first = [desc("incident_datetime"), desc("row_id")]
    return top_rows_per_key(
        reports.where(has_district_and_day()), k, ["police_district"], newest_first
    )


def get_latest_by_district(
    history: DataFrame, feed: DataFrame, k: int = LATEST_REPORTS_PER_DISTRICT
) -> DataFrame:
    """Return the latest ``k`` reports per district, preferring the feed's version of a report in both tables.

    Reports older than a district's ``k``-th latest report in the feed cannot qualify, so nearly all of the
    history is filtered out during the scan, before duplicates and superseded versions are removed.
    """
    kth_latest = nth_latest(
        feed.where(has_district_and_day()),
        k,
        ["police_district"],
        ["incident_datetime"],
    )
    cutoffs = broadcast_if_small(
        kth_latest.select("police_district", col("incident_datetime").alias("cutoff"))
    )
    history_with_cutoffs = history.join(cutoffs, "police_district", "left")
    candidates = history_with_cutoffs.where(
        isnull("cutoff") | (col("incident_datetime") >= col("cutoff"))
    ).drop("cutoff")
    return newest_by_district(
        get_current_reports(candidates, feed, has_district_and_day()), k
    ).select(
        col("police_district").alias("district"),
        "place",
        "row_id",
        "incident_datetime",
        "incident_category",
        "incident_description",
        "resolution",
        "intersection",
    )


def build_weekly_map_history(
    weekly_counts: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the count, rank, colour scale maximum and ``has_boundary`` flag for every district and week."""
    week_window = Window.partitionBy("week_end").orderBy(desc("n"))
    ranked = resample_weekly(weekly_counts).withColumns(
        {"scale_max": first("n").over(week_window), "place": rank().over(week_window)}
    )
    boundary_ids = features.where(isnotnull("geometry")).select("feature_id").distinct()
    joined = ranked.join(boundary_ids, upper("district") == col("feature_id"), "left")
    return joined.select(*ranked.columns, isnotnull("feature_id").alias("has_boundary"))
