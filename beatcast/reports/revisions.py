"""Impact of late-arriving and revised reports on published metrics, based on the delivery log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    isnull,
    lead,
    lit,
    to_date,
)

from beatcast.functions.calendar import DAYS_PER_WEEK, week_end
from beatcast.operators.cleaning import has_district_and_day
from beatcast.operators.series import count_rows, date_axis
from beatcast.operators.versions import changes_by_fetch_day, get_first_deliveries
from beatcast.workspace import materialize


def count_revisions(deliveries: DataFrame) -> DataFrame:
    """Return each change to a day's provisional count, with the fetch day, updated count ``n`` and ``delta``."""
    changes = changes_by_fetch_day(deliveries, day=to_date("incident_datetime"))
    running_count = F.sum("delta").over(Window.partitionBy("day").orderBy("fetch_day"))
    return changes.select("day", "fetch_day", running_count.alias("n"), "delta")


def find_new_reports(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the first delivery of each report missing from the feed, if it has a timestamp and a ``district``."""
    return (
        get_first_deliveries(deliveries, feed)
        .where(has_district_and_day())
        .withColumnRenamed("police_district", "district")
    )


def compute_delay_profile(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Count new reports by district and arrival delay in days, with the cumulative share received."""
    delay_days = datediff(to_date("fetched_at"), to_date("incident_datetime")).alias(
        "delay_days"
    )
    district_window = Window.partitionBy("district")
    cumulative_share = F.sum("n").over(district_window.orderBy("delay_days")) / F.sum(
        "n"
    ).over(district_window)
    return count_rows(
        find_new_reports(deliveries, feed), "district", delay_days
    ).withColumn("share_arrived", cumulative_share)


def replay_weekly_map(deliveries: DataFrame) -> DataFrame:
    """Reconstruct the weekly map's counts as of each fetch day (``n``), alongside the final counts (``final_n``).

    Deliveries are aggregated to net changes per district, week and fetch day, and only those are replayed.
    """
    group_keys = {
        "district": col("police_district"),
        "week_end": week_end("incident_datetime"),
    }
    changes = materialize(changes_by_fetch_day(deliveries, **group_keys))
    fetch_days = date_axis(
        deliveries.select(to_date("fetched_at").alias("day")).distinct()
    )
    published_weeks = _get_published_weeks(changes, fetch_days).withColumn(
        "delta", lit(0)
    )
    week_window = Window.partitionBy(*group_keys)
    count_exprs = {
        "n": F.sum("delta").over(week_window.orderBy("fetch_day")),
        "final_n": F.sum("delta").over(week_window),
    }
    return (
        published_weeks.unionByName(changes)
        .withColumns(count_exprs)
        .where(col("delta") == 0)
        .drop("delta")
    )


def _get_published_weeks(changes: DataFrame, fetch_days: Column) -> DataFrame:
    """Return the week before the latest non-empty week, for each fetch day and district with multiple non-empty weeks."""
    week_window = Window.partitionBy("district", "week_end").orderBy("since")
    running_counts = changes.withColumnRenamed("fetch_day", "since").withColumn(
        "n", F.sum("delta").over(week_window)
    )
    # Only transitions between empty and non-empty affect which weeks have reports.
    transitions = running_counts.where((col("n") == col("delta")) | (col("n") == 0))
    non_empty_intervals = transitions.withColumn(
        "until", lead("since").over(week_window)
    ).where(col("n") > 0)
    is_in_interval = (col("since") <= col("fetch_day")) & (
        isnull("until") | (col("fetch_day") < col("until"))
    )
    non_empty_weeks = non_empty_intervals.withColumn(
        "fetch_day", explode(fetch_days)
    ).where(is_in_interval)
    week_before_last = date_sub(F.max("week_end"), DAYS_PER_WEEK)
    return (
        count_rows(non_empty_weeks, "fetch_day", "district", week_end=week_before_last)
        .where(col("n") > 1)
        .drop("n")
    )
