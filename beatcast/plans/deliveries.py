"""Jobs that analyse late-arriving and revised reports in the daily fetch log."""

from pyspark.sql import DataFrame, SparkSession

from beatcast.reports import revisions, sketches
from beatcast.sources.tables import read_table, read_tables


def count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each day's provisional count between consecutive daily fetches."""
    return revisions.count_revisions(read_table(spark, data_dir, "feed_deliveries"))


def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of new reports in days, to show how many recent days are too incomplete to use."""
    return revisions.compute_delay_profile(
        *read_tables(spark, data_dir, "feed_deliveries", "incident_feed")
    )


def weekly_map_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the weekly map as of each past daily run, alongside the final counts."""
    return revisions.replay_weekly_map(read_table(spark, data_dir, "feed_deliveries"))


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reports in the delivery log per district and week."""
    return sketches.estimate_distinct_reports(
        read_table(spark, data_dir, "feed_deliveries")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each district's reporting delay."""
    return sketches.estimate_delay_quantiles(
        *read_tables(spark, data_dir, "feed_deliveries", "incident_feed")
    )
