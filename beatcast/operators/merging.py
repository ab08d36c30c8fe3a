"""Change detection for merging a new feed into a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from beatcast.functions.calendar import date_range
from beatcast.schemas import REPORT_COLUMNS


def classify_reports(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Label each incoming report with its upsert ``outcome``: ``inserted``, ``updated`` or ``unchanged``."""
    report = struct(*REPORT_COLUMNS)
    joined_df = source_df.join(
        target_df.select("row_id", report.alias("stored")), "row_id", "left"
    )
    outcome = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == report, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(*REPORT_COLUMNS, outcome.alias("outcome"))


def refreshed_days(counts_df: DataFrame) -> DataFrame:
    """Return a fetch's district counts for the days it fully covers: its date range except the first day.

    Each of those days also gets a marker row with a null district, so it is overwritten even if it is now empty.
    """
    date_range_df = counts_df.agg(
        date_range(date_add(F.min("day"), 1), F.max("day")).alias("days")
    )
    markers_df = date_range_df.select(explode("days").alias("day"))
    full_days_df = counts_df.where(
        isnotnull("district") & (col("day") > counts_df.agg(F.min("day")).scalar())
    )
    return full_days_df.unionByName(markers_df, allowMissingColumns=True)
