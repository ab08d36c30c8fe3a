"""Reconciling report versions across the history, the feed and later deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, to_date

from beatcast.operators.ranking import deduplicate_rows, first_per_key, latest_per_key

# Sort key that orders a report's deliveries from oldest to newest.
DELIVERY_ORDER = ("fetched_at", "delivery_id")


def get_current_reports(
    history_df: DataFrame, feed_df: DataFrame, predicate: Column
) -> DataFrame:
    """Return each report's current version if it matches ``predicate``. The feed takes precedence over the history.

    Duplicates in the history are identical, so it can be filtered before the deduplication shuffle.
    """
    history_only_df = deduplicate_rows(history_df.where(predicate), "row_id").join(
        feed_df, "row_id", "left_anti"
    )
    return history_only_df.unionByName(feed_df.where(predicate))


def get_first_deliveries(deliveries_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the earliest delivery of each report that is not in ``existing_df``."""
    return first_per_key(deliveries_df, ["row_id"], DELIVERY_ORDER).join(
        existing_df, "row_id", "left_anti"
    )


def net_changes(
    revisions_df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the net change in report count per key as ``delta``, omitting zeros.

    Each revision contributes +1 to its current keys and -1 to the keys in its ``previous`` struct.
    Versions with a null key are ignored.
    """
    addition = struct(*keys, lit(1).alias("delta"))
    retraction = struct(
        *(col("previous")[key].alias(key) for key in keys), lit(-1).alias("delta")
    )
    deltas_df = revisions_df.select(*by, inline(array(addition, retraction))).dropna(
        subset=list(keys)
    )
    return (
        deltas_df.groupBy(*keys, *by)
        .agg(F.sum("delta").alias("delta"))
        .where(col("delta") != 0)
    )


def changes_by_fetch_day(deliveries_df: DataFrame, **keys: Column) -> DataFrame:
    """Compute the net change in report count per key and ``fetch_day``, using each report's latest version that day."""
    versions_df = deliveries_df.withColumns(
        {**keys, "fetch_day": to_date("fetched_at")}
    )
    # Deduplicate to one version per day first to bound the window size, however often a report is delivered.
    latest_df = latest_per_key(versions_df, ["row_id", "fetch_day"], DELIVERY_ORDER)
    previous = lag(struct(*keys)).over(
        Window.partitionBy("row_id").orderBy("fetch_day")
    )
    return net_changes(
        latest_df.withColumn("previous", previous), list(keys), by=["fetch_day"]
    )
