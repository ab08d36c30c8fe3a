"""Broadcast and repartitioning decisions based on the size of the data at runtime."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from beatcast.workspace import materialize

# A few tens of megabytes for a table with a key and one or two value columns.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialise a narrow lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Adaptive query execution makes the same choice, but only after it has also shuffled the large side of the join.
    """
    materialized_df = materialize(lookup_df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions for expensive per-row work. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
