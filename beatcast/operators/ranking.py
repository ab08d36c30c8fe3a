"""Top-k selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from beatcast.workspace import materialize

type Columns = Sequence[Column | str]

# Target rows per sort partition. Sorting this many full reports uses about 150 MB per task.
SORT_ROWS = 500_000
# Number of hash buckets used to detect key skew. Bounds the collected counts regardless of table size.
KEY_SLOTS = 4096


def place(*order: Column | str) -> Column:
    """Return the 1-based global row number. Intended for fixed-size tables, such as a list of candidates."""
    return row_number().over(Window.orderBy(*order))


def top_rows(rows: DataFrame, k: int, order: Columns) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``place``. Each task emits only its local top ``k``."""
    return rows.orderBy(*order).limit(k).select(place(*order).alias("place"), "*")


def top_rows_per_key(
    rows: DataFrame, k: int, keys: Columns, order: Columns
) -> DataFrame:
    """Return the top ``k`` rows per key with their rank in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    ranked_df = rows.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(col("place") <= k)


def first_per_key(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row per key, sorted by ``order``."""
    return top_rows_per_key(rows, 1, keys, order).drop("place")


def deduplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming rows with the same key are identical. Counts eagerly to size the partitions.

    A compressed file split can expand to gigabytes, so rows are repartitioned before sorting. Only skewed hash
    buckets are also deduplicated before the shuffle, which prevents a hot key from overloading one task.
    """
    bucket = pmod(xxhash64(key), lit(KEY_SLOTS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_counts.values())
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > 2 * n_rows / KEY_SLOTS
        ]
    )
    deskewed_df = rows.where(~is_skewed).union(
        first_per_key(rows.where(is_skewed), [key], [key])
    )
    n_partitions = max(
        n_rows // SORT_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    return first_per_key(deskewed_df.repartition(n_partitions, key), [key], [key])


def nth_latest(rows: DataFrame, n: int, keys: Columns, order: Columns) -> DataFrame:
    """Return the row with the ``n``-th highest ``order`` per key. Keys with fewer than ``n`` rows are omitted."""
    latest_df = top_rows_per_key(rows, n, keys, [desc(column) for column in order])
    return latest_df.where(col("place") == n).drop("place")


def latest_per_key(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the row with the highest ``order`` per key."""
    return nth_latest(rows, 1, keys, order)


def index_keys(rows: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign a 0-based index to the distinct values of ``key``, in code point order.

    Range partitions are numbered in parallel, then offset by the total size of the preceding partitions.
    """
    keys_df = rows.select(key).distinct().repartitionByRange(key)
    # Range boundaries are sampled, so materialise to give both sides of the join the same partitioning.
    keys_df = materialize(keys_df.withColumn("part", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = keys_df.groupBy("part").count().select("part", offset.alias("start"))
    local_index = row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return keys_df.join(offsets_df, "part").select(
        key, (col("start") + local_index).alias(index_col)
    )
