"""Salted joins for arbitrarily skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Target rows per salt bucket. The number of buckets per key is capped at the number of shuffle partitions.
PART_ROWS = 2048
# Maximum number of hot keys to salt, which bounds the broadcast. Any other key has too small a share to need salting.
SPLIT_KEYS = 2**16


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    sizes: DataFrame,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``skewed_df`` to ``lookup_df``, salting hot keys to spread their rows across tasks.

    ``sizes`` has one row per key and two columns: the join key and its approximate row count in ``skewed_df``.
    Rows are assigned to salt buckets by hashing the ``salt_by`` column, and the matching ``lookup_df`` rows are
    replicated to each bucket. Inaccurate sizes affect only task balance, never the result.
    """
    join_key, count_col = sizes.columns
    max_salts = lit(
        int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salt_counts_df = sizes.select(
        join_key, least(ceil(sizes[count_col] / PART_ROWS), max_salts).alias("salts")
    ).where("salts > 1")
    hot_keys_df = broadcast(
        salt_counts_df.orderBy(desc("salts"), join_key).limit(SPLIT_KEYS)
    )
    n_salts = coalesce("salts", lit(1))
    salted_df = skewed_df.join(hot_keys_df, join_key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [join_key, "salt"], how)
        .drop("salt")
    )
