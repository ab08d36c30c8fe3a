"""Tests that salted joins match unsalted joins and balance rows across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, nullif, spark_partition_id, sqrt, when

from beatcast.llm import skew
from beatcast.llm.skew import salted_join
from beatcast.workspace import setting


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_unsalted_join_when_only_some_hot_keys_are_salted(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "PART_ROWS", 4)
    monkeypatch.setattr(skew, "SPLIT_KEYS", 3)
    skewed_df = spark.range(200).select(
        nullif(sqrt("id").cast("long"), lit(9)).alias("key"), "id"
    )
    lookup_df = spark.range(4, 26).select(
        expr("id div 2").alias("key"), col("id").alias("value")
    )
    joined_df = salted_join(
        skewed_df, lookup_df, skewed_df.groupBy("key").count(), "id", how
    )
    assert joined_df.columns == ["key", "id", "value"]
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(150_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key"), "id"
    )
    lookup_df = spark.range(150_000).toDF("key")
    with (
        setting(spark, "spark.sql.shuffle.partitions", "20"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = salted_join(
            skewed_df, lookup_df, skewed_df.groupBy("key").count(), "id"
        )
        partition_sizes = Counter(
            joined_df.select(spark_partition_id().alias("task"))
            .toArrow()["task"]
            .to_pylist()
        )
    assert partition_sizes.total() == 150_000
    assert max(partition_sizes.values()) < 150_000 / 8
