"""Tests for StoredTable and the batch jobs that update stored tables."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from beatcast.plans.ingest import daily_counts_overwrite, history_upsert
from beatcast.sources.stored_table import FULL, Commit, StoredTable
from tests.builders import report, write_tables
from tests.comparing import assert_tables_equal, collect_sorted_rows

SCHEMA = StructType().add("key", "long").add("value", "string")


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    stored_table.replace(
        spark.createDataFrame([(key, "first") for key in range(1, 6)], SCHEMA), 0
    )
    return stored_table


def upsert(table: StoredTable, commit_id: int, value: str | None, *keys: int) -> None:
    table.update(
        table.spark.createDataFrame([(key, value) for key in keys], SCHEMA), commit_id
    )


def test_later_commits_overwrite_matching_keys(table):
    upsert(table, 1, "second", 2, 4)
    upsert(table, 2, None, 4)
    assert collect_sorted_rows(table.read()) == [
        (1, "first"),
        (2, "second"),
        (3, "first"),
        (4, None),
        (5, "first"),
    ]
    lookup_keys_df = table.spark.createDataFrame([(4,), (4,), (1,), (9,)], "key long")
    assert collect_sorted_rows(table.lookup(lookup_keys_df, "key", before=2)) == [
        (1, "first"),
        (4, "second"),
    ]


def test_empty_commit_leaves_rows_unchanged(table):
    upsert(table, 1, "unused")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        table.read(before=1)
    )


def test_failed_write_is_not_committed(table):
    failing_df = table.spark.range(4, numPartitions=2).select(
        col("id").alias("key"),
        when(col("id") < 3, "lost").otherwise(raise_error("stop")).alias("value"),
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.update(failing_df, 1)
    assert table.next_commit() == 1
    assert {value for _, value in collect_sorted_rows(table.read())} == {"first"}


def test_compaction_and_replayed_commits_preserve_rows(table):
    for commit_id in (1, 2, 3, 3):
        upsert(table, commit_id, f"commit {commit_id}", 4 + commit_id)
    assert table.commits() == [Commit(3, FULL)]
    assert collect_sorted_rows(table.read())[3:] == [
        (4, "first"),
        (5, "commit 1"),
        (6, "commit 2"),
        (7, "commit 3"),
    ]
    assert table.read(before=3).count() == 6


def test_compaction_frequency_decreases_as_table_grows(table, tmp_path):
    for commit_id in range(1, 12):
        upsert(table, commit_id, "new", 10 + commit_id)
    assert sorted(
        int(path.parent.name.partition("=")[2]) for path in tmp_path.glob("*/kind=full")
    ) == [0, 3, 6]


def test_table_without_key_appends_in_numeric_commit_order(spark, tmp_path):
    append_only_table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert append_only_table.read().isEmpty()
    for commit_id in (9, 10, 10):
        upsert(append_only_table, commit_id, "same", 1)
    assert (append_only_table.read().count(), append_only_table.next_commit()) == (
        2,
        11,
    )


def test_history_upsert_is_idempotent(spark, dirty_dir, tmp_path):
    first_run_df, second_run_df = (
        history_upsert(spark, dirty_dir, str(tmp_path)) for _ in range(2)
    )
    assert_tables_equal(second_run_df.drop("outcome"), first_run_df.drop("outcome"))
    assert collect_sorted_rows(second_run_df.select("outcome").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]


def test_feed_overwrites_only_fully_covered_days(spark, tmp_path):
    def refresh_counts(*events: tuple[int, str | None]) -> list[tuple]:
        write_tables(
            tmp_path,
            incident_feed=[
                report(f"2024-01-0{day}", district) for day, district in events
            ],
        )
        counts_df = daily_counts_overwrite(spark, str(tmp_path), f"{tmp_path}/out")
        return [
            (day.day, *rest)
            for day, *rest in collect_sorted_rows(
                counts_df, "day", "district", "n", "origin"
            )
        ]

    write_tables(
        tmp_path,
        incident_history=[
            report(str(date(2024, 1, day)), "Old") for day in range(1, 6)
        ],
    )
    expected_after_first_feed = [
        (1, "Old", 1, "history"),
        (3, "New", 2, "feed"),
        (5, "Old", 1, "history"),
    ]
    for _ in range(2):
        assert (
            refresh_counts((1, "New"), (3, "New"), (3, "New"), (4, None))
            == expected_after_first_feed
        )
    assert refresh_counts((3, "Newer"), (6, "Newer")) == [
        *expected_after_first_feed[:2],
        (6, "Newer", 1, "feed"),
    ]
