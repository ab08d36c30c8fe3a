"""Tests for the physical plan properties that determine whether jobs scale."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from beatcast.cli import JOBS
from beatcast.operators import ranking
from beatcast.operators.distribution import broadcast_if_small
from beatcast.operators.ranking import deduplicate_rows
from beatcast.operators.recency import newest_rows
from beatcast.reports.dashboard import latest_reports
from beatcast.reports.districts import newest_by_district
from beatcast.reports.forecast import build_production_series
from beatcast.reports.revisions import count_revisions
from beatcast.sources.pages import drop_superseded, parse_pages
from beatcast.sources.stored_table import StoredTable
from beatcast.sources.tables import read_table
from beatcast.workspace import get_shared_dir
from tests.builders import make_date_range, make_df, report


@pytest.fixture
def static_session(spark):
    """Return a session with auto-broadcast disabled to mimic large inputs, and AQE disabled to keep plans static."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(static_session, sample_dir):
    return (
        lambda job: job(static_session, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_filter_pushdown_column_pruning_and_partial_count_precede_shuffle(plan_of):
    plan = plan_of(JOBS["resample_daily"])
    before_shuffle = plan.rpartition("Exchange")[2]
    assert "partial_count" in before_shuffle
    assert (
        "IsNotNull(incident_category)" in before_shuffle.partition("PushedFilters")[2]
    )
    assert "incident_description" not in plan


def test_dropping_trailing_rows_scans_history_once(plan_of):
    plan = plan_of(
        lambda spark, data_dir: build_production_series(
            read_table(spark, data_dir, "incident_history")
        )
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["daily_trend", "forecast_backtest", "district_category_mix", "count_revisions"],
)
def test_plan_has_single_scan_and_no_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(JOBS[name])
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_legacy_strings_are_converted_after_aggregation(plan_of):
    before_shuffle = plan_of(JOBS["stack_eras"]).rpartition("Exchange")[2]
    assert "legacy_incidents" in before_shuffle
    assert not re.search("RLIKE|upper", before_shuffle)


@pytest.mark.parametrize(
    ("table", "step"),
    [
        ("incident_history", lambda df: deduplicate_rows(df, "row_id")),
        ("incident_feed", newest_by_district),
        ("portal_pages", lambda df: drop_superseded(parse_pages(df))),
        ("feed_deliveries", count_revisions),
    ],
)
def test_window_group_limit_reduces_hot_keys_before_first_shuffle(plan_of, table, step):
    plan = plan_of(lambda spark, data_dir: step(read_table(spark, data_dir, table)))
    assert re.search(r"WindowGroupLimit .* Partial", plan.rpartition("Exchange")[2])


@pytest.mark.parametrize("n_keys", [10_000, 40_000])
def test_deduplication_partition_size_stays_bounded_as_table_grows(
    static_session, monkeypatch, n_keys
):
    monkeypatch.setattr(ranking, "SORT_ROWS", 2000)
    key = when(col("id") < 2 * n_keys, col("id") % n_keys).when(col("id") % 2 == 0, 7)
    deduplicated_df = deduplicate_rows(
        static_session.range(3 * n_keys).select(key.alias("row_id")), "row_id"
    )
    rows = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.row_id for row in rows) == Counter([*range(n_keys), None])
    assert max(Counter(row.task for row in rows).values()) <= 2000


def test_deduplication_without_hot_keys_skips_sort_before_shuffle(plan_of):
    plan = plan_of(
        lambda spark, _: deduplicate_rows(
            spark.range(10**6).selectExpr("id div 2 AS row_id"), "row_id"
        )
    )
    assert plan.count("Exchange") == plan.count("Range") == 1
    assert "Sort" not in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "select",
    [
        lambda table: newest_rows(table.read(), 30),
        lambda table: latest_reports(table.read()),
        lambda table: table.lookup(
            table.spark.range(510, 520).toDF("row_id"), "row_id"
        ),
    ],
    ids=["newest_rows", "latest_reports", "lookup"],
)
def test_irrelevant_row_groups_are_pruned(static_session, tmp_path, select):
    reports_df = make_df(
        static_session,
        (
            report(str(day), row_id=i)
            for i, day in enumerate(make_date_range("2020-01-01", 1000))
        ),
    )
    static_session.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    table = StoredTable(static_session, str(tmp_path), reports_df.schema, ["row_id"])
    table.replace(reports_df.coalesce(1), 0)
    selected_df = select(table)
    assert selected_df.collect()
    scan = selected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


def test_lookup_table_is_broadcast_only_when_small(plan_of):
    def get_join_plan(max_rows: int) -> str:
        return plan_of(
            lambda spark, _: spark.range(99).join(
                broadcast_if_small(spark.range(5), max_rows), "id"
            )
        )

    assert "Broadcast" in get_join_plan(5)
    assert "Broadcast" not in get_join_plan(4)


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
