"""Tests for streaming jobs under failures, restarts and duplicate deliveries."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from beatcast.cli import JOBS
from beatcast.plans import streams, streams_sql
from beatcast.schemas import DELIVERY
from beatcast.sources.stored_table import CHANGES, FULL, Commit, StoredTable
from beatcast.streaming.dashboards import DailyTrend, LatestReports
from beatcast.streaming.ingest import CurrentReports, DeliveryArchive
from tests.builders import add_table_file, report, write_tables
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.dirty_tables import make_dirty_tables

STREAMED_TABLES = {
    name: "feed_deliveries" for name in JOBS if name.startswith("stream_")
} | {
    "stream_page_ingest": "portal_pages",
    "stream_daily_counts": "incident_history",
    "stream_forecast_monitor": "incident_feed",
}


def make_delivery(
    delivery_id: int, row_id: int, incident_time: str, district: str = "North"
) -> dict:
    return {"delivery_id": delivery_id, "fetched_at": datetime(2024, 2, 1)} | report(
        incident_time, district, row_id=row_id
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, tmp_path, monkeypatch, name
):
    tables = make_dirty_tables(seed=8)
    source_table = STREAMED_TABLES[name]
    rows = tables.pop(source_table)
    data_dir = write_tables(tmp_path, **tables)
    output_dir = f"{tmp_path}/out"
    add_table_file(tmp_path, source_table, rows[2::3])
    JOBS[name](spark, data_dir, output_dir)

    def write_then_fail(*args, original_write=StoredTable._write):
        original_write(*args)
        raise RuntimeError("stopped by the test")

    add_table_file(tmp_path, source_table, rows[::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_write", write_then_fail)
        JOBS[name](spark, data_dir, output_dir)

    redelivered_rows = (
        rows[:40] if source_table in ("feed_deliveries", "portal_pages") else []
    )
    add_table_file(tmp_path, source_table, rows[1::3] + redelivered_rows)
    assert_tables_equal(
        JOBS[name](spark, data_dir, output_dir),
        run_sql(getattr(streams_sql, name.upper()), data_dir),
    )


def test_single_file_source_is_processed_once_in_multiple_batches(
    spark, dirty_dir, tmp_path
):
    first_run, second_run = (
        collect_sorted_rows(
            streams.stream_daily_counts(spark, dirty_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert len(list(tmp_path.glob("counts/commit=*"))) == 3


def test_modified_single_file_source_is_rejected(spark, tmp_path):
    rows = [report("2024-01-01")]
    streams.stream_daily_counts(
        spark, write_tables(tmp_path, incident_history=rows), f"{tmp_path}/out"
    )
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_daily_counts(
            spark, write_tables(tmp_path, incident_history=rows * 9), f"{tmp_path}/out"
        )


@pytest.mark.parametrize(
    "kind", [DailyTrend, LatestReports, CurrentReports, DeliveryArchive]
)
def test_batch_cost_is_independent_of_table_size(spark, tmp_path, monkeypatch, kind):
    def measure_batch_cost(n_reports: int) -> tuple[int, int]:
        """Return (stored rows read, state rows updated) for a batch that adds one report and revises the oldest."""
        data_dir = tmp_path / str(n_reports)
        data_dir.mkdir()
        add_table_file(
            data_dir,
            "feed_deliveries",
            [make_delivery(i, i, "2024-01-02") for i in range(n_reports)],
        )
        job = kind(spark, f"{data_dir}/out")
        stream_df = spark.readStream.schema(DELIVERY).parquet(
            f"{data_dir}/feed_deliveries.parquet"
        )
        job.catch_up(stream_df)
        add_table_file(
            data_dir,
            "feed_deliveries",
            [
                make_delivery(10**6, 0, "2024-01-01"),
                make_delivery(10**7, 10**7, "2024-01-03"),
            ],
        )
        scanned_row_counts = []

        def scan_and_count(*args, original_scan=StoredTable._scan):
            scanned_row_counts.append(original_scan(*args).count())
            return original_scan(*args)

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_scan", scan_and_count)
            query = job.writer(stream_df).trigger(availableNow=True).start()
            query.awaitTermination()
        return (
            sum(scanned_row_counts),
            query.lastProgress.stateOperators[0].numRowsUpdated,
        )

    n_rows_read, n_state_updates = measure_batch_cost(1_000)
    assert n_rows_read <= 5 and n_state_updates == 2
    assert measure_batch_cost(10_000) == (n_rows_read, n_state_updates)


def test_running_job_processes_new_files_across_compaction(spark, tmp_path):
    rows = make_dirty_tables()["feed_deliveries"]
    job = LatestReports(spark, f"{tmp_path}/out")
    job.versions = replace(job.versions, compact_after=2)
    add_table_file(tmp_path, "feed_deliveries", rows[::4])
    query = job.writer(
        spark.readStream.schema(DELIVERY).parquet(f"{tmp_path}/feed_deliveries.parquet")
    ).start()
    try:
        query.processAllAvailable()
        for start in (1, 2, 3):
            add_table_file(tmp_path, "feed_deliveries", rows[start::4])
            # Call twice: the first call can return based on a directory listing started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_tables_equal(
                job.result(), run_sql(streams_sql.STREAM_LATEST_REPORTS, str(tmp_path))
            )
    finally:
        query.stop()
    assert job.versions.commits() == [Commit(2, FULL), Commit(3, CHANGES)]


def test_latest_reports_are_reranked_when_report_changes_district(spark, tmp_path):
    def run_latest_reports() -> list[tuple]:
        latest_df = streams.stream_latest_reports(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return [
            (district, row_id)
            for district, _, row_id in collect_sorted_rows(
                latest_df, "district", "place", "row_id"
            )
        ]

    add_table_file(
        tmp_path,
        "feed_deliveries",
        [make_delivery(day, day, f"2024-01-0{day}") for day in range(1, 7)],
    )
    assert run_latest_reports() == [("North", row_id) for row_id in (6, 5, 4, 3, 2)]
    add_table_file(
        tmp_path,
        "feed_deliveries",
        [make_delivery(9, 6, "2024-01-06", "South"), make_delivery(0, 5, "2020-01-01")],
    )
    assert run_latest_reports() == [
        *[("North", row_id) for row_id in (5, 4, 3, 2, 1)],
        ("South", 6),
    ]


def test_forecast_monitor_does_not_retrain_when_history_changes(spark, tmp_path):
    for reports_per_day, day in [(2, "2024-02-01"), (9, "2024-02-02")]:
        history = [
            report(f"2023-01-{day_of_month:02}") for day_of_month in range(1, 21)
        ] * reports_per_day
        add_table_file(tmp_path, "incident_feed", [report(day)])
        data_dir = write_tables(tmp_path, incident_history=history)
        comparison_df = streams.stream_forecast_monitor(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert (
        collect_sorted_rows(comparison_df, "actual", "prediction", "excess")
        == [(1, 2, -1)] * 2
    )
