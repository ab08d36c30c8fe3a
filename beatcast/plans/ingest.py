"""Batch jobs that ingest portal responses, CSV snapshots and GeoJSON boundaries, and update stored tables.

When given a directory of raw files (``files_dir``, ``history_dir``, ``legacy_dir``), a job reads those files instead
of the corresponding input table.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_values,
    size,
    when,
)

from beatcast.operators import cleaning
from beatcast.operators.distribution import ensure_min_partitions
from beatcast.operators.merging import classify_reports, refreshed_days
from beatcast.operators.ranking import deduplicate_rows
from beatcast.operators.series import daily_counts, fill_gaps
from beatcast.reports import dashboard, eras
from beatcast.schemas import LEGACY_RECORD, REPORT
from beatcast.sources import boundaries, pages, snapshots
from beatcast.sources.portal import (
    PAGE_KEY,
    IncompleteScanError,
    replay_scan,
    scan_portal,
)
from beatcast.sources.portal_http import HttpPortal
from beatcast.sources.sinks import write_dataset, write_with_quarantine
from beatcast.sources.stored_table import StoredTable
from beatcast.sources.tables import read_table, read_tables
from beatcast.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)


def portal_live_scan(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    portal: HttpPortal | None = None,
    limit: int | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Fetch a paginated dataset into a typed report table, stopping after ``limit`` records if set.

    Failed pages are retried. If any are still missing, the job fails without writing the table; rerun it with the
    same ``output_dir`` to resume the scan. Without a ``portal``, the scans recorded in the input directory are
    replayed instead, and missing pages are only reported because they cannot be retried. Both modes list these pages
    in ``missing_pages``. With ``legacy``, the dataset comes from the legacy system and keeps the legacy schema.
    """
    job_dir = resolve_output_dir(spark, output_dir, "scan")
    if portal:
        scan_result = scan_portal(
            spark, portal if limit is None else replace(portal, limit=limit), job_dir
        )
    else:
        scan_result = replay_scan(read_table(spark, data_dir, "portal_pages"), limit)
    if n_missing := write_dataset(
        scan_result.missing, f"{job_dir}/missing_pages"
    ).count():
        message = (
            f"{n_missing} pages have no complete response; see {job_dir}/missing_pages"
        )
        if portal:
            raise IncompleteScanError(message)
        logger.warning(message)
    parsed = pages.select_first_responses(
        pages.parse_pages(
            scan_result.responses, (LEGACY_RECORD if legacy else REPORT).names
        )
    )
    if legacy:
        return pages.store_legacy_records(parsed, f"{job_dir}/legacy_records").accepted
    return pages.store_records(parsed, f"{job_dir}/page_reports").accepted


def portal_page_ingest(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse raw portal responses into a typed report table, quarantining invalid pages and records."""
    responses = _read_portal_pages(spark, data_dir, files_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'page_ingest')}/page_reports"
    return pages.store_records(
        pages.drop_superseded(pages.parse_pages(responses)), path
    ).accepted


def pages_to_daily_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily trend directly from raw responses, summarising excluded data in ``left_out``."""
    responses = read_table(spark, data_dir, "portal_pages")
    counts = materialize(pages.count_records_by_day(responses))
    job_dir = resolve_output_dir(spark, output_dir, "page_trend")
    exclusion_summary = write_dataset(
        pages.left_out(responses, counts), f"{job_dir}/left_out"
    )
    logger.info("Left out of the trend: %s", exclusion_summary.first().asDict())
    return write_dataset(
        dashboard.daily_trend(counts.where(isnotnull("day"))), f"{job_dir}/daily_trend"
    )


def pages_to_snapshot(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Export a bulk fetch of any dataset as a CSV snapshot with one column per key, and read back its report fields.

    Uses the latest well-formed response for each page, without casting or rejecting records. Pages with no such
    response are listed in ``unanswered_pages``. ``n_columns`` and ``n_filled`` are each record's total and non-empty
    field counts.
    """
    job_dir = resolve_output_dir(spark, output_dir, "page_snapshot")
    parsed = _read_portal_pages(spark, data_dir, files_dir).withColumn(
        "records", pages.parse_page_records(pages.RECORD_MAP_TYPE)
    )
    current_responses = materialize(pages.drop_superseded(parsed.drop("body")))
    response_counts = current_responses.groupBy(*PAGE_KEY).agg(
        count("records").alias("n_good")
    )
    if n_missing := write_dataset(
        response_counts.where("n_good = 0").select(*PAGE_KEY),
        f"{job_dir}/unanswered_pages",
    ).count():
        logger.warning(
            "%d pages have no good response; see %s/unanswered_pages",
            n_missing,
            job_dir,
        )
    snapshot = snapshots.write_records_snapshot(
        current_responses.select(explode("records").alias("record")),
        f"{job_dir}/snapshot",
    )
    return snapshot.select(
        *(col("record")[name].alias(name) for name in (*REPORT.names, "point")),
        size("record").alias("n_columns"),
        size(array_compact(map_values("record"))).alias("n_filled"),
    )


def snapshot_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the incident history as a CSV snapshot and read it back."""
    path = f"{resolve_output_dir(spark, output_dir, 'export')}/snapshot"
    snapshots.write_snapshot(
        ensure_min_partitions(read_table(spark, data_dir, "incident_history")), path
    )
    return snapshots.read_snapshot(spark, path)


def legacy_snapshot_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the legacy records as a CSV snapshot and read it back."""
    path = f"{resolve_output_dir(spark, output_dir, 'export')}/legacy_snapshot"
    snapshots.write_snapshot(
        ensure_min_partitions(read_table(spark, data_dir, "legacy_incidents")), path
    )
    return snapshots.read_snapshot(spark, path, LEGACY_RECORD)


def snapshot_load(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load CSV snapshots with differing headers into one typed table, quarantining invalid records."""
    records = snapshots.current_records(
        _get_snapshot_files(spark, data_dir, eras.CURRENT, files_dir)
    )
    path = f"{resolve_output_dir(spark, output_dir, 'snapshot_load')}/snapshot_reports"
    return write_with_quarantine(
        records, path, snapshots.RECORD_POSITION_COLUMNS
    ).accepted


def legacy_snapshot_load(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load legacy CSV snapshots into the current schema, quarantining invalid records."""
    records = snapshots.legacy_records(
        _get_snapshot_files(spark, data_dir, eras.LEGACY, files_dir)
    )
    path = f"{resolve_output_dir(spark, output_dir, 'snapshot_load')}/legacy_reports"
    return write_with_quarantine(
        records, path, snapshots.RECORD_POSITION_COLUMNS
    ).accepted


def snapshots_to_training_series(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    history_dir: str | None = None,
    legacy_dir: str | None = None,
) -> DataFrame:
    """Write the current and legacy daily series directly from CSV snapshots.

    ``record_counts`` reports the number of records kept and dropped per era.
    """
    current_files = _get_snapshot_files(spark, data_dir, eras.CURRENT, history_dir)
    legacy_files = _get_snapshot_files(spark, data_dir, eras.LEGACY, legacy_dir)
    counts = materialize(eras.count_snapshot_records(current_files, legacy_files))
    job_dir = resolve_output_dir(spark, output_dir, "training_series")
    is_valid = isnotnull("day")
    conditions = {"n_kept": is_valid, "n_dropped": ~is_valid}
    agg_exprs = (
        F.sum(when(condition, col("n")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    write_dataset(counts.groupBy("era").agg(*agg_exprs), f"{job_dir}/record_counts")
    return write_dataset(
        fill_gaps(counts.where(is_valid), ["era", "district"]),
        f"{job_dir}/training_series",
    )


def harmonize_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert legacy records to the current column names, types and casing, quarantining malformed dates."""
    records = read_table(spark, data_dir, "legacy_incidents")
    path = f"{resolve_output_dir(spark, output_dir, 'harmonize')}/harmonized"
    return write_with_quarantine(
        cleaning.harmonize_legacy(records), path, ["case_no"]
    ).accepted


def boundary_features(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse GeoJSON features into a table, listing invalid documents and missing IDs in ``boundary_problems``."""
    if files_dir:
        files = boundaries.read_boundary_files(spark, files_dir)
    else:
        files = read_table(spark, data_dir, "boundary_files")
    parsed = materialize(boundaries.parse_boundaries(files))
    write_dataset(
        boundaries.get_invalid_boundaries(parsed),
        f"{resolve_output_dir(spark, output_dir, 'boundaries')}/boundary_problems",
    )
    return boundaries.get_boundary_features(parsed)


def history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored history table, creating it on the first run.

    ``outcome`` is the result of the latest upsert that included the report, or ``kept`` if none has.
    Only reports in the feed are written, and reapplying the same feed is idempotent.
    """
    history, feed = read_tables(spark, data_dir, "incident_history", "incident_feed")
    initial_reports = deduplicate_rows(history, "row_id").withColumn(
        "outcome", lit("kept")
    )
    table = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'upsert')}/history",
        initial_reports.schema,
        ["row_id"],
    )
    if not table.commits():
        table.replace(initial_reports, 0)
    table.update(
        classify_reports(feed, table.lookup(feed, "row_id")), table.next_commit()
    )
    return table.read()


def daily_counts_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored daily counts for days the feed fully covers, creating the table on the first run."""
    history, feed = read_tables(spark, data_dir, "incident_history", "incident_feed")
    initial_counts = daily_counts(
        history.where(cleaning.has_district_and_day())
    ).withColumn("origin", lit("history"))
    path = f"{resolve_output_dir(spark, output_dir, 'counts')}/daily_counts"
    table = StoredTable(spark, path, initial_counts.schema, ["day"])
    if not table.commits():
        table.replace(initial_counts, 0)
    refreshed_counts = refreshed_days(materialize(daily_counts(feed)))
    table.update(
        refreshed_counts.withColumn("origin", lit("feed")), table.next_commit()
    )
    return table.read().where(isnotnull("district"))


def _read_portal_pages(
    spark: SparkSession, data_dir: str | None, files_dir: str | None
) -> DataFrame:
    return (
        pages.read_page_files(spark, files_dir)
        if files_dir
        else read_table(spark, data_dir, "portal_pages")
    )


def _get_snapshot_files(
    spark: SparkSession, data_dir: str | None, dataset: str, folder: str | None
) -> snapshots.Exports:
    if folder:
        return snapshots.ExportFolder(spark, folder)
    return ensure_min_partitions(
        read_table(spark, data_dir, "snapshot_files").where(col("dataset") == dataset)
    )
