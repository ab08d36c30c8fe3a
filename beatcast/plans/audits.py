"""Data-quality audits."""

from pyspark.sql import DataFrame, SparkSession

from beatcast.reports import audits, eras
from beatcast.sources.boundaries import boundary_features
from beatcast.sources.pages import RECORDS_PER_PAGE
from beatcast.sources.tables import read_table, read_tables


def missing_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning would drop, by source and first failed check."""
    return audits.count_missing_fields(
        *read_tables(
            spark, data_dir, "incident_history", "incident_feed", "legacy_incidents"
        )
    )


def repeated_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows and duplicate filings, which inflate counts because no report removes them."""
    return audits.find_duplicate_reports(
        read_table(spark, data_dir, "incident_history")
    )


def portal_scan_audit(
    spark: SparkSession, data_dir: str, page_size: int = RECORDS_PER_PAGE
) -> DataFrame:
    """Summarise failed responses, missing pages and duplicate records for each paginated scan."""
    return audits.summarize_scan_health(
        read_table(spark, data_dir, "portal_pages"), page_size
    )


def record_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in the portal's records to detect schema drift and new system columns."""
    return audits.profile_record_keys(read_table(spark, data_dir, "portal_pages"))


def boundary_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts without a usable map boundary, and boundaries that are duplicated or unused."""
    history_df, boundary_files_df = read_tables(
        spark, data_dir, "incident_history", "boundary_files"
    )
    return audits.audit_boundary_matches(
        history_df, boundary_features(boundary_files_df)
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the history snapshot and the feed on their overlapping dates."""
    return audits.detect_snapshot_drift(
        *read_tables(spark, data_dir, "incident_history", "incident_feed")
    )


def era_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy and current record systems on their overlapping dates."""
    return eras.compare_era_overlap(
        *read_tables(spark, data_dir, "incident_history", "legacy_incidents")
    )


def category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk of legacy and current category names, showing which differ after case normalisation."""
    return eras.build_category_crosswalk(
        *read_tables(spark, data_dir, "incident_history", "legacy_incidents")
    )
