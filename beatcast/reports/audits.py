"""Data quality checks on the inputs that help explain inaccuracies in published metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_keys,
    max_by,
    posexplode_outer,
    struct,
    to_date,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from beatcast.functions.parsing import parse_time
from beatcast.operators.cleaning import has_location, rename_legacy_columns
from beatcast.operators.series import count_rows, union_with_label
from beatcast.schemas import SYSTEM_COLUMN_PREFIX
from beatcast.sources.pages import (
    RECORD_MAP_TYPE,
    RECORDS_PER_PAGE,
    drop_superseded,
    parse_page_records,
    parse_pages,
)
from beatcast.workspace import materialize

# Completeness check outcomes, in evaluation order.
COMPLETENESS_REASONS = ("time", "category", "location", "district", "complete")

# A report that differs in one of these columns counts as revised.
REVISABLE_COLUMNS = ("police_district", "incident_category", "resolution")


def count_missing_fields(
    history: DataFrame, feed: DataFrame, legacy: DataFrame
) -> DataFrame:
    """Count the rows dropped during cleaning, by source and first failing completeness check."""
    incident_time = col("incident_datetime")
    missing_field = (
        when(isnull("incident_category"), "category")
        .when(~has_location(), "location")
        .when(isnull("police_district"), "district")
        .otherwise("complete")
        .alias("lacking")
    )
    # Pre-aggregate the legacy records so that each distinct date string is parsed only a few times.
    weighted_sources = {
        "history": history.select(incident_time, missing_field, lit(1).alias("n")),
        "feed": feed.select(incident_time, missing_field, lit(1).alias("n")),
        "legacy": count_rows(
            rename_legacy_columns(legacy), incident_time, missing_field
        ).withColumn("incident_datetime", parse_time(incident_time)),
    }
    return union_with_label(
        "origin",
        {source: _count_by_reason(df) for source, df in weighted_sources.items()},
    )


def _count_by_reason(df: DataFrame) -> DataFrame:
    """Return the row count and share for each reason, including reasons with no rows."""
    reason = when(isnull("incident_datetime"), "time").otherwise(col("lacking"))
    count_exprs = (
        zeroifnull(F.sum(when(reason == name, col("n")))).alias(name)
        for name in COMPLETENESS_REASONS
    )
    counts = df.agg(F.sum("n").alias("total"), *count_exprs).unpivot(
        "total", list(COMPLETENESS_REASONS), "reason", "n"
    )
    return counts.select("reason", "n", try_divide("n", "total").alias("share"))


def find_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Find groups of duplicates, ignoring ``row_id``. One id means a repeated row; several mean duplicate filings.

    Rows with the same timestamp and district are compared by a 128-bit fingerprint to avoid shuffling long strings.
    """
    key_cols = ("incident_datetime", "police_district")
    # Spark's hash functions skip nulls, so pair each value with a null indicator.
    hash_inputs = [
        expr
        for name in reports.columns
        if name not in ("row_id", *key_cols)
        for expr in (isnull(name), name)
    ]
    fingerprint = (
        xxhash64(*hash_inputs).alias("forwards"),
        xxhash64(*reversed(hash_inputs)).alias("backwards"),
    )
    groups = reports.groupBy(*key_cols, *fingerprint).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("n_rows"),
        count_distinct("row_id").alias("n_ids"),
    )
    return groups.where(col("n_rows") > 1).select(
        "first_row_id", "n_rows", "n_ids", *key_cols
    )


def summarize_scan_health(
    pages: DataFrame, page_size: int = RECORDS_PER_PAGE
) -> DataFrame:
    """Count failed responses, missing pages and duplicate records per scan."""
    is_valid = isnotnull("records")
    is_page_aligned = (col("page_offset") % page_size == 0) & (col("page_offset") >= 0)
    offset_stats = count_rows(
        parse_pages(pages, ["row_id"]),
        "scan_id",
        "page_offset",
        n_good=count_if(is_valid),
        row_ids=max_by("records.row_id", when(is_valid, col("page_id"))),
    )
    records = offset_stats.select(
        "*", posexplode_outer("row_ids").alias("at", "row_id")
    )

    def sum_once_per_offset(value: Column) -> Column:
        """Sum an offset-level value without double counting it across the offset's exploded records."""
        return F.sum(when(col("at") > 0, 0).otherwise(value.cast("long")))

    expected_pages = greatest(floor(F.max("page_offset") / page_size) + 1, lit(0))
    return records.groupBy("scan_id").agg(
        sum_once_per_offset(col("n")).alias("n_responses"),
        sum_once_per_offset(col("n") - col("n_good")).alias("n_bad"),
        sum_once_per_offset(col("n_good") > 0).alias("n_pages"),
        (
            expected_pages - sum_once_per_offset((col("n_good") > 0) & is_page_aligned)
        ).alias("n_missing"),
        count("at").alias("n_records"),
        (count("row_id") - count_distinct("row_id")).alias("n_repeats"),
    )


def profile_record_keys(pages: DataFrame) -> DataFrame:
    """List the keys in the portal's records, with the number of records and scans that contain each."""
    current_pages = drop_superseded(
        pages.withColumn(
            "records", transform(parse_page_records(RECORD_MAP_TYPE), map_keys)
        )
    )
    records = current_pages.select("scan_id", explode("records").alias("keys"))
    # Add a null sentinel key to every record; its count is the total record count.
    keys = records.select(
        "scan_id", explode(array_union("keys", array(lit(None)))).alias("key_name")
    )
    counts = materialize(
        count_rows(keys, "key_name", n_scans=count_distinct("scan_id"))
    )
    return counts.where(isnotnull("key_name")).select(
        "key_name",
        col("n").alias("n_records"),
        (col("n") / counts.where(isnull("key_name")).select("n").scalar()).alias(
            "share"
        ),
        "n_scans",
        col("key_name").startswith(SYSTEM_COLUMN_PREFIX).alias("is_system"),
    )


def audit_boundary_matches(reports: DataFrame, features: DataFrame) -> DataFrame:
    """Match district names to feature ids and flag missing, duplicate or unused boundaries."""
    district_counts = count_rows(reports, "police_district").select(
        upper("police_district").alias("feature_id"), "n"
    )
    combined = district_counts.unionByName(features, allowMissingColumns=True).where(
        isnotnull("feature_id")
    )
    status = (
        when(col("n_reports") == 0, "unused")
        .when(col("n_outlines") == 0, "no_outline")
        .when(col("n_features") > 1, "repeated")
        .otherwise("ok")
    )
    match_counts = combined.groupBy("feature_id").agg(
        zeroifnull(F.sum("n")).alias("n_reports"),
        count("feature_no").alias("n_features"),
        count("geometry").alias("n_outlines"),
    )
    return match_counts.withColumn("status", status)


def detect_snapshot_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count reports added, removed or revised since the history snapshot, for each day both sources cover."""
    overlap_start = feed.agg(
        date_add(to_date(F.min("incident_datetime")), 1).cast("timestamp_ntz")
    ).scalar()
    recent_reports = union_with_label(
        "origin", {"history": history, "feed": feed}
    ).where(col("incident_datetime") >= overlap_start)
    history_version, feed_version = (
        F.max(when(col("origin") == source, struct(*REVISABLE_COLUMNS)))
        for source in ("history", "feed")
    )
    report_versions = recent_reports.groupBy(
        "row_id", to_date("incident_datetime").alias("day")
    ).agg(history_version.alias("frozen"), feed_version.alias("fresh"))
    daily_drift = materialize(
        report_versions.groupBy("day").agg(
            count("frozen").alias("n_history"),
            count("fresh").alias("n_feed"),
            count_if(isnull("frozen")).alias("n_added"),
            count_if(isnull("fresh")).alias("n_gone"),
            count_if(col("frozen") != col("fresh")).alias("n_changed"),
        )
    )
    return daily_drift.where(
        col("day") <= daily_drift.where(col("n_history") > 0).agg(F.max("day")).scalar()
    )
