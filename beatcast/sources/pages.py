"""Parse raw open-data portal responses. Each page of a scan is a JSON array of records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from beatcast.functions.parsing import parse_day, parse_json
from beatcast.operators.ranking import first_per_key, latest_per_key
from beatcast.schemas import REPORT_COLUMNS
from beatcast.sources.records import check_reports, build_string_schema, type_legacy
from beatcast.sources.sinks import LoadResult, write_with_quarantine

RECORDS_PER_PAGE = 25
RECORD_POSITION_COLUMNS = ("page_id", "record_no")
PAGE_FILE_PATTERN = r"^scan-(\d+)_offset-(\d+)_page-(\d+)\.json$"
RECORD_MAP_TYPE = MapType(StringType(), StringType())


def read_page_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of ``scan-<id>_offset-<n>_page-<id>.json`` files into a DataFrame of responses."""
    file_name = col("_metadata.file_name")
    name_error = raise_error(concat(lit("Not the name of a page file: "), file_name))
    key_columns = (
        coalesce(
            regexp_extract(file_name, PAGE_FILE_PATTERN, group).try_cast("long"),
            name_error,
        ).alias(column)
        for group, column in enumerate(("scan_id", "page_offset", "page_id"), start=1)
    )
    return spark.read.text(directory, wholetext=True).select(
        *key_columns, col("value").alias("body")
    )


def parse_page_records(record_type: DataType) -> Column:
    """Parse ``body`` into an array of records, or null if it is not a well-formed JSON array of objects."""
    parsed = parse_json(col("body"), ArrayType(record_type))
    # Filtering a single-element array parses the body once; a conditional expression would parse it twice.
    return get(F.filter(array(parsed), lambda records: forall(records, isnotnull)), 0)


def parse_pages(pages: DataFrame, keys: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Replace each body by its ``records``. Only a malformed page keeps its ``body``, as evidence."""
    parsed = pages.withColumn("records", parse_page_records(build_string_schema(keys)))
    return parsed.withColumn("body", when(isnull("records"), col("body")))


def drop_superseded(parsed: DataFrame) -> DataFrame:
    """Deduplicate well-formed responses by scan and offset, keeping the latest. All malformed responses are kept."""
    return latest_per_key(parsed, _retry_dedup_keys(), ["page_id"])


def select_first_responses(parsed: DataFrame) -> DataFrame:
    """Keep the first well-formed response per scan and offset, truncated to ``page_limit``, and all malformed ones."""
    limited_records = F.filter("records", lambda _, index: index < col("page_limit"))
    return first_per_key(
        parsed.withColumn("records", limited_records), _retry_dedup_keys(), ["page_id"]
    )


def validate_records(
    parsed: DataFrame, validator: Callable[[DataFrame], DataFrame] = check_reports
) -> DataFrame:
    """One row per record and per malformed page, typed by ``check``, with the ``reason`` to reject it, if any."""
    is_malformed = isnull("records").alias("malformed")
    exploded = parsed.select(
        "page_id",
        "body",
        is_malformed,
        posexplode_outer("records").alias("at", "record"),
    )
    records = exploded.where(col("malformed") | isnotnull("record")).select(
        "page_id",
        (col("at") + 1).alias("record_no"),
        "record.*",
        when(col("malformed"), "malformed page").alias("reason"),
        "body",
        "record",
    )
    raw_payload = when(isnotnull("reason"), coalesce("body", to_json("record")))
    return validator(records).withColumn("raw", raw_payload).drop("body", "record")


def store_records(parsed: DataFrame, path: str) -> LoadResult:
    """Write records from parsed responses to ``path``, quarantining malformed pages and invalid records."""
    return write_with_quarantine(
        validate_records(parsed), path, RECORD_POSITION_COLUMNS
    )


def store_legacy_records(parsed: DataFrame, path: str) -> LoadResult:
    """Store the records of the older system's parsed responses at ``path``, and quarantine malformed pages."""
    return write_with_quarantine(
        validate_records(parsed, type_legacy), path, RECORD_POSITION_COLUMNS
    )


def count_records_by_day(pages: DataFrame) -> DataFrame:
    """Count records (``n``) per ``day`` in the latest responses. Records without a valid timestamp get a null day.

    ``n_pages`` and ``n_malformed`` count each retained page once, under its first record's day (null if it has none).
    """
    latest_pages = drop_superseded(parse_pages(pages, ["incident_datetime"]))
    timestamps = posexplode_outer("records.incident_datetime").alias("at", "time")
    exploded = latest_pages.select(isnull("records").alias("malformed"), timestamps)
    return exploded.groupBy(parse_day(col("time")).alias("day")).agg(
        count("at").alias("n"),
        count_if(zeroifnull("at") == 0).alias("n_pages"),
        count_if("malformed").alias("n_malformed"),
    )


def left_out(pages: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return a one-row summary of the pages and records excluded from the daily counts."""

    def sum_or_zero(column: Column | str) -> Column:
        return zeroifnull(F.sum(column))

    return daily_counts.agg(
        sum_or_zero("n_malformed").alias("malformed_pages"),
        (lit(pages.count()) - sum_or_zero("n_pages")).alias("superseded_pages"),
        sum_or_zero(when(isnull("day"), col("n"))).alias("records_without_time"),
    )


def _retry_dedup_keys() -> list[Column | str]:
    return ["scan_id", "page_offset", when(isnull("records"), col("page_id"))]
