"""Paginated scans of an open-data portal.

A scan consists of a table of page requests and a persisted response log. Each pass requests the pages that have no
complete response yet and appends the results to the log, so retrying and resuming are the same operation.
"""

from functools import reduce
from time import sleep
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from beatcast.schemas import PORTAL_PAGE
from beatcast.sources.pages import RECORDS_PER_PAGE, parse_page_records
from beatcast.sources.portal_http import HttpPortal
from beatcast.sources.records import build_string_schema
from beatcast.sources.stored_table import StoredTable

PAGE_KEY = ["scan_id", "page_offset"]
REQUEST_KEY = [*PAGE_KEY, "page_limit"]
RESPONSE_LOG_SCHEMA = (
    StructType([*PORTAL_PAGE])
    .add("page_limit", "long")
    .add("n_records", "integer")
    .add("listing", "string")
)
MAX_ATTEMPTS = 3

# Page offsets are generated in chunks of this size to distribute a long scan across tasks.
PAGES_PER_CHUNK = 10_000


class IncompleteScanError(RuntimeError):
    """Raised when a live scan has missing pages. Fetched pages are persisted, so the scan can be resumed."""


class Scan(NamedTuple):
    """A scan's usable responses, each with its record limit in ``page_limit``, and its missing pages."""

    responses: DataFrame
    missing: DataFrame


def scan_portal(
    spark: SparkSession,
    portal: HttpPortal,
    scan_dir: str,
    max_attempts: int = MAX_ATTEMPTS,
) -> Scan:
    """Fetch the pages missing from the response log in ``scan_dir``, retrying with exponential backoff.

    A response is complete if its record count equals the page's current limit. Short pages are therefore refetched,
    as is the last page of a scan that is resumed with a different limit. A scan cannot be resumed with a different
    URL, sort order or page size.
    """
    response_log = StoredTable(spark, f"{scan_dir}/responses", RESPONSE_LOG_SCHEMA)
    if (
        mismatch := response_log.read()
        .where(col("listing") != portal.listing)
        .select("listing")
        .first()
    ):
        raise ValueError(
            f"{scan_dir} holds a scan of {mismatch.listing}, not of {portal.listing}"
        )
    metadata = {
        "n_records": array_size(parse_page_records(build_string_schema(["row_id"]))),
        "listing": lit(portal.listing),
    }
    request_batches = portal.plan(spark)
    for planned in request_batches:
        for attempt in range(max_attempts):
            pending = _find_pending_requests(planned, response_log.read())
            pass_number = response_log.next_commit()
            if pending.isEmpty():
                break
            if attempt:
                sleep(portal.retry_pause_seconds * 2 ** (attempt - 1))
            response_log.update(
                portal.fetch(pending, pass_number).withColumns(metadata), pass_number
            )
    planned = reduce(DataFrame.unionByName, request_batches)
    responses = response_log.read()
    usable = responses.where("n_records = page_limit OR n_records IS NULL").join(
        planned, REQUEST_KEY, "left_semi"
    )
    return Scan(usable, _find_pending_requests(planned, responses).select(*PAGE_KEY))


def replay_scan(
    responses: DataFrame, limit: int | None = None, page_size: int = RECORDS_PER_PAGE
) -> Scan:
    """Replay previous scans from their logged responses, up to the first ``limit`` records per scan.

    An offset is missing if it has only malformed responses, or has none and is below the scan's maximum offset.
    """
    remaining = lit(2**62 if limit is None else limit) - col("page_offset")
    is_valid = parse_page_records(build_string_schema(["row_id"])).isNotNull()
    stride = page_size * PAGES_PER_CHUNK
    max_offsets = (
        responses.groupBy("scan_id")
        .agg(F.max("page_offset").alias("highest"))
        .where("highest >= 0")
    )
    chunks = max_offsets.withColumn(
        "start", explode(sequence(lit(0), "highest", lit(stride)))
    )
    offsets = sequence(
        "start", least("highest", col("start") + stride - 1), lit(page_size)
    )
    expected = chunks.repartition("scan_id", "start").select(
        "scan_id", explode(offsets), lit(False)
    )
    pages = (
        responses.select(*PAGE_KEY, is_valid.alias("is_good"))
        .union(expected)
        .where(remaining > 0)
    )
    missing = (
        pages.groupBy(*PAGE_KEY)
        .agg(F.max("is_good").alias("answered"))
        .where("NOT answered")
        .select(*PAGE_KEY)
    )
    return Scan(
        responses.where(remaining > 0).withColumn("page_limit", remaining), missing
    )


def _find_pending_requests(planned: DataFrame, responses: DataFrame) -> DataFrame:
    return planned.join(
        responses.where("n_records = page_limit"), REQUEST_KEY, "left_anti"
    )
