"""Streaming jobs that ingest deliveries and portal responses into stored tables.

Deduplication across micro-batches uses Spark's keyed state, so a batch never has to read the target tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date, when
from pyspark.sql.types import StructType

from beatcast.operators.versions import DELIVERY_ORDER
from beatcast.schemas import DELIVERY, REPORT_COLUMNS, select_fields
from beatcast.sources.pages import (
    RECORD_POSITION_COLUMNS,
    validate_records,
    parse_pages,
)
from beatcast.sources.stored_table import StoredTable
from beatcast.streaming.base import StreamJob
from beatcast.streaming.versions import keep_latest_versions
from beatcast.workspace import cached

SUMMARY_COLUMNS = (
    "incident_datetime",
    "police_district",
    "incident_category",
    "resolution",
)


class DeliveryArchive(StreamJob):
    """Archive each delivery exactly once, dropping duplicates resent by the source."""

    input_columns = ("delivery_id", "fetched_at", "row_id", *SUMMARY_COLUMNS)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = select_fields(DELIVERY, self.input_columns).add("fetch_day", "date")
        self.archive = StoredTable(spark, f"{output_dir}/archive", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["delivery_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.archive.update(
            batch_df.withColumn("fetch_day", to_date("fetched_at")), batch_id
        )

    def result(self) -> DataFrame:
        return self.archive.read().select(
            "delivery_id", "fetch_day", *self.input_columns[1:]
        )


class CurrentReports(StreamJob):
    """Upsert the latest delivered version of each report. Late-arriving older versions are ignored."""

    input_columns = (*REPORT_COLUMNS, "delivery_id", "fetched_at")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.reports = StoredTable(
            spark,
            f"{output_dir}/reports",
            select_fields(DELIVERY, self.input_columns),
            ["row_id"],
        )

    def start_from(self, feed: DataFrame) -> None:
        """Bootstrap the table from the feed, unless it already has commits."""
        if not self.reports.commits():
            null_delivery_columns = {
                name: lit(None).cast(DELIVERY[name].dataType) for name in DELIVERY_ORDER
            }
            self.reports.replace(feed.withColumns(null_delivery_columns), 0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return keep_latest_versions(stream, ["row_id"], DELIVERY_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reports.update(batch_df, batch_id + 1)

    def result(self) -> DataFrame:
        return self.reports.read()


class PageIngest(StreamJob):
    """Upsert each report from the latest response that contains it. Invalid pages and records are quarantined."""

    input_columns = ("page_id", "body")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        position_schema = StructType.fromDDL("page_id long, record_no int")
        report_schema = StructType(
            [*position_schema, *select_fields(DELIVERY, ["row_id", *SUMMARY_COLUMNS])]
        )
        quarantine_schema = StructType(
            [*position_schema, *StructType.fromDDL("reason string, raw string")]
        )
        self.reports = StoredTable(
            spark, f"{output_dir}/reports", report_schema, ["row_id"]
        )
        self.quarantine = StoredTable(
            spark, f"{output_dir}/quarantine", quarantine_schema, ["page_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = validate_records(parse_pages(stream, ["row_id", *SUMMARY_COLUMNS]))
        quarantine_keys = [
            when(isnotnull("reason"), col(name)) for name in RECORD_POSITION_COLUMNS
        ]
        return keep_latest_versions(
            records, ["row_id", *quarantine_keys], RECORD_POSITION_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as records:
            self.quarantine.update(records.where(isnotnull("reason")), batch_id)
            self.reports.update(records.where(isnull("reason")), batch_id)

    def result(self) -> DataFrame:
        return self.reports.read().select("row_id", "page_id", *SUMMARY_COLUMNS)
