"""Streaming dashboard reports over deliveries, where an incident report can be revised at any time.

Spark's streaming aggregations cannot retract a row once it is counted. These jobs instead keep each report's current
version in keyed state and incrementally update a small summary table from each micro-batch's revisions.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StructType

from beatcast.functions.calendar import week_end
from beatcast.operators.distribution import broadcast_if_small
from beatcast.operators.series import sum_counts
from beatcast.operators.versions import DELIVERY_ORDER, net_changes
from beatcast.reports import dashboard
from beatcast.reports.districts import newest_by_district
from beatcast.schemas import DELIVERY
from beatcast.sources.stored_table import StoredTable
from beatcast.streaming.base import StreamJob
from beatcast.streaming.versions import track_revisions
from beatcast.workspace import cached

VERSION_COLUMNS = ("row_id", *DELIVERY_ORDER)


class LiveReport(StreamJob):
    """Base class for dashboard reports over current record versions. Each micro-batch publishes atomically."""

    # The summary table's only column besides the tracked columns.
    summary_column = "n"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        tracked_df = (
            spark.createDataFrame([], DELIVERY)
            .withColumns(self.tracked())
            .select(*self.tracked())
        )
        summary_schema = StructType([*tracked_df.schema]).add(
            self.summary_column, "long"
        )
        self.summary = StoredTable(spark, f"{output_dir}/summary", summary_schema)
        self.published = StoredTable(
            spark, f"{output_dir}/published", self.report(self.summary.read()).schema
        )

    @abstractmethod
    def tracked(self) -> dict[str, Column]:
        """Return the column expressions to track for each record version, keyed by name."""

    @abstractmethod
    def report(self, summary: DataFrame) -> DataFrame:
        """Build the dashboard report from the summary table."""

    def summarize(
        self, previous_summary: DataFrame, revisions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Apply a batch of revisions to the summary, which counts current versions grouped by the tracked columns."""
        deltas = net_changes(revisions, list(self.tracked())).withColumnRenamed(
            "delta", "n"
        )
        return sum_counts(deltas.unionByName(previous_summary), *self.tracked()).where(
            col("n") > 0
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return track_revisions(
            stream.withColumns(self.tracked()).select(*VERSION_COLUMNS, *self.tracked())
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as revisions:
            summary = self.summary.replace(
                self.summarize(self.summary.read(before=batch_id), revisions, batch_id),
                batch_id,
            )
        self.published.replace(self.report(summary), batch_id)

    def result(self) -> DataFrame:
        return self.published.read()


class DailyTrend(LiveReport):
    """Daily report counts and their moving average."""

    input_columns = (*VERSION_COLUMNS, "incident_datetime")

    def tracked(self) -> dict[str, Column]:
        return {"day": to_date("incident_datetime")}

    def report(self, summary: DataFrame) -> DataFrame:
        return dashboard.add_moving_average(summary)


class WeeklyMap(LiveReport):
    """Report counts for each district's second-to-last week."""

    input_columns = (*VERSION_COLUMNS, "incident_datetime", "police_district")

    def tracked(self) -> dict[str, Column]:
        return {
            "district": col("police_district"),
            "week_end": week_end("incident_datetime"),
        }

    def report(self, summary: DataFrame) -> DataFrame:
        return dashboard.get_settled_week_counts(summary)


class TopCategories(LiveReport):
    """The top ten categories by report count."""

    input_columns = (*VERSION_COLUMNS, "incident_category")

    def tracked(self) -> dict[str, Column]:
        return {"category": col("incident_category")}

    def report(self, summary: DataFrame) -> DataFrame:
        return dashboard.top_categories(summary)


class LatestReports(LiveReport):
    """The five most recent reports per district."""

    shown_columns = ("incident_datetime", "incident_category", "resolution")
    input_columns = (*VERSION_COLUMNS, "police_district", *shown_columns)
    summary_column = "row_id"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.versions = StoredTable(
            spark, f"{output_dir}/versions", self.summary.schema, ["row_id"]
        )

    def tracked(self) -> dict[str, Column]:
        return {name: col(name) for name in ("police_district", *self.shown_columns)}

    def summarize(
        self, previous_summary: DataFrame, revisions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the latest reports per district after applying a batch of revisions.

        The versions table is read only if a previously listed report leaves its district or is backdated.
        """
        upserted = self.versions.update(revisions, batch_id)
        prev_district = col("previous.police_district")
        prev_time = col("previous.incident_datetime")
        retains_rank = (col("police_district") == prev_district) & (
            col("incident_datetime") >= prev_time
        )
        demoted_ids = revisions.where(~retains_rank.eqNullSafe(True)).select("row_id")
        stale_districts = broadcast_if_small(
            previous_summary.join(demoted_ids, "row_id", "left_semi").select(
                "police_district"
            )
        )
        candidates = previous_summary.join(upserted, "row_id", "left_anti").unionByName(
            upserted
        )
        if not stale_districts.isEmpty():
            reloaded = self.versions.read(before=batch_id + 1).join(
                stale_districts, "police_district", "left_semi"
            )
            candidates = candidates.join(
                stale_districts, "police_district", "left_anti"
            ).unionByName(reloaded)
        return newest_by_district(candidates)

    def report(self, summary: DataFrame) -> DataFrame:
        district = col("police_district").alias("district")
        return newest_by_district(summary).select(
            district, "place", "row_id", *self.shown_columns
        )
