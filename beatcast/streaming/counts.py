"""Running counts over a stream of reports. The state store holds one entry per district and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from beatcast.models.base import CountModel
from beatcast.operators.cleaning import drop_incomplete, has_district_and_day
from beatcast.operators.series import daily_counts
from beatcast.sources.stored_table import StoredTable
from beatcast.streaming.base import StreamJob

DAY_AND_DISTRICT = ("day", "district")


class DailyCounts(StreamJob):
    """Maintain the report count and latest incident timestamp per district and day."""

    input_columns = ("incident_datetime", "police_district")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = StructType.fromDDL(
            "district string, day date, n long, last_time timestamp_ntz"
        )
        self.counts = StoredTable(spark, f"{folder}/counts", schema, DAY_AND_DISTRICT)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return daily_counts(
            stream.where(has_district_and_day()), last_time=F.max("incident_datetime")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.update(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class ForecastMonitor(StreamJob):
    """Compare counts of complete reports per district and day with a fitted model's predictions."""

    input_columns = (
        "incident_datetime",
        "police_district",
        "incident_category",
        "latitude",
    )

    def __init__(self, spark: SparkSession, folder: str, model: CountModel) -> None:
        super().__init__(spark, folder)
        schema = StructType.fromDDL(
            "district string, day date, actual long, prediction long, excess long"
        )
        self.comparison = StoredTable(
            spark, f"{folder}/comparison", schema, DAY_AND_DISTRICT
        )
        self.model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        return daily_counts(drop_incomplete(stream)).withColumnRenamed("n", "actual")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        predictions = self.model.transform(batch).withColumn(
            "prediction", col("estimate").cast("long")
        )
        self.comparison.update(
            predictions.withColumn("excess", col("actual") - col("prediction")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.comparison.read()
