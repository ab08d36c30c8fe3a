"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


class StreamJob(ABC):
    """A job that incrementally updates a result in ``folder`` and resumes from the checkpoint stored there.

    Late data is never dropped: reports can arrive months late, so no job sets a watermark.
    """

    input_columns: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since Spark can replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose updated rows form each micro-batch."""
        return stream

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, which can be started with any trigger."""
        stream_writer = self.prepare(
            stream.select(*self.input_columns)
        ).writeStream.outputMode("update")
        return stream_writer.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self.result()
