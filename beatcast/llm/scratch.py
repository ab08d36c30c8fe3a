"""Temporary storage in the shared directory for the intermediate tables of multi-step jobs."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from beatcast.workspace import get_shared_dir

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """A new folder under ``spark.checkpoint.dir`` that is removed at the end of a ``with`` block.

    A stored table survives the loss of any executor, so the shuffle files that led to it are freed at once.
    Whatever is to outlive the block must be materialized inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        self._cleanup_before = self._spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
        self._spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, self._cleanup_before)
        self._remove(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[stored_df] = path
        return stored_df

    def release(self, *stored_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``store``. They must not be read afterwards."""
        for df in stored_dfs:
            self._remove(self._paths.pop(df))

    def _remove(self, scratch_path: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
