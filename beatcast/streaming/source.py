"""Read input tables as streaming sources."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from beatcast.sources.files import get_file_version, find_paths, is_directory
from beatcast.sources.sinks import COMPLETION_MARKER, write_dataset
from beatcast.sources.tables import read_table, table_path

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 256


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the given columns of a table, catching up in ``num_batches`` batches, or more if they would be too large.

    A directory is read in place, so files added later are also picked up. Spark cannot split a single file across
    micro-batches, so a single-file table is staged once as multiple files under ``staging_dir``. Raises ``ValueError``
    if the source file has changed since it was staged.
    """
    df = read_table(spark, data_dir, table).select(*columns)
    path = source_path = table_path(data_dir, table)
    if not is_directory(spark, source_path):
        version_dir = f"of-{get_file_version(spark, source_path)}"
        path = f"{staging_dir}/{version_dir}"
        staged_dirs = [
            marker.split("/")[-2]
            for marker in find_paths(spark, f"{staging_dir}/*/{COMPLETION_MARKER}")
        ]
        if not staged_dirs:
            write_dataset(df, path, maxRecordsPerFile=ceil(df.count() / num_batches))
        elif version_dir not in staged_dirs:
            raise ValueError(
                f"{source_path} has changed since it was streamed; a table that grows must be a folder"
            )
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    files_per_batch = min(max(num_files // num_batches, 1), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
