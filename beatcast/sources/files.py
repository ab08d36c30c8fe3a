"""File and directory utilities for any file system that Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from beatcast.operators.distribution import broadcast_if_small
from beatcast.operators.ranking import index_keys


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(path) or ()
    )


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def get_file_version(spark: SparkSession, location: str) -> str:
    """Return a version string built from the file's size and modification time, for change detection."""
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def read_documents(spark: SparkSession, directory: str, column: str) -> DataFrame:
    """Read one row per file: ``file_id`` (assigned in path order), ``file_name``, and its text in ``column``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    indexed_files = files.join(
        broadcast_if_small(index_keys(files, "path", "file_id")), "path"
    )
    file_name = substring_index("path", "/", -1).alias("file_name")
    return indexed_files.select(
        "file_id", file_name, col("content").cast("string").alias(column)
    )


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, since PySpark has no file listing API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
