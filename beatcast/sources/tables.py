"""Read input tables, stored as Parquet files or directories named ``<table>.parquet`` in one input directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatcast.schemas import TABLES


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def table_path(data_dir: str | None, table: str) -> str:
    """Return the path of a table in the input directory."""
    if data_dir is None:
        raise ValueError(
            f"The job needs the table {table}, but was given no input folder"
        )
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_required(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns and fail fast if any are missing, since Spark would silently fill them with nulls."""
    actual_columns = spark.read.parquet(table_path(data_dir, table)).columns
    if missing := [name for name in columns if name not in actual_columns]:
        raise MissingColumnsError(f"{table} lacks {', '.join(missing)}")
    return read_table(spark, data_dir, table).select(*columns)
