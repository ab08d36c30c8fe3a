"""Builders for small test inputs. Rows are dictionaries, and omitted columns default to null."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatcast.schemas import REPORT, TABLES
from beatcast.sources.tables import table_path


def report(time: str | None, district: str | None = "North", **overrides) -> dict:
    """Build a complete report row, then apply any column ``overrides``."""
    timestamp = datetime.fromisoformat(time) if time else None
    fields = {
        "incident_datetime": timestamp,
        "incident_date": timestamp and timestamp.date(),
        "police_district": district,
    }
    return {
        "row_id": 0,
        **fields,
        "incident_category": "Theft",
        "latitude": 1.0,
        **overrides,
    }


def make_date_range(start_date: str, num_days: int) -> list[date]:
    """Return ``num_days`` consecutive dates beginning at ``start_date``."""
    return [
        date.fromisoformat(start_date) + timedelta(days=offset)
        for offset in range(num_days)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = REPORT
) -> DataFrame:
    """Create a DataFrame from row dictionaries."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def series(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(district, day, n)`` tuples."""
    return spark.createDataFrame(list(rows), "district string, day date, n long")


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each input table as a single Parquet file and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def add_table_file(data_dir: Path, table: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet part file to an input table stored as a directory."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), data_dir / file_name
    )
    (data_dir / file_name).rename(table_dir / file_name)
