"""Type casting and validation for string-valued records from JSON pages and CSV snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from beatcast.functions.parsing import (
    parse_day,
    parse_integer,
    parse_number,
    parse_time,
)

# Parsers for the non-string report columns. Their order determines which validation error is reported.
PARSERS = {
    "row_id": parse_integer,
    "incident_datetime": parse_time,
    "incident_date": parse_day,
    "latitude": parse_number,
    "longitude": parse_number,
}

# Parsers for the non-string legacy columns. The date remains a string until conversion to the current schema.
LEGACY_PARSERS = {"case_no": parse_integer, "x": parse_number, "y": parse_number}


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with one string field per name."""
    return StructType([StructField(name, StringType()) for name in names])


def cast_report_columns(records: DataFrame) -> DataFrame:
    """Cast any report columns present to their declared types. Malformed values become null."""
    return records.withColumns(
        {name: PARSERS[name](col(name)) for name in _typed_columns(records)}
    )


def type_legacy(records: DataFrame) -> DataFrame:
    """Cast any legacy columns present to their declared types. Malformed values become null."""
    columns = (name for name in LEGACY_PARSERS if name in records.columns)
    return records.withColumns(
        {name: LEGACY_PARSERS[name](col(name)) for name in columns}
    )


def check_reports(records: DataFrame) -> DataFrame:
    """Cast and validate records, setting a rejection ``reason`` on invalid rows that do not already have one.

    ``row_id`` is required. Other values may be null, but not malformed.
    """
    columns = _typed_columns(records)
    typed = cast_report_columns(records.withColumn("given", struct(*columns)))
    cast_errors = (
        when(isnotnull(f"given.{name}") & isnull(name), f"invalid {name}")
        for name in columns
    )
    reason = coalesce(
        "reason", when(isnull("given.row_id"), "missing row_id"), *cast_errors
    )
    return typed.withColumn("reason", reason).drop("given")


def _typed_columns(records: DataFrame) -> list[str]:
    return [name for name in PARSERS if name in records.columns]
