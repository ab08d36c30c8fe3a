"""Strict conversions between the portal's string values and typed columns.

Spark's casts are lenient: they accept ``2024-1-5``, surrounding whitespace and ``1d``. These parsers validate
the format first and return null for malformed values, so callers can quarantine the record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    json_array_length,
    length,
    lit,
    overlay,
    right,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

# Portal formats for timestamps (yyyy-MM-ddTHH:mm:ss.SSS), integers and decimal numbers.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_time(text: Column) -> Column:
    """Parse a portal timestamp as ``timestamp_ntz``, returning null if it is invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse a portal timestamp as a date, returning null if it is invalid."""
    return parse_time(text).cast("date")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if it is malformed or overflows."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, returning null if it is malformed or not finite."""
    value = text.try_cast("double")
    return when((F.abs(value) < float("inf")) & text.rlike(NUMBER_PATTERN), value)


def format_time(timestamp: Column) -> Column:
    """Convert a date or timestamp to the portal's format, preserving any sub-millisecond precision."""
    text = overlay(
        timestamp.cast("timestamp_ntz").cast("string"), lit("T"), len("yyyy-MM-ddT")
    )
    return concat(
        text, right(lit(".000"), len("yyyy-MM-ddTHH:mm:ss.SSS") - length(text))
    )


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse exactly one well-formed JSON document of ``data_type``, returning null for anything else.

    ``from_json`` ignores trailing content and accepts a single object as an array. Parsing the text as the first
    element of a two-element array rejects both cases, unless the text closes the wrapper array itself. That
    happens if and only if prepending an opening bracket is enough to make it a valid array.
    """
    prefixed = concat(lit("["), text)
    closes_wrapper = (
        text.rlike(r",\s*null\s*\]") & json_array_length(prefixed).isNotNull()
    )
    wrapped = from_json(
        when(~closes_wrapper, concat(prefixed, lit(",null]"))),
        ArrayType(data_type),
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable through a one-element array, so the JSON is parsed only once.
    return transform(
        array(wrapped), lambda pair: when((size(pair) == 2) & pair[1].isNull(), pair[0])
    )[0]
