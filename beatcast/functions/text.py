"""Column expressions for normalizing case and missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, substr, substring, upper, when

# Values treated as null in a CSV snapshot.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")


def sentence_case(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest: ``STOLEN MOTOR`` becomes ``Stolen motor``."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)
