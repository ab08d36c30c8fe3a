"""Filtering reports for training and mapping legacy records to the current schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull, struct, to_json, when

from beatcast.functions.parsing import parse_time
from beatcast.functions.text import sentence_case
from beatcast.schemas import SYSTEM_COLUMN_PREFIX

# Maps legacy column names to the current columns that they substitute for.
LEGACY_COLUMN_MAPPING = {
    "date": "incident_datetime",
    "dayofweek": "incident_day_of_week",
    "pddistrict": "police_district",
    "category": "incident_category",
    "x": "latitude",
}
TRAINING_COLUMNS = (
    "incident_datetime",
    "incident_day_of_week",
    "police_district",
    "incident_category",
)


def has_location() -> Column:
    """Check that the latitude is neither null nor NaN. The longitude is not checked."""
    return isnotnull("latitude") & ~isnan("latitude")


def is_complete() -> Column:
    """Check that a report has a category, a location and a district."""
    return (
        isnotnull("incident_category") & has_location() & isnotnull("police_district")
    )


def has_district_and_day() -> Column:
    """Check that a report has a non-null incident timestamp and district."""
    return isnotnull("incident_datetime") & isnotnull("police_district")


def drop_incomplete(reports: DataFrame) -> DataFrame:
    """Drop reports that lack the category, location or district required for training."""
    return reports.where(is_complete())


def drop_prefixed_columns(
    df: DataFrame, prefix: str = SYSTEM_COLUMN_PREFIX
) -> DataFrame:
    """Drop every column whose name starts with ``prefix``."""
    return df.drop(*(name for name in df.columns if name.startswith(prefix)))


def rename_legacy_columns(legacy_df: DataFrame) -> DataFrame:
    """Drop the portal's system columns and rename legacy columns to match the current schema."""
    return drop_prefixed_columns(legacy_df).withColumnsRenamed(LEGACY_COLUMN_MAPPING)


def convert_legacy(renamed_df: DataFrame) -> DataFrame:
    """Convert renamed legacy records to the current types and casing. No rows are dropped."""
    return renamed_df.withColumns(
        {
            "incident_datetime": parse_time(col("incident_datetime")),
            "police_district": sentence_case("police_district"),
            "incident_category": sentence_case("incident_category"),
        }
    )


def has_malformed_date() -> Column:
    """Check whether a legacy record's date is non-null but cannot be parsed."""
    return isnotnull("date") & parse_time(col("date")).isNull()


def harmonize_legacy(legacy_df: DataFrame) -> DataFrame:
    """Map legacy records to the current schema, keeping those that are complete or have a malformed date.

    Records with a malformed date have ``reason`` set, and ``raw`` holds the original record as JSON.
    """
    flagged_df = legacy_df.withColumn(
        "reason", when(has_malformed_date(), "invalid date")
    )
    flagged_df = flagged_df.withColumn(
        "raw", when(isnotnull("reason"), to_json(struct(legacy_df["*"])))
    )
    filtered_df = rename_legacy_columns(flagged_df).where(
        is_complete() | isnotnull("reason")
    )
    return convert_legacy(filtered_df).select(
        "case_no", *TRAINING_COLUMNS, "reason", "raw"
    )
