"""Schemas of the input tables. Timestamps are in local time, without a time zone."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Sequence[str]) -> StructType:
    """Return a new schema containing the named fields, in the given order."""
    return StructType([schema[name] for name in names])


REPORT = _build_schema(
    row_id=LongType(),
    incident_datetime=TimestampNTZType(),
    incident_date=DateType(),
    incident_day_of_week=StringType(),
    police_district=StringType(),
    incident_category=StringType(),
    incident_subcategory=StringType(),
    incident_description=StringType(),
    resolution=StringType(),
    intersection=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)
REPORT_COLUMNS = tuple(REPORT.fieldNames())

DELIVERY = StructType(
    [*_build_schema(delivery_id=LongType(), fetched_at=TimestampNTZType()), *REPORT]
)

LEGACY_RECORD = _build_schema(
    case_no=LongType(),
    category=StringType(),
    descript=StringType(),
    dayofweek=StringType(),
    date=StringType(),
    time=StringType(),
    pddistrict=StringType(),
    resolution=StringType(),
    x=DoubleType(),
    y=DoubleType(),
)

PORTAL_PAGE = _build_schema(
    page_id=LongType(),
    scan_id=LongType(),
    page_offset=LongType(),
    fetched_at=TimestampNTZType(),
    body=StringType(),
)

SNAPSHOT_FILE = _build_schema(
    file_id=LongType(), dataset=StringType(), csv_text=StringType()
)

BOUNDARY_FILE = _build_schema(
    file_id=LongType(), file_name=StringType(), geojson=StringType()
)

TABLES = {
    "incident_history": REPORT,
    "incident_feed": REPORT,
    "feed_deliveries": DELIVERY,
    "legacy_incidents": LEGACY_RECORD,
    "portal_pages": PORTAL_PAGE,
    "snapshot_files": SNAPSHOT_FILE,
    "boundary_files": BOUNDARY_FILE,
}

# Name prefix of the portal's internal metadata columns.
SYSTEM_COLUMN_PREFIX = ":"
