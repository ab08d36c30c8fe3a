"""Read and write CSV snapshots of the portal's datasets.

Snapshots written by this library share one header. External exports each have their own columns, and Spark's CSV
reader would apply the first header it sees to all of them. A directory of exports is therefore read with a positional
schema, and fields are then mapped to columns using each file's own header. Exports stored in a DataFrame column are
split into records and fields with regular expressions.
"""

from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    isnull,
    lit,
    ltrim,
    map_from_arrays,
    map_keys,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from beatcast.functions.parsing import format_time
from beatcast.functions.text import null_if_missing
from beatcast.operators.cleaning import (
    LEGACY_COLUMN_MAPPING,
    TRAINING_COLUMNS,
    convert_legacy,
    rename_legacy_columns,
)
from beatcast.operators.distribution import broadcast_if_small
from beatcast.operators.ranking import index_keys
from beatcast.schemas import REPORT, REPORT_COLUMNS
from beatcast.sources.records import check_reports, build_string_schema, type_legacy
from beatcast.workspace import materialize, setting

RECORD_POSITION_COLUMNS = ("file_id", "record_no")

# Multiline CSV files are not splittable across tasks, so limit their size.
RECORDS_PER_FILE = 500_000
MAX_COLUMNS = 10_000

# Quotes are escaped by doubling, backslashes are literal, and whitespace and line breaks in values are preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Regexes for the same dialect. Possessive quantifiers keep matching time linear for fields of any length.
QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
FIELD_PATTERN = rf"(?:{QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
BYTE_ORDER_MARK = "\ufeff"


class ExportFolder(NamedTuple):
    """A directory of CSV exports of any size, each with a single-line header. ``file_id`` is assigned in path order."""

    spark: SparkSession
    path: str


# Either a directory of exports or a DataFrame with ``file_id`` and ``csv_text`` columns.
type Exports = ExportFolder | DataFrame


def write_snapshot(df: DataFrame, path: str) -> None:
    """Overwrite the snapshot at ``path`` with CSV files, each with a header row."""
    time_columns = {
        name: format_time(col(name))
        for name, dtype in df.dtypes
        if dtype in ("date", "timestamp_ntz")
    }
    df.withColumns(time_columns).write.options(
        **CSV_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE
    ).mode("overwrite").csv(path)


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType = REPORT
) -> DataFrame:
    """Read a CSV snapshot. The read fails if any file's header does not match ``schema``."""
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, enforceSchema=False)
    raw = reader.schema(build_string_schema(schema.fieldNames())).csv(path)
    return raw.withColumns(
        {
            name: null_if_missing(col(name)).cast(schema[name].dataType)
            for name in schema.names
        }
    )


def write_records_snapshot(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot at ``path`` with the ``record`` maps, one column per key, and read them back.

    Each returned map contains every key. Only empty fields are read as null.
    """
    spark = records.sparkSession
    key_rows = (
        records.select(explode(map_keys("record"))).distinct().take(MAX_COLUMNS + 1)
    )
    if len(key_rows) > MAX_COLUMNS:
        raise ValueError(f"The records have more than {MAX_COLUMNS} different keys")
    keys = sorted(key for (key,) in key_rows)
    header = keys or [""]
    # In a single-column file, quote empty values so that the record is not written as a blank line.
    empty_value = lit("" if len(header) == 1 else None)
    flattened = records.select(
        *(coalesce(col("record")[key], empty_value) for key in header)
    ).toDF(*header)
    has_case_collision = len({key.lower() for key in keys}) < len(keys)
    with (
        setting(spark, "spark.sql.caseSensitive", "true")
        if has_case_collision
        else nullcontext()
    ):
        write_snapshot(flattened, path)
    stored = (
        spark.read.options(**CSV_DIALECT, multiLine=True)
        .schema(_build_positional_schema(len(header)))
        .csv(path)
    )
    fields = array(
        *(nullif(col(name), lit("")) for name in stored.columns[: len(keys)])
    )
    return stored.select(
        map_from_arrays(lit(keys), fields).cast("map<string, string>").alias("record")
    )


def parse_csv_records(files: Exports, columns: Sequence[str]) -> DataFrame:
    """Parse exports into one row per CSV record, with ``columns`` as strings, resolved from each file's header.

    All other columns, including the portal's system columns, are dropped. ``raw`` holds the record's CSV text, and
    ``reason`` is set if the record has more fields than the header.
    """
    records = (
        _split_csv_text(files, columns)
        if isinstance(files, DataFrame)
        else _scan_csv_folder(files, columns)
    )
    # Transform the array once: per-column expressions would generate a method too large for the JVM to compile.
    return records.withColumn("values", transform("values", null_if_missing)).select(
        *RECORD_POSITION_COLUMNS,
        *(col("values")[index].alias(name) for index, name in enumerate(columns)),
        when(col("n_fields") > col("width"), "surplus fields").alias("reason"),
        "raw",
    )


def current_records(files: Exports) -> DataFrame:
    """Parse, cast and validate current-format exports, setting a rejection ``reason`` on invalid records."""
    return check_reports(parse_csv_records(files, REPORT_COLUMNS))


def parse_legacy_records(files: Exports) -> DataFrame:
    """Parse legacy exports into the current column names, types and casing. Malformed values become null."""
    return convert_legacy(
        rename_legacy_columns(
            type_legacy(parse_csv_records(files, list(LEGACY_COLUMN_MAPPING)))
        )
    )


def legacy_records(files: Exports) -> DataFrame:
    """Parse legacy exports into training reports, setting a rejection ``reason`` on invalid records."""
    reports = parse_legacy_records(files)
    required = ("date", "category", "x", "pddistrict")
    errors = (
        when(isnull(LEGACY_COLUMN_MAPPING[name]), f"missing or invalid {name}")
        for name in required
    )
    return reports.select(
        *RECORD_POSITION_COLUMNS,
        *TRAINING_COLUMNS,
        coalesce("reason", *errors).alias("reason"),
        "raw",
    )


def _split_csv_text(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    text = ltrim("csv_text", lit(BYTE_ORDER_MARK))
    lines = files.select(
        "file_id", regexp_extract_all(text, lit(RECORD_PATTERN), 0).alias("lines")
    )
    data_lines = posexplode(F.slice("lines", 2, size("lines"))).alias("at", "raw")
    records = _with_header_layout(lines, get("lines", 0), columns).select(
        "file_id", "width", "places", data_lines
    )
    values = transform("places", lambda index: _unquote(get("fields", index)))
    tokenized = records.withColumn("fields", _split_fields("raw"))
    return tokenized.withColumns(
        {"record_no": col("at") + 1, "values": values, "n_fields": size("fields")}
    )


def _scan_csv_folder(source: ExportFolder, columns: Sequence[str]) -> DataFrame:
    """Read a directory of CSV exports, with one scan per combination of header field count and line ending."""
    spark = source.spark
    path = col("_metadata.file_path").alias("path")
    lines = spark.read.text(source.path, lineSep="\n", recursiveFileLookup=True).where(
        "_metadata.file_block_start = 0"
    )
    lines = lines.select(path, "value", monotonically_increasing_id().alias("at"))
    headers = lines.where(col("value").rlike(f"[^\r{BYTE_ORDER_MARK}]")).groupBy("path")
    headers = materialize(
        headers.agg(ltrim(min_by("value", "at"), lit(BYTE_ORDER_MARK)).alias("line"))
    )
    layouts = _with_header_layout(headers, rtrim("line", lit("\r")), columns)
    line_separator = when(col("line").endswith("\r"), "\r\n").otherwise("\n")
    file_groups = (
        layouts.groupBy("width", line_separator).agg(collect_list("path")).collect()
    )

    def read_file_group(n_fields: int, line_ending: str, paths: list[str]) -> DataFrame:
        options = CSV_DIALECT | {
            "lineSep": line_ending,
            "columnNameOfCorruptRecord": "uneven",
        }
        reader = spark.read.options(**options, multiLine=True, recursiveFileLookup=True)
        df = (
            reader.schema(_build_positional_schema(n_fields).add("uneven", "string"))
            .csv(source.path)
            .where(path.isin(paths))
        )
        return df.select(
            path,
            array(*_build_positional_schema(n_fields).names).alias("fields"),
            "uneven",
        )

    records = reduce(
        DataFrame.union,
        (read_file_group(*group) for group in file_groups or [(1, "\n", [])]),
    )
    numbered_records = records.mapInArrow(
        _number_records, StructType([*records.schema]).add("record_no", "integer")
    )
    file_metadata = layouts.select("path", "width", "places").join(
        index_keys(headers, "path", "file_id"), "path"
    )
    return numbered_records.join(broadcast_if_small(file_metadata), "path").withColumns(
        {
            "values": transform("places", lambda index: get("fields", index)),
            "n_fields": array_size(_split_fields(btrim("uneven", lit("\r\n")))),
            "raw": coalesce(
                btrim("uneven", lit("\r\n")),
                array_join(transform("fields", _quote), ",", ""),
            ),
        }
    )


def _number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a 1-based ``record_no`` within each file. A single task reads each file in order, so no sort is needed."""
    last_path, last_number = None, 0
    for batch in filter(len, batches):
        file_indices = batch["path"].dictionary_encode().indices.to_numpy()
        record_numbers = (
            np.arange(len(file_indices))
            - np.searchsorted(file_indices, file_indices)
            + 1
        )
        record_numbers[file_indices == 0] += (
            last_number if batch["path"][0].as_py() == last_path else 0
        )
        last_path = batch["path"][-1].as_py()
        last_number = record_numbers[-1]
        yield batch.append_column("record_no", pa.array(record_numbers, pa.int32()))


def _with_header_layout(
    files: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the header's field count (``width``) and the indices of ``columns`` in it (``places``, -1 if absent)."""
    column_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in columns)
    )
    with_header = files.withColumn("header", transform(_split_fields(header), _unquote))
    return with_header.withColumns({"width": size("header"), "places": column_indices})


def _build_positional_schema(n_fields: int) -> StructType:
    return build_string_schema([f"_c{index}" for index in range(n_fields)])


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)


def _split_fields(record: Column | str) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, f"^{QUOTED_FIELD_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
