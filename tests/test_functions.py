"""Tests for the calendar, parsing and text column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, LongType

from beatcast.functions.calendar import (
    date_range,
    date_spine,
    format_day,
    seconds_between,
    week_end,
)
from beatcast.functions.parsing import (
    format_time,
    parse_integer,
    parse_json,
    parse_number,
    parse_time,
)
from beatcast.functions.text import null_if_missing, sentence_case
from tests.builders import make_date_range


def assert_maps_to_expected(spark, column_fn, expected: dict) -> None:
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    result = (
        input_df.select("text", column_fn(col("text")).alias("value"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(result["text"], result["value"])) == expected


def test_parse_time_accepts_only_valid_portal_timestamps(spark):
    malformed = [
        "2023-02-29T00:00:00.000",
        "2024-01-05T24:00:00.000",
        "2024-01-05T10:00:60.000",
        "0000-01-01T00:00:00.000",
        "2024-01-05T10:00:00.000Z",
        "2024-01-05T10:00:00.000\n",
        "2024-01-05 10:00:00.000",
        "2024-1-5T10:00:00.000",
        "2024-01-05",
        "",
        None,
    ]
    valid = {
        "2024-02-29T23:59:59.999": datetime(2024, 2, 29, 23, 59, 59, 999_000),
        "2024-03-10T02:30:00.000": datetime(2024, 3, 10, 2, 30),
    }
    assert_maps_to_expected(spark, parse_time, valid | dict.fromkeys(malformed))


def test_format_time_round_trips_timestamps(spark):
    texts = [
        "2024-03-10T02:30:00.000",
        "2024-03-10T02:30:00.120",
        "2024-03-10T02:30:00.123456",
    ]
    assert_maps_to_expected(
        spark,
        lambda text: format_time(text.cast("timestamp_ntz")),
        dict(zip(texts, texts)),
    )


def test_integers_and_numbers_are_parsed_strictly(spark):
    assert_maps_to_expected(
        spark,
        parse_integer,
        {"-7": -7, "007": 7} | dict.fromkeys(["1.0", " 1", "1e3", "9" * 19, ""]),
    )
    rejected = ["NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", ""]
    assert_maps_to_expected(
        spark,
        parse_number,
        {"-1.5": -1.5, ".5": 0.5, "1E-3": 0.001} | dict.fromkeys(rejected),
    )


def test_parse_json_requires_single_complete_document(spark):
    malformed = [
        "[1] x",
        "[1],[2]",
        "[1]]",
        "[1",
        "1",
        "null",
        "",
        "[1],null] <html>",
        "[1] , null ]",
        "[1],[2]] x",
    ]
    expected = {" [1, 2]\n": [1, 2], "[]": [], "[1,null]": [1, None]} | dict.fromkeys(
        malformed
    )
    assert_maps_to_expected(
        spark, lambda text: parse_json(text, ArrayType(LongType())), expected
    )


def test_sentence_case_changes_only_case(spark):
    expected = {
        "VEHICLE THEFT": "Vehicle theft",
        "östVANE": "Östvane",
        " PARK ": " park ",
        "": "",
        None: None,
    }
    assert_maps_to_expected(spark, sentence_case, expected)


def test_null_if_missing_matches_only_exact_markers(spark):
    assert_maps_to_expected(
        spark,
        null_if_missing,
        {"NA": None, "": None, "null": None, " NA": " NA", "Null": "Null"},
    )


def test_weeks_include_all_of_sunday(spark):
    expected = {
        "2021-01-04 00:00:00": date(2021, 1, 10),
        "2021-01-10 23:59:59": date(2021, 1, 10),
        "2021-01-11 00:00:00": date(2021, 1, 17),
    }
    assert_maps_to_expected(
        spark, lambda text: week_end(text.cast("timestamp_ntz")), expected
    )


def test_wall_clock_times_ignore_daylight_saving(spark):
    midnight = lit("2024-03-10 00:00:00").cast("timestamp_ntz")
    assert_maps_to_expected(
        spark,
        lambda text: seconds_between(midnight, text.cast("timestamp_ntz")),
        {"2024-03-10 04:00": 14_400},
    )
    assert_maps_to_expected(
        spark,
        lambda text: format_day(text.cast("timestamp_ntz")),
        {"2024-03-10 23:30": "2024-03-10"},
    )


def test_date_ranges_are_never_descending(spark):
    end_date = lit(date(2024, 3, 1))
    expected = {"2024-02-28": make_date_range("2024-02-28", 3), "2024-03-02": None}
    assert_maps_to_expected(
        spark, lambda text: date_range(text.cast("date"), end_date), expected
    )
    assert_maps_to_expected(
        spark,
        lambda text: date_spine(text.cast("date")),
        {"2021-01-12": make_date_range("2021-01-02", 12)},
    )
