"""Tests for the time series, ranking and selection operators."""

from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatcast.operators.cleaning import drop_prefixed_columns
from beatcast.operators.ranking import index_keys
from beatcast.operators.recency import newest_rows, get_latest_fraction
from beatcast.operators.series import (
    drop_last_periods,
    drop_tail,
    extend_horizon,
    resample_daily,
    collect_series_arrays,
)
from beatcast.operators.smoothing import smooth
from tests.builders import make_date_range, make_df, report, series
from tests.comparing import collect_sorted_rows

hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

# Maps each row_id to (incident_date, number of copies).
reports_by_id = st.dictionaries(
    st.integers(-5, 5) | st.integers(-(2**63), 2**63 - 1),
    st.tuples(
        st.sampled_from([None, *make_date_range("2024-01-01", 2)]), st.integers(1, 4)
    ),
    max_size=12,
)


def sort_newest_first(reports: dict) -> list[dict]:
    rows = [
        {"row_id": row_id, "incident_date": day}
        for row_id, (day, n_copies) in reports.items()
        for _ in range(n_copies)
    ]
    return sorted(
        rows,
        key=lambda row: (row["incident_date"] or date.min, row["row_id"]),
        reverse=True,
    )


@hypothesis_settings
@given(reports=reports_by_id, tenths=st.integers(0, 10))
def test_latest_fraction_matches_full_sort(spark, reports, tenths):
    rows = sort_newest_first(reports)
    latest_df = get_latest_fraction(
        make_df(spark, rows).repartition(2), Fraction(tenths, 10)
    )
    assert collect_sorted_rows(latest_df, "row_id") == sorted(
        (row["row_id"],) for row in rows[: len(rows) * tenths // 10]
    )


@hypothesis_settings
@given(reports=reports_by_id, n=st.integers(0, 12))
def test_newest_rows_matches_full_sort(spark, reports, n):
    rows = sort_newest_first(reports)
    latest_df = newest_rows(make_df(spark, rows).repartition(2), n, ranked_surplus=2)
    assert collect_sorted_rows(latest_df, "place", "row_id") == list(
        enumerate((row["row_id"] for row in rows[:n]), start=1)
    )


@hypothesis_settings
@given(
    events=st.lists(
        st.tuples(
            st.sampled_from("AB"), st.sampled_from(make_date_range("2024-02-25", 20))
        ),
        max_size=15,
    )
)
def test_resample_daily_preserves_counts_and_fills_gaps(spark, events):
    resampled = collect_sorted_rows(
        resample_daily(make_df(spark, (report(str(day), name) for name, day in events)))
    )
    assert all(n == events.count((name, day)) for name, day, n in resampled)
    for district in {name for name, _ in events}:
        event_days = [day for name, day in events if name == district]
        expected_days = make_date_range(
            str(min(event_days)), (max(event_days) - min(event_days)).days + 1
        )
        assert [day for name, day, _ in resampled if name == district] == expected_days


def test_moving_average_uses_row_window_and_backfills_leading_nulls(spark):
    days = [*make_date_range("2024-01-01", 3), *make_date_range("2024-02-01", 3)]
    counts = [("long", day, n) for n, day in enumerate(days, start=1)] + [
        ("short", day, 1) for day in days[:4]
    ]
    smoothed = collect_sorted_rows(smooth(series(spark, counts), by=["district"]))
    assert [row[3:] for row in smoothed] == [
        *[(None, 3)] * 4,
        (3, 3),
        (4, 4),
        *[(None, None)] * 4,
    ]


@pytest.mark.parametrize(
    ("n", "overall", "per_district"),
    [(0, 24, 12), (10, 14, 2), (13, 11, 0), (30, 0, 0)],
)
def test_drops_trailing_rows_overall_and_per_district(spark, n, overall, per_district):
    rows = [
        (name, day, 31 - day.day)
        for name in "AB"
        for day in make_date_range("2024-01-01", 12)
    ]
    counts_df = series(spark, rows)
    assert (
        collect_sorted_rows(drop_tail(counts_df, n, ["district", "day"]))
        == rows[:overall]
    )
    assert (
        collect_sorted_rows(drop_last_periods(counts_df, n, ["district"]))
        == rows[:per_district] + rows[12 : 12 + per_district]
    )


def test_horizon_days_are_null_and_stay_aligned_in_arrays(spark):
    days = make_date_range("2024-02-28", 3)
    counts_df = series(spark, [("A", days[0], 5)])
    assert collect_sorted_rows(extend_horizon(counts_df, 0)) == [("A", days[0], 5)]
    arrays_df = collect_series_arrays(
        extend_horizon(counts_df, by=["district"]), ["district"], "day", "n"
    )
    assert collect_sorted_rows(arrays_df) == [("A", days, [5, None, None])]


def test_index_keys_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [f"key {i}" for i in range(50)]
    indexed_df = index_keys(
        session.createDataFrame([(name,) for name in names * 2], "name string"),
        "name",
        "at",
    )
    assert collect_sorted_rows(indexed_df, "at", "name") == list(
        enumerate(sorted(names))
    )


def test_system_columns_are_dropped(spark):
    df = spark.createDataFrame([(1, 2, 3)], [":id", "a:b", ":@computed_region"])
    assert drop_prefixed_columns(df).columns == ["a:b"]
