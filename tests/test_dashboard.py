"""Tests for the dashboard reports on handcrafted inputs, and for the refresh job that publishes them."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beatcast.cli import JOBS
from beatcast.models.neighbors import NeighborsRegressor
from beatcast.models.seasonal import SeasonalRegressor
from beatcast.operators.series import daily_counts, weekly_counts
from beatcast.plans.dashboard import daily_refresh
from beatcast.reports import dashboard, forecast
from beatcast.schemas import BOUNDARY_FILE
from beatcast.sources.boundaries import boundary_features
from beatcast.sources.tables import MissingColumnsError
from tests.builders import make_date_range, make_df, report, series, write_tables
from tests.comparing import assert_tables_equal, collect_sorted_rows

# A city's daily totals starting 23 November 2020, and the corresponding published five-day trend.
TOTALS = [306, 318, 351, 257, 411, 272, 281, 329, 357, 292, 298, 333]
EXPECTED_TREND = [
    328.6,
    328.6,
    328.6,
    328.6,
    328.6,
    321.8,
    314.4,
    310.0,
    330.0,
    306.2,
    311.4,
    321.8,
]


def test_daily_trend_matches_published_values(spark):
    days = make_date_range("2020-11-22", len(TOTALS) + 3)
    counts = series(spark, [(None, day, n) for day, n in zip(days, [190, *TOTALS])])
    assert collect_sorted_rows(dashboard.daily_trend(counts)) == list(
        zip(days[1:], [*TOTALS, None, None], [*EXPECTED_TREND, None, None])
    )


def test_single_day_feed_has_no_trend(spark):
    counts = daily_counts(make_df(spark, [report("2024-01-01 10:00"), report(None)]))
    assert dashboard.daily_trend(counts).isEmpty()
    assert dashboard.chart_series(counts, "Out of Town").isEmpty()


def test_missing_day_does_not_shift_district_trend(spark):
    events = [
        ("01", "Early"),
        ("02", "North"),
        ("03", None),
        ("05", "North"),
        ("05", "North"),
        ("05", "Out of Town"),
    ]
    counts = daily_counts(
        make_df(spark, (report(f"2024-01-{day}", district) for day, district in events))
    )
    trend_rows = [
        (district, day.day, n)
        for district, day, n in collect_sorted_rows(
            dashboard.district_trends(counts, "Out of Town")
        )
    ]
    assert trend_rows == [
        *[("Early", day, 0) for day in (2, 3, 5)],
        ("North", 2, 1),
        ("North", 3, 0),
        ("North", 5, 2),
    ]


def test_color_scale_includes_districts_without_geometry(spark):
    events = [
        ("01", "North"),
        ("15", "North"),
        ("15", "New"),
        ("08", "Away"),
        ("14", "Away"),
        ("15", "Away"),
    ]
    counts = weekly_counts(
        make_df(spark, (report(f"2024-01-{day}", district) for day, district in events))
    )
    geojson = '{"features": [{"properties": {"DISTRICT": "NORTH"}, "geometry": {"type": "Polygon"}}]}'
    features = boundary_features(
        make_df(spark, [{"file_id": 1, "geojson": geojson}], BOUNDARY_FILE)
    )
    map_rows = collect_sorted_rows(
        dashboard.weekly_map(counts, features),
        "district",
        "week_end",
        "n",
        "scale_max",
        "geometry_type",
    )
    assert map_rows == [
        ("Away", date(2024, 1, 14), 2, 2, None),
        ("North", date(2024, 1, 14), 0, 2, "Polygon"),
    ]


def test_latest_reports_ranks_null_timestamps_last(spark):
    rows = [
        report(None, row_id=9),
        report("2024-01-01", row_id=1),
        report("2024-01-01", row_id=2),
    ]
    assert collect_sorted_rows(
        dashboard.latest_reports(make_df(spark, rows)), "place", "row_id"
    ) == [(1, 2), (2, 1), (3, 9)]


@pytest.mark.parametrize(
    "regressor",
    [SeasonalRegressor(), NeighborsRegressor(k=4)],
    ids=["seasonal", "neighbors"],
)
def test_overlay_truncates_district_forecasts_and_connects_to_actuals(spark, regressor):
    train_df = series(
        spark,
        [
            (district, day, day.day)
            for district in "AB"
            for day in make_date_range("2020-06-01", 2)
        ],
    )
    observed_df = series(
        spark,
        [("A", date(2020, 12, day), day) for day in (28, 29, 30)]
        + [("A", date(2021, 1, 2), 7)],
    )
    overlay = collect_sorted_rows(
        forecast.forecast_overlay(
            observed_df, regressor.fit(train_df), run_date=date(2021, 1, 12)
        )
    )
    assert overlay[:3] == [
        (date(2020, 12, 29), 29, None),
        (date(2020, 12, 30), 30, 30),
        (date(2021, 1, 2), 7, 2),
    ]
    assert overlay[3:] == [(day, None, 2) for day in make_date_range("2021-01-03", 11)]


def test_refresh_overwrites_incomplete_previous_run(
    spark, sample_dir, dirty_dir, tmp_path
):
    daily_refresh(spark, sample_dir, str(tmp_path), run_date=date(2024, 1, 1))
    Path(tmp_path, "weekly_map/_SUCCESS").unlink()
    for name, n_rows in collect_sorted_rows(
        daily_refresh(spark, dirty_dir, str(tmp_path))
    ):
        published_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert published_df.count() == n_rows
        assert_tables_equal(published_df, JOBS[name](spark, dirty_dir))


def test_refresh_writes_nothing_when_column_is_missing(spark, tmp_path):
    rows = [report("2024-01-01")]
    data_dir = write_tables(
        tmp_path, incident_feed=rows, incident_history=rows, boundary_files=[]
    )
    history_path = tmp_path / "incident_history.parquet"
    pq.write_table(pq.read_table(history_path).drop_columns("latitude"), history_path)
    with pytest.raises(MissingColumnsError, match="incident_history lacks latitude"):
        daily_refresh(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
