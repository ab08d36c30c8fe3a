"""Tests that compare sketch estimates with exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from beatcast.plans.common_sql import IS_PLACED, WEEK_END
from beatcast.plans.deliveries import approx_delay_quantiles, approx_distinct_reports
from beatcast.plans.deliveries_sql import NEW_REPORTS
from beatcast.plans.history import approx_busiest_intersections
from beatcast.reports.sketches import (
    QUANTILES,
    get_top_intersections,
    estimate_distinct_reports,
)
from tests.comparing import index_by_key, collect_sorted_rows, run_sql


@pytest.fixture(params=["dirty_dir", "larger_sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_busiest_intersections_are_within_error_bound(spark, data_dir):
    intersections = run_sql(
        "SELECT intersection FROM incident_history WHERE intersection IS NOT NULL",
        data_dir,
    )
    exact_counts = Counter(intersections["intersection"].to_pylist())
    top_rows = collect_sorted_rows(approx_busiest_intersections(spark, data_dir))
    assert len({name for _, name, *_ in top_rows}) == min(len(exact_counts), 20)
    for (_, name, estimate, n_total), (_, exact_count_at_rank) in zip(
        top_rows, exact_counts.most_common()
    ):
        assert n_total == exact_counts.total()
        assert abs(estimate - exact_counts[name]) <= 0.00025 * n_total
        assert exact_count_at_rank - exact_counts[name] <= 0.0005 * n_total


@pytest.mark.parametrize("n_hot", [5, 1])
def test_hot_keys_are_counted_exactly_at_high_cardinality(spark, n_hot):
    key = when(col("id") < 3_000 * n_hot, col("id") % n_hot).otherwise(col("id"))
    reports_df = spark.range(45_000, numPartitions=6).select(
        key.cast("string").alias("intersection")
    )
    top_rows = collect_sorted_rows(get_top_intersections(reports_df, k=5))
    assert len(top_rows) == 5
    estimates = {int(name): n for _, name, n, _ in top_rows[:n_hot]}
    assert estimates == dict.fromkeys(range(n_hot), 3_000)


def test_distinct_report_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT police_district, {WEEK_END}, count(*) AS n_rows, count(DISTINCT row_id) AS n_reports
        FROM feed_deliveries WHERE {IS_PLACED} GROUP BY ALL ORDER BY ALL
    """
    expected = run_sql(exact_sql, data_dir)
    estimated = index_by_key(
        approx_distinct_reports(spark, data_dir), "district", "week_end"
    )
    np.testing.assert_array_equal(estimated.n_rows, expected["n_rows"])
    np.testing.assert_allclose(estimated.n_reports, expected["n_reports"], rtol=0.04)


def test_distinct_report_estimate_is_within_tolerance_for_large_group(spark):
    group_columns = {
        "police_district": lit("A"),
        "incident_datetime": lit("2024-01-01").cast("timestamp_ntz"),
    }
    deliveries_df = spark.range(600_000).withColumns(
        {"row_id": col("id") % 200_000, **group_columns}
    )
    assert estimate_distinct_reports(deliveries_df).first().n_reports == pytest.approx(
        200_000, rel=0.04
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""
        SELECT police_district AS district, list(date_diff('second', incident_datetime, fetched_at)) AS delays
        FROM ({NEW_REPORTS}) GROUP BY ALL
    """
    estimated = index_by_key(approx_delay_quantiles(spark, data_dir), "district")
    expected = run_sql(exact_sql, data_dir)
    assert len(estimated) == len(expected)
    for expected_row in expected.to_pylist():
        delays = np.array(expected_row["delays"])
        row = estimated.loc[expected_row["district"]]
        assert row.n == len(delays)
        for name, probability in QUANTILES.items():
            assert row[name] in delays
            assert (
                (delays < row[name]).mean() - 0.001
                <= probability
                <= (delays <= row[name]).mean() + 0.001
            )
