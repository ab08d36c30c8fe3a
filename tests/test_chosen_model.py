"""End-to-end tests for selecting a model from raw files and publishing reports with it."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from beatcast import cli
from beatcast.models.storage import load_model
from beatcast.plans import dashboard, forecasts, ingest, tuning
from beatcast.plans.ingest_sql import SNAPSHOTS_TO_TRAINING_SERIES
from beatcast.reports.eras import SERIES_KEY
from tests.builders import make_date_range, report, write_tables
from tests.comparing import (
    assert_tables_equal,
    index_by_key,
    collect_sorted_rows,
    run_sql,
)
from tests.dirty_tables import make_dirty_tables


def test_snapshot_pipeline_selects_model_with_lowest_test_error(
    spark, dirty_dir, tmp_path
):
    for file in make_dirty_tables()["snapshot_files"]:
        (tmp_path / file["dataset"]).mkdir(exist_ok=True)
        (tmp_path / file["dataset"] / f"{file['file_id']}.csv").write_bytes(
            file["csv_text"].encode()
        )
    directories = (f"{tmp_path}/{name}" for name in ("out", "current", "legacy"))
    predictions = index_by_key(
        tuning.snapshots_to_chosen_model(spark, None, *directories), *SERIES_KEY
    )
    expected_series = run_sql(
        f"FROM ({SNAPSHOTS_TO_TRAINING_SERIES}) ORDER BY era, district, day", dirty_dir
    )
    assert list(predictions.n) == expected_series["n"].to_pylist()[:-10]
    test_rows = predictions[predictions.is_test]
    mae_by_family = {
        family: (test_rows[f"{family}_prediction"] - test_rows.n).abs().mean()
        for family in tuning.FAMILIES
    }
    (family,) = set(predictions.family)
    assert mae_by_family[family] == min(mae_by_family.values())
    assert list(predictions.prediction) == list(predictions[f"{family}_prediction"])
    assert spark.read.parquet(f"{tmp_path}/out/candidates").count() == 142


def test_daily_job_selects_once_and_reuses_saved_model(spark, tmp_path, monkeypatch):
    history = [
        report(str(day), district)
        for day in make_date_range("2024-01-01", 40)
        for district in ["North"] * 3 + ["Away"]
    ]
    legacy_template = {"pddistrict": "GONE", "category": "THEFT", "x": 1.0}
    legacy_rows = [
        legacy_template | {"date": f"{day}T00:00:00.000"}
        for day in make_date_range("2021-01-01", 30)
    ]
    feed = [
        report("2024-02-10"),
        report("2024-02-11"),
        report("2024-02-11"),
        report("2024-02-12", latitude=None),
    ]
    data_dir = write_tables(
        tmp_path,
        incident_history=history,
        legacy_incidents=legacy_rows,
        incident_feed=feed,
        boundary_files=[],
    )
    ingest.snapshot_export(spark, data_dir, data_dir)
    ingest.legacy_snapshot_export(spark, data_dir, data_dir)
    snapshot_dirs = {
        "history_dir": f"{tmp_path}/snapshot",
        "legacy_dir": f"{tmp_path}/legacy_snapshot",
    }
    output_dir = f"{tmp_path}/out"
    run_date = date(2024, 3, 11)
    forecast_df = dashboard.chosen_model_refresh(
        spark, data_dir, output_dir, run_date, **snapshot_dirs
    )

    days = make_date_range("2024-02-11", 4) + make_date_range("2024-03-01", 12)
    observed_counts = {"Away": [0, 0] + [None] * 14, "North": [2, 0] + [None] * 14}
    expected = [
        (district, day, n)
        for district in observed_counts
        for day, n in zip(days, observed_counts[district])
    ]
    assert collect_sorted_rows(forecast_df, "district", "day", "actual") == expected
    model_dir = f"{output_dir}/selection/chosen"
    estimates_df = load_model(spark, model_dir).transform(
        forecast_df.select("district", "day")
    )
    assert_tables_equal(
        *(
            df.select("district", "day", "estimate")
            for df in (forecast_df, estimates_df)
        )
    )
    assert (
        forecast_df.groupBy("day", "day_total")
        .agg(F.sum("prediction").alias("sum"))
        .where("sum != day_total")
        .isEmpty()
    )

    monkeypatch.setattr(tuning, "model_selection", None)
    options = ["--input", data_dir, "--run-date", str(run_date), "--outside", "Away"]
    cli.main(
        [
            "chosen_model_refresh",
            *options,
            "--output",
            output_dir,
            "--districts",
            "North",
        ]
    )
    cli.main(
        [
            "daily_refresh",
            *options,
            "--output",
            f"{output_dir}/daily",
            "--model",
            model_dir,
        ]
    )
    assert spark.read.parquet(f"{output_dir}/forecast_pivot").columns == [
        "day",
        "north",
        "unlisted",
        "total",
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/district_trends"), "district"
        )
        == [("North",)] * 2
    )
    assert_tables_equal(
        spark.read.parquet(f"{output_dir}/backcast"),
        forecasts.backcast(spark, data_dir, model_dir),
    )
    assert_tables_equal(
        *(
            spark.read.parquet(f"{report_dir}/forecast_overlay")
            for report_dir in (output_dir, f"{output_dir}/daily")
        )
    )


def test_missing_input_error_names_required_table(spark):
    with pytest.raises(ValueError, match="needs the table snapshot_files"):
        tuning.snapshots_to_chosen_model(spark, None)
