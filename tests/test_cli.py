"""Tests for the command-line interface."""

from datetime import date

import pytest

from beatcast import cli
from tests.builders import make_date_range
from tests.comparing import collect_sorted_rows


def test_saved_model_is_reusable_across_commands(
    spark, sample_dir, empty_dir, tmp_path, capsys
):
    cli.main(["production_model", "--input", sample_dir, "--output", str(tmp_path)])
    assert "n_samples" in capsys.readouterr().out
    options = [
        "--model",
        f"{tmp_path}/model",
        "--run-date",
        "2025-03-11",
        "--result",
        str(tmp_path),
    ]
    cli.main(["district_forecast", "--input", empty_dir, *options])
    days = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/district_forecast").select("day").distinct()
    )
    assert days == [(day,) for day in make_date_range("2025-03-01", 12)]


def test_portal_scan_receives_url_token_and_limit(spark, tmp_path, monkeypatch):
    portals = []

    def fake_scan(spark, data_dir, output_dir, portal):
        """Record the portal argument without running a scan."""
        portals.append(portal)
        return spark.range(0)

    # The URL and token are dummy test values.
    (tmp_path / "token").write_text("not-a-real-token\n")
    monkeypatch.setitem(cli.JOBS, "portal_live_scan", fake_scan)
    options = [
        "--url",
        "https://portal.invalid/x.json",
        "--token-file",
        f"{tmp_path}/token",
        "--limit",
        "15000",
    ]
    cli.main(["portal_live_scan", "--output", str(tmp_path), *options])
    assert [(portal.url, portal.token, portal.limit) for portal in portals] == [
        (options[1], "not-a-real-token", 15000)
    ]


@pytest.mark.parametrize(
    ("job", "name", "text"),
    [
        (
            "portal_page_ingest",
            "scan-1_offset-0_page-1.json",
            '[{"row_id": "1", "police_district": "North"}]',
        ),
        ("snapshot_load", "a.csv", "police_district,row_id\nNorth,1\n"),
        (
            "legacy_snapshot_load",
            "a.csv",
            "date,pddistrict,category,x\n2021-01-01T00:00:00.000,NORTH,THEFT,1\n",
        ),
        (
            "boundary_features",
            "a.geojson",
            '{"features": [{"properties": {"DISTRICT": "North"}}]}',
        ),
    ],
)
def test_ingest_jobs_read_raw_file_directories(
    spark, tmp_path, capsys, job, name, text
):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / name).write_text(text)
    cli.main([job, "--files", f"{tmp_path}/raw", "--output", f"{tmp_path}/out"])
    assert "North" in capsys.readouterr().out


def test_default_run_date_and_seed():
    options = ["--input", "in", "--output", "out"]
    assert (
        cli.build_parser().parse_args(["daily_refresh", *options]).run_date
        == date.today()
    )
    assert cli.build_parser().parse_args(["model_selection", *options]).seed == 42


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_job_that_writes_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_refresh", "--input", "in"])
    assert "--output" in capsys.readouterr().err
