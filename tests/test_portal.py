"""Tests for paginated portal scans. The portal, URL and token are fake, and no network connection is opened."""

import json
import uuid
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request

import pytest
from pyspark.errors import PySparkException

from beatcast.plans.audits import portal_scan_audit
from beatcast.plans.common_sql import PAGE_CTES
from beatcast.plans.dashboard import daily_refresh_from_raw
from beatcast.plans.ingest import portal_live_scan
from beatcast.plans.ingest_sql import PORTAL_PAGE_INGEST
from beatcast.schemas import LEGACY_RECORD, PORTAL_PAGE
from beatcast.sources.portal import (
    PAGES_PER_CHUNK,
    IncompleteScanError,
    replay_scan,
    scan_portal,
)
from beatcast.sources.portal_http import HttpPortal, http_get
from tests.builders import make_df, write_tables
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql

TOKEN = "not-a-real-token"


def make_fake_portal(
    log_dir: Path, faults: dict[int, list], n_records: int = 23, **portal_options
) -> HttpPortal:
    """Build a fake portal that serves records newest first and logs each page request in ``log_dir``.

    ``faults`` maps an offset to the failures injected before it responds normally.
    """
    log_dir.mkdir(exist_ok=True)

    def fake_get(request: Request) -> str:
        params = dict(parse_qsl(urlsplit(request.full_url).query))
        assert request.get_header("X-app-token") == TOKEN
        if "$select" in params:
            return json.dumps([{"n": str(n_records)}])
        assert params["$order"] == "incident_date DESC, :id"
        offset = int(params["$offset"])
        remaining_faults = faults.get(offset, [])[
            len(list(log_dir.glob(f"{offset}_*"))) :
        ]
        (log_dir / f"{offset}_{uuid.uuid4()}").touch()
        match remaining_faults:
            case [int(status), *_]:
                raise HTTPError(request.full_url, status, "failed", None, None)
            case [None, *_]:
                raise TimeoutError
            case [str(body), *_]:
                return body
        row_ids = range(n_records, 0, -1)[offset : offset + int(params["$limit"])]
        return json.dumps([{"row_id": str(row_id)} for row_id in row_ids])

    return HttpPortal(
        "https://portal.invalid/x.json",
        TOKEN,
        page_size=5,
        retry_pause_seconds=0,
        get=fake_get,
        **portal_options,
    )


def count_requests_by_offset(log_dir: Path) -> dict[int, int]:
    return Counter(
        int(marker_file.name.partition("_")[0]) for marker_file in log_dir.iterdir()
    )


@pytest.mark.parametrize(("limit", "lowest"), [(12, 12), (None, 1), (99, 1), (0, 24)])
def test_fetches_latest_records_up_to_limit(spark, tmp_path, limit, lowest):
    portal = make_fake_portal(tmp_path / "notes", {}, limit=limit, pages_per_portion=3)
    reports_df = portal_live_scan(spark, None, f"{tmp_path}/out", portal)
    assert collect_sorted_rows(reports_df, "row_id") == [
        (row_id,) for row_id in range(lowest, 24)
    ]
    assert set(count_requests_by_offset(tmp_path / "notes").values()) <= {1}
    assert TOKEN not in repr(portal)


def test_failed_pages_are_retried_and_rerun_fetches_only_missing_pages(spark, tmp_path):
    portal = make_fake_portal(
        tmp_path / "notes", {5: [429, '[{"row_id":'], 10: [503, None, "<html>", 500]}
    )
    with pytest.raises(IncompleteScanError):
        portal_live_scan(spark, None, f"{tmp_path}/out", portal)
    assert not (tmp_path / "out/page_reports").exists()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/missing_pages")) == [
        (0, 10)
    ]
    assert count_requests_by_offset(tmp_path / "notes") == {
        0: 1,
        5: 3,
        10: 3,
        15: 1,
        20: 1,
    }

    assert collect_sorted_rows(
        portal_live_scan(spark, None, f"{tmp_path}/out", portal), "row_id"
    ) == [(n,) for n in range(1, 24)]
    assert spark.read.parquet(f"{tmp_path}/out/missing_pages").isEmpty()
    assert count_requests_by_offset(tmp_path / "notes") == {
        0: 1,
        5: 3,
        10: 5,
        15: 1,
        20: 1,
    }


def test_incomplete_page_is_retried(spark, tmp_path):
    portal = make_fake_portal(tmp_path / "notes", {5: ["[]", '[{"row_id": "18"}]']})
    assert collect_sorted_rows(
        portal_live_scan(spark, None, f"{tmp_path}/out", portal), "row_id"
    ) == [(n,) for n in range(1, 24)]


def test_scan_resumed_with_different_limit_matches_fresh_scan(spark, tmp_path):
    portal = make_fake_portal(tmp_path / "notes", {})
    for limit, min_row_id in [(12, 12), (None, 1), (7, 17)]:
        reports_df = portal_live_scan(spark, None, f"{tmp_path}/out", portal, limit)
        assert collect_sorted_rows(reports_df, "row_id") == [
            (row_id,) for row_id in range(min_row_id, 24)
        ]
    assert count_requests_by_offset(tmp_path / "notes") == {
        0: 1,
        5: 2,
        10: 2,
        15: 1,
        20: 1,
    }
    with pytest.raises(ValueError, match="holds a scan of"):
        portal_live_scan(spark, None, f"{tmp_path}/out", replace(portal, order=":id"))


def test_incomplete_scan_does_not_overwrite_published_reports(
    spark, dirty_dir, tmp_path
):
    daily_refresh_from_raw(
        spark,
        dirty_dir,
        f"{tmp_path}/out",
        date(2024, 6, 1),
        make_fake_portal(tmp_path / "a", {}, 2),
    )
    failing_portal = make_fake_portal(tmp_path / "b", {5: [None] * 3})
    with pytest.raises(IncompleteScanError):
        daily_refresh_from_raw(
            spark, dirty_dir, f"{tmp_path}/out", date(2024, 6, 2), failing_portal
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/latest_reports"), "row_id"
    ) == [(1,), (2,)]


def test_http_403_aborts_scan_and_preserves_completed_batches(spark, tmp_path):
    portal = make_fake_portal(tmp_path / "notes", {20: [403]}, pages_per_portion=2)
    with pytest.raises(PySparkException, match="HTTP Error 403"):
        scan_portal(spark, portal, f"{tmp_path}/out")
    resumed_scan = scan_portal(spark, portal, f"{tmp_path}/out")
    assert collect_sorted_rows(resumed_scan.responses, "page_offset", "n_records") == [
        (0, 5),
        (5, 5),
        (10, 5),
        (15, 5),
        (20, 3),
    ]
    assert count_requests_by_offset(tmp_path / "notes") == {
        0: 1,
        5: 1,
        10: 1,
        15: 1,
        20: 2,
    }


def test_live_refresh_scans_once_per_run_date(spark, dirty_dir, tmp_path):
    portal = make_fake_portal(tmp_path / "notes", {}, n_records=3)
    for day in (1, 1, 2):
        daily_refresh_from_raw(
            spark, dirty_dir, f"{tmp_path}/out", date(2024, 6, day), portal
        )
    assert count_requests_by_offset(tmp_path / "notes") == {0: 2}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/latest_reports"), "place", "row_id"
    ) == [(1, 3), (2, 2), (3, 1)]


def test_legacy_scan_uses_legacy_schema(spark, tmp_path):
    record = {
        "case_no": "7",
        "date": "2021-01-01T00:00:00.000",
        "pddistrict": "PARK",
        "x": "1.5",
        ":id": "row-1",
    }
    portal = make_fake_portal(
        tmp_path / "notes", {0: ["<html>", json.dumps([record])]}, n_records=1
    )
    fetched_df = portal_live_scan(spark, None, f"{tmp_path}/out", portal, legacy=True)
    assert_tables_equal(
        fetched_df.drop("page_id", "record_no"),
        make_df(spark, [record | {"case_no": 7, "x": 1.5}], LEGACY_RECORD),
    )


def test_response_body_is_decoded_as_utf8():
    assert http_get(Request("data:application/json,%5B%22%C3%A9%22%5D")) == '["é"]'


def test_replay_uses_first_valid_response_per_page(spark, dirty_dir, tmp_path):
    first_valid_sql = f"""
        WITH {PAGE_CTES} SELECT DISTINCT ON (scan_id, page_offset) * FROM portal_pages
        WHERE page_id IN (SELECT page_id FROM good_pages) ORDER BY page_id
    """
    valid_responses = run_sql(first_valid_sql, dirty_dir).to_pylist()
    expected = run_sql(
        PORTAL_PAGE_INGEST, write_tables(tmp_path, portal_pages=valid_responses)
    )
    assert_tables_equal(portal_live_scan(spark, dirty_dir, f"{tmp_path}/out"), expected)


def test_replay_respects_limit_and_uses_late_arriving_responses(spark, tmp_path):
    def make_page_body(offset: int) -> str:
        return json.dumps([{"row_id": str(offset + i)} for i in range(25)])

    responses = [
        (25, make_page_body(25)),
        (75, make_page_body(75)),
        *[(0, "<html>")] * 5,
        (0, make_page_body(0)),
    ]
    pages = [
        {"page_id": page_id, "scan_id": 1, "page_offset": offset, "body": body}
        for page_id, (offset, body) in enumerate(responses)
    ]
    for recorded_pages, min_row_id, expected_missing in [
        (pages[:-1], 25, [(1, 0)]),
        (pages, 0, []),
    ]:
        reports_df = portal_live_scan(
            spark,
            write_tables(tmp_path, portal_pages=recorded_pages),
            f"{tmp_path}/out",
            limit=30,
        )
        assert collect_sorted_rows(reports_df, "row_id") == [
            (row_id,) for row_id in range(min_row_id, 30)
        ]
        assert (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/missing_pages"))
            == expected_missing
        )


def test_replay_reports_missing_offsets(spark):
    n_pages = 2 * PAGES_PER_CHUNK + 1
    pages_df = make_df(
        spark,
        ({"scan_id": 1, "page_offset": offset} for offset in (30, 25 * (n_pages - 1))),
        PORTAL_PAGE,
    )
    missing_df = replay_scan(pages_df).missing
    assert collect_sorted_rows(missing_df) == [
        (1, offset) for offset in sorted([30, *range(0, 25 * n_pages, 25)])
    ]


def test_scan_audit_uses_given_page_size(spark, tmp_path):
    pages = [
        {"page_id": offset, "scan_id": 1, "page_offset": offset, "body": "[]"}
        for offset in (0, 1000, 3000)
    ]
    assert (
        portal_scan_audit(
            spark, write_tables(tmp_path, portal_pages=pages), page_size=1000
        )
        .first()
        .n_missing
        == 1
    )
