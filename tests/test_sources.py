"""Reading pages, snapshots and outlines. The malformed documents here are made up for the tests."""

import csv
import io
import json
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from beatcast.functions.text import MISSING_MARKERS
from beatcast.plans import ingest
from beatcast.schemas import SNAPSHOT_FILE
from beatcast.sources import boundaries, snapshots
from beatcast.sources.sinks import write_with_quarantine
from tests.builders import make_df, report, write_tables
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.dirty_tables import make_dirty_tables

edge_case_text = st.text(
    alphabet=',"\\\r\n \t#aé\u2028\U0001d400', max_size=6
) | st.sampled_from(MISSING_MARKERS)
hypothesis_settings = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def make_page(page_id: int, offset: int, body: str | list | None) -> dict:
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "scan_id": 1,
        "page_offset": offset,
        "fetched_at": datetime(2024, 6, 1),
        "body": text,
    }


@hypothesis_settings
@given(
    records=st.lists(
        st.lists(edge_case_text, min_size=1, max_size=4), min_size=20, max_size=40
    )
)
@pytest.mark.parametrize("source", ["cell", "folder"])
def test_csv_parsing_matches_python_csv_module(
    spark, tmp_path_factory, source, records
):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["b", ":id", "a"], *records])
    if source == "cell":
        files = make_df(
            spark,
            [{"file_id": 1, "csv_text": f"\ufeff{buffer.getvalue()}"}],
            SNAPSHOT_FILE,
        )
    else:
        export_dir = tmp_path_factory.mktemp("exports")
        (export_dir / "a.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
        files = snapshots.ExportFolder(spark, str(export_dir))
    parsed_df = snapshots.parse_csv_records(files, ["a", "b", "absent"])
    padded_records = [
        [None if field in MISSING_MARKERS else field for field in [*fields, "", ""]]
        for fields in records
    ]
    assert collect_sorted_rows(
        parsed_df, "record_no", "a", "b", "absent", "reason"
    ) == [
        (
            record_no,
            fields[2],
            fields[0],
            None,
            "surplus fields" if len(fields) > 5 else None,
        )
        for record_no, fields in enumerate(padded_records, start=1)
    ]


def test_dirty_csv_parses_identically_from_files_and_text_column(spark, tmp_path):
    large_csv = "row_id,resolution\n" + "".join(
        f'{i},"a\nb"{"," * (i % 7 == 0)}\n' for i in range(120_000)
    )
    texts = [
        *(row["csv_text"] for row in make_dirty_tables()["snapshot_files"]),
        "\nrow_id\n\n1\n\n2,\n",
        large_csv,
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"export [{file_id:03}].csv").write_bytes(text.encode())
    csv_text_df = make_df(
        spark,
        [{"file_id": i, "csv_text": text} for i, text in enumerate(texts)],
        SNAPSHOT_FILE,
    )
    from_files_df, from_column_df = map(
        snapshots.current_records,
        (snapshots.ExportFolder(spark, str(tmp_path)), csv_text_df),
    )
    assert_tables_equal(from_files_df.drop("raw"), from_column_df.drop("raw"))


def test_exported_legacy_records_can_be_loaded(spark, tmp_path):
    record = {
        "case_no": 1,
        "date": "2021-01-01T00:00:00.000",
        "category": 'A, "B"',
        "pddistrict": "PARK",
        "x": 1e-7,
    }
    ingest.legacy_snapshot_export(
        spark, write_tables(tmp_path, legacy_incidents=[record] * 2), str(tmp_path)
    )
    loaded_df = ingest.legacy_snapshot_load(
        spark, None, files_dir=f"{tmp_path}/legacy_snapshot"
    )
    assert (
        collect_sorted_rows(loaded_df, "police_district", "incident_category")
        == [("Park", 'A, "b"')] * 2
    )


@hypothesis_settings
@given(texts=st.lists(edge_case_text, min_size=20, max_size=40))
def test_snapshot_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.getbasetemp() / "snapshot")
    rows = [
        report("2024-03-10 02:30:00.000001", row_id=i, resolution=text)
        for i, text in enumerate(texts)
    ]
    snapshots.write_snapshot(make_df(spark, rows), path)
    expected = [
        row | {"resolution": None} if row["resolution"] in MISSING_MARKERS else row
        for row in rows
    ]
    assert_tables_equal(snapshots.read_snapshot(spark, path), make_df(spark, expected))


def test_snapshot_round_trips_through_export_folder(spark, tmp_path):
    reports_df = make_df(
        spark,
        [
            report(
                "2024-03-10 02:30",
                incident_description='"long",\n' * 20_000,
                longitude=0.1 + 0.2,
            )
        ],
    )
    snapshots.write_snapshot(reports_df, str(tmp_path))
    loaded_df = snapshots.current_records(snapshots.ExportFolder(spark, str(tmp_path)))
    assert_tables_equal(
        loaded_df.where("reason IS NULL").select(*reports_df.columns), reports_df
    )


def test_read_snapshot_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "other.csv").write_text("case_no,date\n1,\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        snapshots.read_snapshot(spark, str(tmp_path)).collect()


def test_rejected_csv_records_are_quarantined_with_file_and_reason(spark, tmp_path):
    text = "latitude,row_id\n1,1\n\n1,2,3\n1\nnorth,4\n,x"
    records_df = snapshots.current_records(
        make_df(spark, [{"file_id": 9, "csv_text": text}], SNAPSHOT_FILE)
    )
    result = write_with_quarantine(
        records_df, str(tmp_path), snapshots.RECORD_POSITION_COLUMNS
    )
    assert collect_sorted_rows(result.accepted, "record_no", "row_id") == [(1, 1)]
    assert collect_sorted_rows(result.quarantined) == [
        (9, 2, "surplus fields", "1,2,3"),
        (9, 3, "missing row_id", "1"),
        (9, 4, "invalid latitude", "north,4"),
        (9, 5, "invalid row_id", ",x"),
    ]


def test_training_series_reports_kept_and_dropped_counts(spark, tmp_path):
    text = "date,pddistrict,category,x\n2021-01-01T00:00:00.000,PARK,THEFT,1\nsoon,PARK,THEFT,1\n,,,\n"
    data_dir = write_tables(
        tmp_path, snapshot_files=[{"file_id": 1, "dataset": "legacy", "csv_text": text}]
    )
    ingest.snapshots_to_training_series(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/record_counts")) == [
        ("legacy", 1, 2)
    ]


def test_page_file_ingest_is_idempotent(spark, tmp_path):
    bodies = {
        (0, 1): '[{"row_id":"1"}]',
        (0, 2): '[{"row_id":"2"},{"x":"y"}]',
        (0, 3): "<html>",
        (25, 4): "[]",
    }
    (tmp_path / "pages").mkdir()
    for (offset, page_id), body in bodies.items():
        (tmp_path / "pages" / f"scan-1_offset-{offset}_page-{page_id}.json").write_text(
            body
        )
    for _ in range(2):
        accepted_df = ingest.portal_page_ingest(
            spark, None, f"{tmp_path}/out", files_dir=f"{tmp_path}/pages"
        )
        assert collect_sorted_rows(accepted_df, "page_id", "record_no", "row_id") == [
            (2, 1, 2)
        ]
        quarantined_df = spark.read.parquet(
            f"{tmp_path}/out/page_reports/status=quarantined"
        )
        expected = [
            (2, 2, "missing row_id", "{}"),
            (3, None, "malformed page", "<html>"),
        ]
        assert (
            collect_sorted_rows(quarantined_df, "page_id", "record_no", "reason", "raw")
            == expected
        )


@pytest.mark.parametrize(
    "records",
    [
        [
            {"row_id": "NA", "Row_Id": 1, ":a.b`,": " x\r\n", "point": {"x": [1]}},
            {"": "e", "resolution": None},
        ],
        [{"a": ""}, {}],
    ],
    ids=["awkward keys", "one empty column"],
)
def test_snapshot_writes_mixed_schema_records_under_merged_header(
    spark, tmp_path, records
):
    data_dir = write_tables(
        tmp_path,
        portal_pages=[
            make_page(1, 0, [{"old": "1"}]),
            make_page(2, 0, records),
            make_page(3, 25, "["),
        ],
    )
    snapshot_df = ingest.pages_to_snapshot(spark, data_dir, f"{tmp_path}/out")
    header = sorted({key for record in records for key in record})
    values = [[record.get(key) or "" for key in header] for record in records]
    expected_rows = [
        [v if isinstance(v, str) else json.dumps(v, separators=",:") for v in row]
        for row in values
    ]
    (csv_path,) = tmp_path.glob("out/snapshot/*.csv")
    assert list(
        csv.reader(io.StringIO(csv_path.read_bytes().decode(), newline=""))
    ) == [header, *expected_rows]
    assert collect_sorted_rows(snapshot_df, "n_filled", "n_columns") == sorted(
        (sum(map(bool, row)), len(header)) for row in expected_rows
    )
    assert {row_id for (row_id,) in collect_sorted_rows(snapshot_df, "row_id")} == {
        record.get("row_id") for record in records
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/unanswered_pages")
    ) == [(1, 25)]


def test_pages_to_daily_trend_reports_dropped_counts(spark, tmp_path):
    valid_record = {"incident_datetime": "2024-01-01T00:00:00.000"}
    responses = [
        make_page(1, 0, [valid_record]),
        make_page(2, 0, [valid_record, {}, {}]),
        make_page(3, 0, None),
        make_page(4, 25, []),
        make_page(5, 50, "["),
    ]
    ingest.pages_to_daily_trend(
        spark, write_tables(tmp_path, portal_pages=responses), f"{tmp_path}/out"
    )
    dropped_counts = spark.read.parquet(f"{tmp_path}/out/left_out").first().asDict()
    assert dropped_counts == {
        "malformed_pages": 2,
        "superseded_pages": 1,
        "records_without_time": 2,
    }


def test_legacy_records_with_malformed_date_are_quarantined(spark, tmp_path):
    dates = ["2021-01-01T00:00:00.000", None, "unknown"]
    rows = [
        {"case_no": i, "date": text, "category": "", "pddistrict": "A", "x": 1.0}
        for i, text in enumerate(dates)
    ]
    accepted_df = ingest.harmonize_legacy(
        spark, write_tables(tmp_path, legacy_incidents=rows), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(accepted_df, "case_no") == [(0,), (1,)]
    (rejected_row,) = spark.read.parquet(
        f"{tmp_path}/out/harmonized/status=quarantined"
    ).collect()
    assert (rejected_row.reason, json.loads(rejected_row.raw)) == (
        "invalid date",
        rows[2],
    )


def test_boundary_parsing_preserves_geometry_and_reports_errors(spark, tmp_path):
    geometry = {
        "type": "MultiPolygon",
        "coordinates": [[[[-40.123456789012345, 1e-7], [0, 1]]]],
    }
    features = [
        {"properties": {"DISTRICT": "A", "n": 1}, "geometry": geometry},
        {"properties": {"district": "B"}},
    ]
    for name, text in {
        "a": json.dumps({"features": features}, indent=2),
        "b": '{"features": [',
        "c": "{}",
    }.items():
        (tmp_path / f"{name}.geojson").write_text(text)
    parsed_df = boundaries.parse_boundaries(
        boundaries.read_boundary_files(spark, str(tmp_path))
    )
    first, second = collect_sorted_rows(boundaries.get_boundary_features(parsed_df))
    assert (*first[:5], json.loads(first[5])) == (
        0,
        1,
        "A",
        2,
        "MultiPolygon",
        geometry,
    )
    assert second == (0, 2, None, 1, None, None)
    expected_errors = [
        (0, 2, "feature without id"),
        (1, None, "malformed document"),
        (2, None, "no features"),
    ]
    assert (
        collect_sorted_rows(boundaries.get_invalid_boundaries(parsed_df))
        == expected_errors
    )
