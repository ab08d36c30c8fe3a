"""Small input tables with far more data quality issues than real data.

All names, reports and corrupted documents here are synthetic test data.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from beatcast.schemas import LEGACY_RECORD, REPORT_COLUMNS

NAN = float("nan")

# These sort in opposite orders by code point and by UTF-16 code unit.
WIDE_UNICODE_LETTERS = ["\uff5a", "\U0001d400"]
DISTRICTS = [
    "Corvath",
    "corvath",
    "Out of Town",
    "",
    "Élan ",
    *(f"Ward {n}" for n in range(19)),
    *WIDE_UNICODE_LETTERS,
]
CATEGORIES = [
    "Theft",
    "theft",
    "Theft ",
    "",
    "Café",
    "Cafe\u0301",
    "NA",
    *(f"Kind {n}" for n in range(7)),
]
TEXTS = [
    "plain",
    'a "quoted", text',
    "back\\slash\\",
    " padded ",
    "two\nlines",
    "cr\r\nlf\r",
    "null",
    "",
    '"',
    "\t#",
]
INVALID_TIMESTAMPS = [
    "2023-02-30T00:00:00.000",
    "2024-01-05",
    "2024-01-05T24:00:00.000",
    " 2024-01-05T00:00:00.000",
    "soon",
]
MALFORMED_BODIES = [
    None,
    "",
    '{"error":true}',
    "<html>",
    '[{"row_id":"1"}',
    '[{"row_id":"1"}]]',
    "[1]",
    "[null]",
    "[[]]",
]


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    history = _make_history(rng)
    feed = _make_feed(rng, history)
    legacy = [_make_legacy_record(rng, case_no // 2) for case_no in range(400)]
    return {
        "incident_history": history,
        "incident_feed": feed,
        "feed_deliveries": _make_deliveries(rng, feed),
        "legacy_incidents": legacy,
        "portal_pages": _make_pages(rng, feed),
        "snapshot_files": _make_snapshots(rng, history, legacy),
        "boundary_files": _make_boundaries(rng),
    }


def _make_report(
    rng: Random,
    row_id: int,
    start_date: str,
    num_days: int,
    district: str | None = None,
) -> dict:
    """Generate a random report, using few distinct times to force ties. 02:30 does not exist on the day DST starts."""
    timestamp = datetime.fromisoformat(start_date) + timedelta(
        rng.randrange(num_days), minutes=rng.choice([0, 150, 1439])
    )
    values = {
        "incident_datetime": timestamp,
        "incident_date": timestamp.date(),
        "incident_day_of_week": f"{timestamp:%A}",
        "police_district": district
        or rng.choices(DISTRICTS, [1 / rank for rank in range(2, 28)])[0],
        "incident_category": rng.choice(CATEGORIES),
        "incident_subcategory": rng.choice(TEXTS),
        "incident_description": rng.choice(TEXTS),
        "resolution": rng.choice(["Open", "Closed"]),
        "intersection": f"A \\ {int(rng.expovariate(0.1))}",
        "latitude": rng.choice([NAN, 1e-7, *[rng.uniform(-90, 90)] * 10]),
        "longitude": rng.choice([NAN, -40.5]),
    }
    return {"row_id": row_id} | _inject_nulls(rng, values)


def _inject_nulls(rng: Random, values: dict) -> dict:
    return {
        name: None if rng.random() < 0.05 else value for name, value in values.items()
    }


def _make_history(rng: Random) -> list[dict]:
    rows = [_make_report(rng, row_id, "2024-02-14", 30) for row_id in range(-20, 700)]
    rows += [
        _make_report(rng, row_id * 10**9, "2022-12-20", 450, "Corvath")
        for row_id in range(1, 400)
    ]
    rows += [
        _make_report(rng, 800 + n, "2024-03-01", 2, "Short-lived") for n in range(3)
    ]
    duplicates_with_new_ids = [
        row | {"row_id": 900 + n} for n, row in enumerate(rng.choices(rows[:20], k=30))
    ]
    hot_key_row = _make_report(rng, 999, "2024-03-01", 1) | {"latitude": None}
    rows += duplicates_with_new_ids + rng.choices(rows, k=60) + [hot_key_row] * 600
    rng.shuffle(rows)
    return rows


def _make_feed(rng: Random, history: list[dict]) -> list[dict]:
    recent_by_id = {
        row["row_id"]: row
        for row in history
        if (row["incident_date"] or date.min) >= date(2024, 3, 7)
    }
    revisions = [
        {},
        {},
        {"resolution": None},
        {"police_district": "Ward 1"},
        {"incident_datetime": None},
    ]
    revisions.append({"incident_datetime": datetime(2024, 3, 9)})
    rows = [
        row | rng.choice(revisions)
        for row in recent_by_id.values()
        if rng.random() < 0.8
    ]
    rows += [
        _make_report(rng, row_id, "2024-03-07", 100) for row_id in range(1000, 1250)
    ]
    return [*rows, _make_report(rng, 1300, "2024-03-06", 1, "First day only")]


def _make_deliveries(rng: Random, feed: list[dict]) -> list[dict]:
    row_ids = [*range(2000, 2150), *(row["row_id"] for row in feed[:20]), *[2000] * 80]
    rows = [
        {
            "delivery_id": delivery_id,
            "fetched_at": datetime(2024, 4, rng.randint(1, 9), rng.choice([0, 23])),
        }
        | _make_report(rng, rng.choice(row_ids), "2024-03-05", 35)
        for delivery_id in range(600)
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _make_legacy_record(rng: Random, case_no: int) -> dict:
    day = _as_text(date(2024, 2, 1) + timedelta(rng.randrange(25)))
    values = {
        "category": rng.choice([*CATEGORIES, "Old name"]).upper(),
        "descript": rng.choice(TEXTS),
        "dayofweek": "Monday",
        "date": rng.choice([*INVALID_TIMESTAMPS, *[day] * 40]),
        "time": "10:00",
        "pddistrict": rng.choice([str.upper, str.lower])(rng.choice(DISTRICTS[:8])),
        "resolution": "NONE",
        "x": rng.choice([NAN, *[1.5] * 10]),
        "y": NAN,
    }
    if case_no % 20 == 0:
        values |= {
            "pddistrict": "CORVATH",
            "date": _as_text(date(2022, 12, 15) + timedelta(rng.randrange(9))),
        }
    return {"case_no": case_no} | _inject_nulls(rng, values)


def _as_text(value: object) -> str:
    return f"{value:%Y-%m-%dT%H:%M:%S}.000" if isinstance(value, date) else str(value)


def _make_text_record(rng: Random, row: dict) -> dict:
    corruptions = [
        {"row_id": "1.5"},
        {"row_id": None},
        {"row_id": "9" * 20},
        {"latitude": "north"},
        {"x": "west"},
    ]
    corruptions += [
        {"longitude": "1e999"},
        {"incident_datetime": rng.choice(INVALID_TIMESTAMPS)},
        {"incident_date": "never"},
    ]
    record = row | (rng.choice(corruptions) if rng.random() < 0.2 else {})
    return {
        name: _as_text(value) for name, value in record.items() if value is not None
    }


def _make_pages(rng: Random, feed: list[dict]) -> list[dict]:
    def make_body() -> str | None:
        if rng.random() < 0.3:
            return rng.choice(MALFORMED_BODIES)
        extra_fields = [
            {},
            {":id": "row-1"},
            {"point": {"row_id": "5", "coordinates": [1, 2]}},
            {"Row_ID": "7"},
        ]
        rows = rng.choices(feed[:150], k=rng.randrange(8))
        records = [
            _make_text_record(rng, row) | rng.choice(extra_fields) for row in rows
        ] + rng.choice([[], [], [{}]])
        return json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    offsets = [*range(0, 500, 25), 30]
    return [
        {
            "page_id": page_id,
            "scan_id": rng.choice([1, 1, 2, 3]),
            "page_offset": rng.choice(offsets),
        }
        | {"fetched_at": datetime(2024, 6, 18), "body": make_body()}
        for page_id in range(120)
    ]


def _make_snapshots(rng: Random, history: list[dict], legacy: list[dict]) -> list[dict]:
    def make_csv_text(rows: list[dict], columns: list[str]) -> str:
        header = rng.sample([*columns, ":id"], len(columns) + rng.randint(0, 1))
        buffer = io.StringIO()
        quoting, line_ending = rng.choice(
            [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
        )
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
        writer.writerow(header)
        for row in rng.choices(rows, k=rng.randrange(25)):
            record = _make_text_record(rng, row)
            fields = [
                record.get(name, rng.choice(["", "NA", "N/A", "NULL"]))
                for name in header
            ]
            writer.writerow(
                rng.choice([fields[:-2], [*fields, ""], [], *[fields] * 12])
            )
        return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))

    sources = {
        "current": (history, REPORT_COLUMNS),
        "legacy": (legacy, LEGACY_RECORD.names),
    }
    datasets = rng.choices(["current", "legacy", "Current"], [5, 5, 1], k=30)
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "csv_text": make_csv_text(*sources[dataset.lower()]),
        }
        for file_id, dataset in enumerate(datasets)
    ]


def _make_boundaries(rng: Random) -> list[dict]:
    def make_feature() -> dict:
        ring = [[rng.randrange(90) + 0.5, rng.randrange(90)] for _ in range(4)]
        geometries = [
            None,
            {"type": "Polygon", "coordinates": [ring]},
            {"type": "MultiPolygon", "coordinates": [[ring]]},
        ]
        name = rng.choice([*DISTRICTS[3:], "Corvath", "Elsewhere"])
        properties = [
            None,
            {"AREA": 1.5},
            {"DISTRICT": name},
            *[{"DISTRICT": name.upper(), "NOTE": None}] * 6,
        ]
        return {
            "type": "Feature",
            "properties": rng.choice(properties),
            "geometry": rng.choice(geometries),
        }

    documents = [
        json.dumps(
            {"features": [make_feature() for _ in range(8)]}, indent=n % 2 or None
        )
        for n in range(5)
    ]
    documents += [
        documents[0],
        documents[1][:-5],
        documents[2] + "}",
        '{"features":[]}',
        "{}",
        "",
    ]
    return [
        {"file_id": -n, "file_name": f"{n}.geojson", "geojson": text}
        for n, text in enumerate(documents)
    ]
