"""DuckDB SQL queries for the ingestion and table update jobs."""

from beatcast import schemas
from beatcast.plans.common_sql import (
    DAY,
    BOUNDARY_FEATURE_CTES,
    IS_PLACED,
    MERGED_REPORTS,
    PAGE_CTES,
    REPORT_COLUMNS,
    parse_finite_number,
    sentence_case,
    parse_integer,
    parse_timestamp,
    trend,
    zero_filled_counts,
)

_NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'NULL', 'null')"

_TEXT_COLUMNS = (
    "incident_day_of_week",
    "police_district",
    "incident_category",
    "incident_subcategory",
    "incident_description",
    "resolution",
    "intersection",
)

_VALID_RECORDS = f"""
SELECT * REPLACE (
    {parse_integer("row_id")} AS row_id,
    {parse_timestamp("incident_datetime")} AS incident_datetime,
    ({parse_timestamp("incident_date")})::DATE AS incident_date,
    {parse_finite_number("latitude")} AS latitude,
    {parse_finite_number("longitude")} AS longitude
)
FROM texts
WHERE {parse_integer("row_id")} IS NOT NULL
    AND (incident_datetime IS NULL OR {parse_timestamp("incident_datetime")} IS NOT NULL)
    AND (incident_date IS NULL OR {parse_timestamp("incident_date")} IS NOT NULL)
    AND (latitude IS NULL OR {parse_finite_number("latitude")} IS NOT NULL)
    AND (longitude IS NULL OR {parse_finite_number("longitude")} IS NOT NULL)
"""

_CSV_COLUMNS = (
    *schemas.REPORT_COLUMNS,
    "date",
    "dayofweek",
    "pddistrict",
    "category",
    "x",
)

_CSV_RECORDS = rf"""
lines AS (
    SELECT file_id, dataset, unnest(found) AS line, generate_subscripts(found, 1)::INT - 1 AS record_no
    FROM (SELECT *, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS found FROM snapshot_files)
),
cut AS (
    SELECT file_id, dataset, record_no, [
        CASE WHEN value NOT IN {_NULL_MARKERS} THEN value END
        FOR value IN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
        ]
    ] AS fields
    FROM lines
),
csv_records AS (
    SELECT file_id, r.dataset, r.record_no,
        {", ".join(f"r.fields[list_position(header.fields, '{name}')] AS {name}" for name in _CSV_COLUMNS)}
    FROM cut r JOIN cut header USING (file_id)
    WHERE header.record_no = 0 AND r.record_no > 0 AND len(r.fields) <= len(header.fields)
),
legacy_reports AS (
    SELECT file_id, record_no, {parse_timestamp("date")} AS incident_datetime, dayofweek AS incident_day_of_week,
        {sentence_case("pddistrict")} AS police_district, {sentence_case("category")} AS incident_category
    FROM csv_records
    WHERE dataset = 'legacy' AND {parse_timestamp("date")} IS NOT NULL AND category IS NOT NULL
        AND pddistrict IS NOT NULL AND {parse_finite_number("x")} IS NOT NULL
)
"""

PORTAL_PAGE_INGEST = f"""
WITH {PAGE_CTES},
texts AS (
    SELECT page_id, record_no, {", ".join(f"item ->> '{name}' AS {name}" for name in schemas.REPORT_COLUMNS)}
    FROM records
)
{_VALID_RECORDS}
"""

PAGES_TO_DAILY_TREND = f"""
WITH {PAGE_CTES},
events AS (SELECT ({parse_timestamp("(item ->> 'incident_datetime')")})::DATE AS day FROM records),
{trend("events")}
FROM trend
"""

SNAPSHOT_EXPORT = f"""
SELECT * REPLACE (
    {", ".join(f"CASE WHEN {name} NOT IN {_NULL_MARKERS} THEN {name} END AS {name}" for name in _TEXT_COLUMNS)},
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude
)
FROM incident_history
"""

SNAPSHOT_LOAD = f"""
WITH {_CSV_RECORDS},
texts AS (SELECT file_id, record_no, {REPORT_COLUMNS} FROM csv_records WHERE dataset = 'current')
{_VALID_RECORDS}
"""

LEGACY_SNAPSHOT_LOAD = f"WITH {_CSV_RECORDS} FROM legacy_reports"

SNAPSHOTS_TO_TRAINING_SERIES = f"""
WITH {_CSV_RECORDS},
events AS (
    SELECT dataset AS era, police_district AS district, ({parse_timestamp("incident_datetime")})::DATE AS day
    FROM csv_records
    WHERE dataset = 'current' AND day IS NOT NULL AND district IS NOT NULL AND incident_category IS NOT NULL
        AND {parse_finite_number("latitude")} IS NOT NULL
    UNION ALL SELECT 'legacy', police_district, {DAY} FROM legacy_reports
)
{zero_filled_counts("events", "era, district")}
"""

HARMONIZE_LEGACY = f"""
SELECT case_no, {parse_timestamp("date")} AS incident_datetime, dayofweek AS incident_day_of_week,
    {sentence_case("pddistrict")} AS police_district, {sentence_case("category")} AS incident_category
FROM legacy_incidents
WHERE category IS NOT NULL AND pddistrict IS NOT NULL AND NOT isnan(x)
    AND (date IS NULL OR incident_datetime IS NOT NULL)
"""

BOUNDARY_FEATURES = f"WITH {BOUNDARY_FEATURE_CTES} FROM features"

HISTORY_UPSERT = f"""
WITH {MERGED_REPORTS},
alike AS (SELECT {REPORT_COLUMNS} FROM incident_feed INTERSECT SELECT {REPORT_COLUMNS} FROM incident_history)
SELECT {REPORT_COLUMNS}, CASE
    WHEN row_id NOT IN (SELECT row_id FROM incident_history) THEN 'inserted'
    WHEN row_id NOT IN (SELECT row_id FROM incident_feed) THEN 'kept'
    WHEN row_id IN (SELECT row_id FROM alike) THEN 'unchanged'
    ELSE 'updated'
END AS outcome
FROM merged
"""

DAILY_COUNTS_OVERWRITE = f"""
WITH reports AS (
    SELECT *, 'history' AS origin FROM incident_history UNION ALL BY NAME SELECT *, 'feed' AS origin FROM incident_feed
)
SELECT police_district AS district, {DAY} AS day, count(*) AS n, origin FROM reports
WHERE {IS_PLACED} AND (origin = 'feed') = coalesce(
    {DAY} > (SELECT min({DAY}) FROM incident_feed) AND {DAY} <= (SELECT max({DAY}) FROM incident_feed), false
)
GROUP BY ALL
"""

LEGACY_SNAPSHOT_EXPORT = f"""
SELECT case_no,
    CASE WHEN COLUMNS(* EXCLUDE (case_no, x, y)) NOT IN {_NULL_MARKERS} THEN COLUMNS(* EXCLUDE (case_no, x, y)) END,
    if(isnan(x), NULL, x) AS x, if(isnan(y), NULL, y) AS y
FROM legacy_incidents
"""

PAGES_TO_SNAPSHOT = f"""
WITH {PAGE_CTES}
SELECT {", ".join(f"nullif(item ->> '{name}', '') AS {name}" for name in (*schemas.REPORT_COLUMNS, "point"))},
    (SELECT count(DISTINCT key) FROM (SELECT unnest(json_keys(item)) AS key FROM records))::INT AS n_columns,
    len([value FOR value IN json_extract_string(item, '$.*') IF value <> ''])::INT AS n_filled
FROM records
"""
