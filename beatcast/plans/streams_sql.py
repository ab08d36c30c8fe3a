"""DuckDB SQL queries for the output of each streaming job after it has processed all available input."""

from beatcast.plans.common_sql import (
    DAY,
    IS_COMPLETE,
    IS_PLACED,
    PAGE_CTES,
    PRODUCTION_SERIES,
    REPORT_COLUMNS,
    seasonal_estimates,
    settled_weeks,
    with_moving_averages,
    parse_integer,
    parse_timestamp,
)

_VERSIONS = """
versions AS (SELECT DISTINCT ON (row_id) * FROM feed_deliveries ORDER BY fetched_at DESC, delivery_id DESC)
"""

STREAM_PAGE_INGEST = f"""
WITH {PAGE_CTES}
SELECT {parse_integer("(item ->> 'row_id')")} AS row_id, page_id,
    {parse_timestamp("(item ->> 'incident_datetime')")} AS incident_datetime,
    item ->> 'police_district' AS police_district, item ->> 'incident_category' AS incident_category,
    item ->> 'resolution' AS resolution
FROM good_records
WHERE row_id IS NOT NULL AND (incident_datetime IS NOT NULL OR (item ->> 'incident_datetime') IS NULL)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY page_id DESC, record_no DESC) = 1
"""

STREAM_DELIVERY_ARCHIVE = """
SELECT DISTINCT delivery_id, fetched_at::DATE AS fetch_day, fetched_at, row_id,
    incident_datetime, police_district, incident_category, resolution
FROM feed_deliveries
"""

STREAM_REPORT_UPSERT = f"""
WITH {_VERSIONS}
SELECT {REPORT_COLUMNS}, delivery_id, fetched_at FROM versions
UNION ALL BY NAME FROM incident_feed WHERE row_id NOT IN (SELECT row_id FROM versions)
"""

STREAM_DAILY_COUNTS = f"""
SELECT police_district AS district, {DAY} AS day, count(*) AS n, max(incident_datetime) AS last_time
FROM incident_history WHERE {IS_PLACED} GROUP BY ALL
"""

STREAM_FORECAST_MONITOR = f"""
WITH {PRODUCTION_SERIES},
arrived AS (
    SELECT police_district AS district, {DAY} AS day, count(*) AS actual
    FROM incident_feed WHERE {IS_PLACED} AND {IS_COMPLETE} GROUP BY ALL
),
{seasonal_estimates("arrived")}
SELECT district, day, actual, prediction, actual - prediction AS excess
FROM arrived LEFT JOIN estimates USING (district, day)
"""

STREAM_DAILY_TREND = f"""
WITH {_VERSIONS},
days AS (SELECT {DAY} AS day, count(*) AS n FROM versions WHERE incident_datetime IS NOT NULL GROUP BY ALL)
SELECT day, n, moving_avg FROM ({with_moving_averages("days")})
"""

STREAM_WEEKLY_MAP = f"WITH {_VERSIONS}, {settled_weeks('versions')} FROM settled"

STREAM_TOP_CATEGORIES = f"""
WITH {_VERSIONS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, incident_category))::INT AS place,
    incident_category AS category, count(*) AS n
FROM versions WHERE incident_category IS NOT NULL GROUP BY incident_category QUALIFY place <= 10
"""

STREAM_LATEST_REPORTS = f"""
WITH {_VERSIONS}
SELECT police_district AS district,
    (row_number() OVER (PARTITION BY police_district ORDER BY incident_datetime DESC, row_id DESC))::INT AS place,
    row_id, incident_datetime, incident_category, resolution
FROM versions WHERE {IS_PLACED} QUALIFY place <= 5
"""
