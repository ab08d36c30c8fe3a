"""DuckDB SQL equivalents of the dashboard reports."""

from beatcast.plans.common_sql import BOUNDARY_FEATURE_CTES, FEED_TREND, settled_weeks
from beatcast.plans.forecasts_sql import FORECAST_OVERLAY
from beatcast.plans.ingest_sql import PORTAL_PAGE_INGEST, SNAPSHOT_LOAD

_DISTRICT_LINES = f"""
{FEED_TREND},
district_lines AS (
    SELECT district, day, count(feed_events.day) AS n
    FROM (
        SELECT district, unnest((SELECT list(day) FROM observed)) AS day
        FROM feed_events WHERE district <> 'Out of Town' GROUP BY district
    ) LEFT JOIN feed_events USING (district, day)
    GROUP BY ALL
)
"""

DAILY_TREND = f"WITH {FEED_TREND} FROM trend"

DISTRICT_TRENDS = f"WITH {_DISTRICT_LINES} FROM district_lines"

TOP_DISTRICTS = f"""
WITH {FEED_TREND}
SELECT (row_number() OVER (ORDER BY count(*) DESC, district))::INT AS place, district, count(*) AS n
FROM feed_events WHERE district <> 'Out of Town' AND day IN (SELECT day FROM observed)
GROUP BY district QUALIFY place <= 3
"""

WEEKLY_MAP = f"""
WITH {BOUNDARY_FEATURE_CTES}, {settled_weeks("incident_feed")},
outlines AS (SELECT DISTINCT ON (feature_id) * FROM features ORDER BY file_id, feature_no)
SELECT district, upper(district) AS feature_id, week_end, n, scale_max, file_id, feature_no, geometry_type, geometry
FROM settled LEFT JOIN outlines ON outlines.feature_id = upper(district)
"""

LATEST_REPORTS = """
SELECT (row_number() OVER (ORDER BY incident_datetime DESC NULLS LAST, row_id DESC))::INT AS place, row_id,
    incident_datetime AS incident_date, police_district AS district, incident_category,
    incident_subcategory AS subcategory, incident_description AS description, resolution, intersection
FROM incident_feed QUALIFY place <= 5
"""

TOP_CATEGORIES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, incident_category))::INT AS place,
    incident_category AS category, count(*) AS n
FROM incident_feed WHERE incident_category IS NOT NULL GROUP BY incident_category QUALIFY place <= 10
"""

CHART_SERIES_EXPORT = f"""
WITH {_DISTRICT_LINES},
points AS (
    SELECT 'total' AS kind, 'all' AS name, day, n::DOUBLE AS point FROM trend
    UNION ALL SELECT 'average', 'all', day, moving_avg FROM trend
    UNION ALL SELECT 'district', district, day, n FROM district_lines
    UNION ALL
    SELECT 'district', district, unnest((SELECT list(day) FROM added_days)), NULL FROM district_lines GROUP BY district
)
SELECT kind, name, list(day::VARCHAR ORDER BY day) AS days, list(point ORDER BY day) AS points
FROM points GROUP BY ALL
"""

DAILY_REFRESH = f"""
SELECT 'daily_trend' AS report, count(*) AS n_rows FROM ({DAILY_TREND})
UNION ALL SELECT 'district_trends', count(*) FROM ({DISTRICT_TRENDS})
UNION ALL SELECT 'weekly_map', count(*) FROM ({WEEKLY_MAP})
UNION ALL SELECT 'latest_reports', count(*) FROM ({LATEST_REPORTS})
UNION ALL SELECT 'top_categories', count(*) FROM ({TOP_CATEGORIES})
UNION ALL SELECT 'forecast_overlay', count(*) FROM ({FORECAST_OVERLAY})
"""

DAILY_REFRESH_FROM_RAW = f"""
WITH incident_feed AS MATERIALIZED ({PORTAL_PAGE_INGEST}), incident_history AS MATERIALIZED ({SNAPSHOT_LOAD})
FROM ({DAILY_REFRESH})
"""
