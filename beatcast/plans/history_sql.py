"""DuckDB SQL queries for the history filters, time series and district profiles."""

from beatcast.plans.common_sql import (
    DAY,
    ERA_EVENTS,
    BOUNDARY_FEATURE_CTES,
    IS_COMPLETE,
    IS_PLACED,
    MERGED_REPORTS,
    SERIES,
    STACKED_SERIES,
    WEEK_END,
    with_moving_averages,
    zero_filled_counts,
)

_RANKED_BY_RECENCY = """
SELECT (row_number() OVER (ORDER BY incident_date DESC NULLS LAST, row_id DESC))::INT AS place,
    row_id, incident_date, incident_datetime, police_district, incident_category
FROM incident_history
"""

_DISTRICT_COUNT_CTES = f"""
placed AS (
    SELECT police_district AS district, {DAY} AS day, {WEEK_END} AS week_end FROM incident_history WHERE {IS_PLACED}
),
days AS (SELECT district, day, count(*) AS n FROM placed GROUP BY ALL),
weeks AS ({zero_filled_counts("placed", "district", "week_end", 7)})
"""

RECENT_WINDOW = f"{_RANKED_BY_RECENCY} QUALIFY place <= 15000"

RECENT_SHARE_WINDOW = f"SELECT * EXCLUDE place FROM ({_RANKED_BY_RECENCY} QUALIFY place <= count(*) OVER () * 7 // 10)"

COMPLETE_REPORTS = f"""
SELECT row_id, incident_datetime, incident_day_of_week, police_district, incident_category,
    strftime(incident_datetime, '%Y-%m-%d') AS day_text
FROM incident_history WHERE {IS_COMPLETE}
"""

DAILY_DISTRICT_COUNTS = f"""
WITH {_DISTRICT_COUNT_CTES}
SELECT district, day, n, day_total
FROM days JOIN (SELECT {DAY} AS day, count(*) AS day_total FROM incident_history GROUP BY ALL) USING (day)
"""

RESAMPLE_DAILY = f"WITH {SERIES} FROM series"

TRIM_UNSETTLED_DAYS = f"WITH {SERIES} FROM series QUALIFY day <= max(day) OVER (PARTITION BY district) - 10"

RESAMPLE_WEEKLY = f"WITH {_DISTRICT_COUNT_CTES} FROM weeks"

DISTRICT_MOVING_AVERAGE = (
    f"WITH {_DISTRICT_COUNT_CTES} {with_moving_averages('days', keys='district')}"
)

DISTRICT_COVERAGE = f"""
WITH {_DISTRICT_COUNT_CTES}
SELECT district, sum(n)::BIGINT AS n, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
    first(day ORDER BY days.n DESC, day) AS peak_day, max(days.n) AS peak_n,
    (max(max(day)) OVER () - max(day))::INT AS days_behind
FROM days GROUP BY district
"""

DISTRICT_CATEGORY_MIX = """
WITH pairs AS (
    SELECT police_district AS district, incident_category AS category, count(*) AS n FROM incident_history
    WHERE district IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT district, (row_number() OVER (PARTITION BY district ORDER BY n DESC, category))::INT AS place, category, n,
    n / sum(n) OVER (PARTITION BY district) AS share,
    sum(n) OVER (PARTITION BY category) / sum(n) OVER () AS overall_share
FROM pairs QUALIFY place <= 10
"""

LATEST_REPORTS_BY_DISTRICT = f"""
WITH {MERGED_REPORTS}
SELECT police_district AS district,
    (row_number() OVER (PARTITION BY police_district ORDER BY incident_datetime DESC, row_id DESC))::INT AS place,
    row_id, incident_datetime, incident_category, incident_description, resolution, intersection
FROM merged WHERE {IS_PLACED} QUALIFY place <= 5
"""

WEEKLY_MAP_HISTORY = f"""
WITH {_DISTRICT_COUNT_CTES}, {BOUNDARY_FEATURE_CTES}
SELECT *, max(n) OVER (PARTITION BY week_end) AS scale_max,
    (rank() OVER (PARTITION BY week_end ORDER BY n DESC))::INT AS place,
    EXISTS (FROM features WHERE feature_id = upper(district) AND geometry IS NOT NULL) AS has_boundary
FROM weeks
"""

STACK_ERAS = f"WITH {STACKED_SERIES} FROM stacked"

LONG_RUN_WEEKLY_TREND = f"""
WITH {ERA_EVENTS},
used AS (
    SELECT district, date_trunc('week', day)::DATE + 6 AS week_end FROM era_events
    WHERE era = 'current' OR day < (SELECT coalesce(min(day), 'infinity') FROM complete_events)
),
weeks AS ({zero_filled_counts("used", "district", "week_end", 7)})
SELECT * EXCLUDE trailing_avg FROM ({with_moving_averages("weeks", "week_end", "district")})
"""
