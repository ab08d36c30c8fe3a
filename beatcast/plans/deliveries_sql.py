"""DuckDB SQL equivalents of the jobs that analyse late-arriving and revised reports."""

from beatcast.plans.common_sql import DAY, IS_PLACED, WEEK_END

_VERSIONS_AS_OF_FETCH_DAY = """
fetch_days AS (SELECT DISTINCT fetched_at::DATE AS fetch_day FROM feed_deliveries),
standing AS (
    SELECT fetch_day, incident_datetime, police_district
    FROM fetch_days JOIN feed_deliveries ON fetched_at::DATE <= fetch_day
    QUALIFY row_number() OVER (PARTITION BY fetch_day, row_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
"""

NEW_REPORTS = f"""
FROM (SELECT DISTINCT ON (row_id) * FROM feed_deliveries ORDER BY fetched_at, delivery_id)
WHERE {IS_PLACED} AND row_id NOT IN (SELECT row_id FROM incident_feed)
"""

COUNT_REVISIONS = f"""
WITH {_VERSIONS_AS_OF_FETCH_DAY},
counted AS (
    SELECT {DAY} AS day, fetch_day, count(*) AS total FROM standing WHERE incident_datetime IS NOT NULL GROUP BY ALL
),
grid AS (SELECT day, unnest((SELECT list(fetch_day) FROM fetch_days)) AS fetch_day FROM counted GROUP BY day)
SELECT day, fetch_day, coalesce(total, 0) AS n, n - lag(n, 1, 0) OVER (PARTITION BY day ORDER BY fetch_day) AS delta
FROM grid LEFT JOIN counted USING (day, fetch_day) QUALIFY delta <> 0
"""

REPORTING_DELAY_PROFILE = f"""
WITH delays AS (
    SELECT police_district AS district, (fetched_at::DATE - {DAY})::INT AS delay_days,
        cume_dist() OVER (PARTITION BY district ORDER BY delay_days) AS share
    FROM ({NEW_REPORTS})
)
SELECT district, delay_days, count(*) AS n, max(share) AS share_arrived FROM delays GROUP BY ALL
"""

WEEKLY_MAP_REPLAY = f"""
WITH {_VERSIONS_AS_OF_FETCH_DAY},
weeks AS (
    SELECT fetch_day, police_district AS district, {WEEK_END} AS week_end, count(*) AS n
    FROM standing WHERE {IS_PLACED} GROUP BY ALL
),
shown AS (SELECT fetch_day, district, max(week_end) - 7 AS week_end FROM weeks GROUP BY ALL HAVING count(*) > 1),
settled AS (SELECT district, week_end, n FROM weeks WHERE fetch_day = (SELECT max(fetch_day) FROM fetch_days))
SELECT fetch_day, district, week_end, coalesce(weeks.n, 0) AS n, coalesce(settled.n, 0) AS final_n
FROM shown LEFT JOIN weeks USING (fetch_day, district, week_end) LEFT JOIN settled USING (district, week_end)
"""
