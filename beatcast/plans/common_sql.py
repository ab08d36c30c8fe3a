"""Shared fragments for the jobs' DuckDB SQL equivalents, mostly common table expressions (CTEs)."""

from beatcast.plans.defaults import RUN_DATE

REPORT_COLUMNS = """
    row_id, incident_datetime, incident_date, incident_day_of_week, police_district, incident_category,
    incident_subcategory, incident_description, resolution, intersection, latitude, longitude
"""

IS_PLACED = "incident_datetime IS NOT NULL AND police_district IS NOT NULL"
IS_COMPLETE = "police_district IS NOT NULL AND incident_category IS NOT NULL AND NOT isnan(latitude)"

DAY = "incident_datetime::DATE"
WEEK_END = "date_trunc('week', incident_datetime)::DATE + 6"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a timestamp in the portal's format, returning null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def parse_integer(expr: str) -> str:
    """Build an expression that parses a string as an integer, returning null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def parse_finite_number(expr: str) -> str:
    """Build an expression that parses a string as a double, returning null if invalid or non-finite."""
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def sentence_case(expr: str) -> str:
    """Build an expression that uppercases the first character and lowercases the rest."""
    return f"upper({expr}[1]) || lower({expr}[2:])"


def zero_filled_counts(
    table: str, keys: str, period: str = "day", step_days: int = 1
) -> str:
    """Build a query that counts rows in ``table`` per key and period, filling gaps with zero."""
    return f"""
    SELECT {keys}, {period}, coalesce(n, 0) AS n
    FROM (
        SELECT {keys}, unnest(generate_series(min({period}), max({period}), INTERVAL {step_days} DAY))::DATE
            AS {period}
        FROM {table} GROUP BY {keys}
    ) LEFT JOIN (SELECT {keys}, {period}, count(*) AS n FROM {table} GROUP BY ALL) USING ({keys}, {period})
    """


def with_moving_averages(table: str, period: str = "day", keys: str = "NULL") -> str:
    """Build a query that adds a five-row ``trailing_avg`` and its backfilled ``moving_avg`` to a time series."""
    return f"""
    SELECT *, coalesce(trailing_avg, arg_min(trailing_avg, {period}) OVER (PARTITION BY {keys})) AS moving_avg
    FROM (
        SELECT *, CASE WHEN count(*) OVER five = 5 THEN avg(n) OVER five END AS trailing_avg
        FROM {table} WINDOW five AS (PARTITION BY {keys} ORDER BY {period} ROWS 4 PRECEDING)
    )
    """


def trend(table: str) -> str:
    """Build the ``observed``, ``added_days`` and ``trend`` CTEs from an event table with a ``day`` column."""
    return f"""
    observed AS (SELECT day, count(*) AS n FROM {table} WHERE day > (SELECT min(day) FROM {table}) GROUP BY day),
    added_days AS (SELECT unnest([max(day) + 1, max(day) + 2]) AS day FROM observed HAVING count(*) > 0),
    trend AS (SELECT day, n, moving_avg FROM ({with_moving_averages("observed")}) UNION ALL BY NAME FROM added_days)
    """


def settled_weeks(table: str) -> str:
    """Build the CTEs for ``settled``, which holds each district's count for its second-to-last week."""
    return f"""
    weeks AS (SELECT police_district AS district, {WEEK_END} AS week_end FROM {table} WHERE {IS_PLACED}),
    shown AS (
        SELECT district, max(week_end) - 7 AS week_end FROM weeks
        GROUP BY district HAVING count(DISTINCT weeks.week_end) > 1
    ),
    settled AS (
        SELECT district, week_end, count(weeks.district) AS n, max(count(weeks.district)) OVER () AS scale_max
        FROM shown LEFT JOIN weeks USING (district, week_end) GROUP BY district, week_end
    )
    """


def seasonal_estimates(days_table: str) -> str:
    """Build the CTEs for ``estimates``: seasonal means from ``training`` per district and day in ``days_table``."""
    return f"""
    asked AS (
        SELECT district, avg(n) AS overall, unnest((SELECT list(DISTINCT day) FROM {days_table})) AS day
        FROM training GROUP BY district
    ),
    estimates AS (
        SELECT a.district, a.day, count(t.n) > 0 AS seen, coalesce(avg(t.n), overall) AS estimate,
            floor(estimate)::BIGINT AS prediction
        FROM asked a
        LEFT JOIN training t ON t.district = a.district AND strftime(t.day, '%m%d') = strftime(a.day, '%m%d')
        GROUP BY a.district, a.day, overall
    )
    """


FEED_EVENTS = f"""
feed_events AS (
    SELECT police_district AS district, {DAY} AS day FROM incident_feed WHERE incident_datetime IS NOT NULL
)
"""

FEED_TREND = f"{FEED_EVENTS}, {trend('feed_events')}"

COMPLETE_EVENTS = f"""
complete_events AS (
    SELECT police_district AS district, {DAY} AS day FROM incident_history WHERE {IS_PLACED} AND {IS_COMPLETE}
)
"""

SERIES = f"{COMPLETE_EVENTS}, series AS ({zero_filled_counts('complete_events', 'district')})"

PRODUCTION_SERIES = (
    f"{SERIES}, training AS (FROM series ORDER BY district DESC, day DESC OFFSET 10)"
)

FORECAST_DAYS = (
    f"forecast_days AS (SELECT DATE '{RUN_DATE}' + unnest(range(-10, 2))::INT AS day)"
)

ERA_EVENTS = f"""
{COMPLETE_EVENTS},
era_events AS (
    SELECT 'current' AS era, * FROM complete_events
    UNION ALL
    SELECT 'legacy', {sentence_case("pddistrict")}, ({parse_timestamp("date")})::DATE AS day FROM legacy_incidents
    WHERE day IS NOT NULL AND pddistrict IS NOT NULL AND category IS NOT NULL AND NOT isnan(x)
)
"""

STACKED_SERIES = (
    f"{ERA_EVENTS}, stacked AS ({zero_filled_counts('era_events', 'era, district')})"
)

MERGED_REPORTS = """
merged AS (
    FROM incident_feed
    UNION ALL BY NAME
    SELECT DISTINCT * FROM incident_history WHERE row_id NOT IN (SELECT row_id FROM incident_feed)
)
"""

BOUNDARY_FEATURE_CTES = """
collections AS (
    SELECT file_id, json_extract(CASE WHEN json_valid(geojson) THEN geojson END, '$.features[*]') AS items
    FROM boundary_files
),
features AS (
    SELECT file_id, feature_no::INT AS feature_no, item ->> '$.properties.DISTRICT' AS feature_id,
        coalesce(len(json_keys(item, '$.properties')), 0)::INT AS n_properties,
        item ->> '$.geometry.type' AS geometry_type, item ->> '$.geometry' AS geometry
    FROM (SELECT file_id, unnest(items) AS item, generate_subscripts(items, 1) AS feature_no FROM collections)
)
"""

PAGE_CTES = """
arrays AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM portal_pages),
good_pages AS (
    SELECT page_id, scan_id, page_offset, json_extract(document, '$[*]') AS items FROM arrays
    WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
),
good_records AS (
    SELECT page_id, scan_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS record_no FROM good_pages
),
records AS (
    FROM good_records WHERE page_id IN (SELECT max(page_id) FROM good_pages GROUP BY scan_id, page_offset)
)
"""

SPLIT_SERIES = f"""
{SERIES},
split AS (
    SELECT district, day, n, draw % 10 < 3 AS is_test, CASE WHEN NOT is_test THEN draw // 10 % 5 END::INT AS fold
    FROM (SELECT *, ('0x' || md5(concat_ws('|', 42, district, day))[:8])::BIGINT AS draw FROM series)
),
training AS (FROM split WHERE NOT is_test)
"""

SCALING_STATS = """
shares AS (
    SELECT district, count(*) / sum(count(*)) OVER () AS share,
        coalesce(nullif(sqrt(share * (1 - share)), 0), 1) AS deviation
    FROM training GROUP BY district
)
"""


def build_standardize_sql(table: str) -> str:
    """Build a query that adds standardised date features and the district's ``share`` and ``deviation``."""
    z_score_exprs = (
        f"({part}(day) - (SELECT avg({part}(day)) FROM training))"
        f" / (SELECT coalesce(nullif(stddev_pop({part}(day)), 0), 1) FROM training) AS z_{part}"
        for part in ("year", "month", "day")
    )
    return f"""
    SELECT r.*, coalesce(share, 0) AS share, coalesce(deviation, 1) AS deviation, {", ".join(z_score_exprs)}
    FROM {table} r LEFT JOIN shares USING (district)
    """


def nearest(query_table: str, k: int, p: int) -> str:
    """Build a brute-force query for the ``k`` nearest neighbours in ``training`` of each row in ``query_table``."""
    return f"""
    SELECT district, day, generate_subscripts(found, 1)::INT AS place, unnest(found, recursive := true)
    FROM (
        SELECT district, day,
            min_by(neighbor, (round(neighbor.distance, 6), neighbor.neighbor_district, neighbor.neighbor_day), {k})
                AS found
        FROM (
            SELECT q.district, q.day, {{
                'neighbor_district': t.district, 'neighbor_day': t.day, 'neighbor_n': t.n,
                'distance': (
                    abs(q.z_year - t.z_year) ** {p} + abs(q.z_month - t.z_month) ** {p} + abs(q.z_day - t.z_day) ** {p}
                    + if(q.district = t.district, 0, q.deviation ** (-{p}) + t.deviation ** (-{p}))
                ) ** (1 / {p})
            }} AS neighbor
            FROM ({build_standardize_sql(query_table)}) q, ({build_standardize_sql("training")}) t
        )
        GROUP BY district, day
    )
    """
