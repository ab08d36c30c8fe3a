"""DuckDB SQL equivalents of the data quality audits."""

from beatcast.plans.common_sql import (
    DAY,
    ERA_EVENTS,
    BOUNDARY_FEATURE_CTES,
    PAGE_CTES,
    sentence_case,
    parse_timestamp,
)

MISSING_FIELD_AUDIT = f"""
WITH sources(origin, moment, category, location, district) AS (
    SELECT 'history', incident_datetime, incident_category, latitude, police_district FROM incident_history
    UNION ALL SELECT 'feed', incident_datetime, incident_category, latitude, police_district FROM incident_feed
    UNION ALL SELECT 'legacy', {parse_timestamp("date")}, category, x, pddistrict FROM legacy_incidents
),
tested AS (
    SELECT origin, CASE
        WHEN moment IS NULL THEN 'time'
        WHEN category IS NULL THEN 'category'
        WHEN location IS NULL OR isnan(location) THEN 'location'
        WHEN district IS NULL THEN 'district'
        ELSE 'complete'
    END AS reason
    FROM sources
),
grid AS (
    SELECT origin, unnest(['time', 'category', 'location', 'district', 'complete']) AS reason
    FROM unnest(['history', 'feed', 'legacy']) origins(origin)
)
SELECT origin, reason, count(tested.origin) AS n, n / nullif(sum(n) OVER (PARTITION BY origin), 0) AS share
FROM grid LEFT JOIN tested USING (origin, reason) GROUP BY origin, reason
"""

REPEATED_REPORT_AUDIT = """
SELECT min(row_id) AS first_row_id, count(*) AS n_rows, count(DISTINCT row_id) AS n_ids,
    incident_datetime, police_district
FROM incident_history
GROUP BY incident_datetime, incident_date, incident_day_of_week, police_district, incident_category,
    incident_subcategory, incident_description, resolution, intersection, latitude, longitude
HAVING n_rows > 1
"""

PORTAL_SCAN_AUDIT = f"""
WITH {PAGE_CTES},
scans AS (SELECT scan_id, count(*) AS n_responses, max(page_offset) AS highest FROM portal_pages GROUP BY ALL),
lost AS (
    SELECT scan_id, unnest(generate_series(0, highest, 25)) FROM scans
    EXCEPT SELECT scan_id, page_offset FROM good_pages
)
SELECT scan_id, n_responses,
    n_responses - (SELECT count(*) FROM good_pages WHERE scan_id = scans.scan_id) AS n_bad,
    (SELECT count(DISTINCT page_offset) FROM good_pages WHERE scan_id = scans.scan_id) AS n_pages,
    (SELECT count(*) FROM lost WHERE scan_id = scans.scan_id) AS n_missing,
    (SELECT count(*) FROM records WHERE scan_id = scans.scan_id) AS n_records,
    (SELECT count(item ->> 'row_id') - count(DISTINCT item ->> 'row_id') FROM records WHERE scan_id = scans.scan_id)
        AS n_repeats
FROM scans
"""

RECORD_KEY_PROFILE = f"""
WITH {PAGE_CTES}
SELECT key_name, count(*) AS n_records, n_records / (SELECT count(*) FROM records) AS share,
    count(DISTINCT scan_id) AS n_scans, key_name LIKE ':%' AS is_system
FROM (SELECT scan_id, unnest(list_distinct(json_keys(item))) AS key_name FROM records) GROUP BY key_name
"""

BOUNDARY_MATCH_AUDIT = f"""
WITH {BOUNDARY_FEATURE_CTES},
sides AS (
    SELECT upper(police_district) AS feature_id, row_id FROM incident_history UNION ALL BY NAME FROM features
)
SELECT feature_id, count(row_id) AS n_reports, count(file_id) AS n_features, count(geometry) AS n_outlines, CASE
    WHEN n_reports = 0 THEN 'unused'
    WHEN n_outlines = 0 THEN 'no_outline'
    WHEN n_features > 1 THEN 'repeated'
    ELSE 'ok'
END AS status
FROM sides WHERE feature_id IS NOT NULL GROUP BY feature_id
"""

SNAPSHOT_DRIFT = f"""
WITH frozen AS (
    SELECT DISTINCT row_id, {DAY} AS day, [police_district, incident_category, resolution] AS state
    FROM incident_history
),
fresh AS (SELECT row_id, {DAY} AS day, [police_district, incident_category, resolution] AS state FROM incident_feed)
SELECT day, count(frozen.state) AS n_history, count(fresh.state) AS n_feed,
    count(*) FILTER (frozen.state IS NULL) AS n_added, count(*) FILTER (fresh.state IS NULL) AS n_gone,
    count(*) FILTER (frozen.state IS DISTINCT FROM fresh.state) - n_added - n_gone AS n_changed
FROM frozen FULL JOIN fresh USING (row_id, day)
WHERE day > (SELECT min(day) FROM fresh) AND day <= (SELECT max(day) FROM frozen)
GROUP BY day
"""

ERA_OVERLAP_CHECK = f"""
WITH {ERA_EVENTS},
spans AS (SELECT min(day) AS first_day, max(day) AS last_day FROM era_events GROUP BY era)
SELECT district, day, count(*) FILTER (era = 'current') AS n_current, count(*) FILTER (era = 'legacy') AS n_legacy,
    n_current - n_legacy AS difference
FROM era_events
WHERE (SELECT count(*) FROM spans) = 2
    AND day BETWEEN (SELECT max(first_day) FROM spans) AND (SELECT min(last_day) FROM spans)
GROUP BY district, day
"""

CATEGORY_CROSSWALK = f"""
WITH spellings AS (
    SELECT incident_category AS name, count(*) AS n FROM incident_history WHERE name IS NOT NULL GROUP BY ALL
),
current_keys AS (
    SELECT lower(name) AS category_key, sum(n) AS total, first(name ORDER BY n DESC, name) AS current_name
    FROM spellings GROUP BY ALL
),
legacy_keys AS (
    SELECT category_key, count(*) AS total, {sentence_case("category_key")} AS legacy_name
    FROM (SELECT lower(category) AS category_key FROM legacy_incidents WHERE category IS NOT NULL) GROUP BY ALL
)
SELECT category_key, coalesce(current_keys.total, 0)::BIGINT AS n_current, coalesce(legacy_keys.total, 0) AS n_legacy,
    current_name, legacy_name, coalesce(current_name = legacy_name, false) AS same_name
FROM current_keys FULL JOIN legacy_keys USING (category_key)
"""
