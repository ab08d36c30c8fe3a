"""DuckDB SQL equivalents of the forecast jobs."""

from beatcast.plans.common_sql import (
    DAY,
    FEED_TREND,
    FORECAST_DAYS,
    IS_COMPLETE,
    IS_PLACED,
    MERGED_REPORTS,
    PRODUCTION_SERIES,
    SCALING_STATS,
    SERIES,
    nearest,
    seasonal_estimates,
    zero_filled_counts,
)
from beatcast.plans.defaults import LISTED_DISTRICTS

_FORECAST_CTES = (
    f"{PRODUCTION_SERIES}, {FORECAST_DAYS}, {seasonal_estimates('forecast_days')}"
)

_DISTRICT_PIVOT_COLUMNS = ", ".join(
    f"max(prediction) FILTER (district = '{name}') AS {name.lower().replace(' ', '_')}"
    for name in LISTED_DISTRICTS
)

PRODUCTION_MODEL = f"""
WITH {PRODUCTION_SERIES}
SELECT district, month(day)::INT AS month, day(day)::INT AS day_of_month, count(*) AS n_samples, avg(n) AS estimate
FROM training GROUP BY ALL
"""

DISTRICT_FORECAST = f"WITH {_FORECAST_CTES} FROM estimates"

FORECAST_PIVOT = f"""
WITH {_FORECAST_CTES}
SELECT day, {_DISTRICT_PIVOT_COLUMNS},
    coalesce(sum(prediction) FILTER (district NOT IN {LISTED_DISTRICTS}), 0)::BIGINT AS unlisted,
    coalesce(sum(prediction), 0)::BIGINT AS total
FROM forecast_days LEFT JOIN estimates USING (day) GROUP BY day
"""

FORECAST_OVERLAY = f"""
WITH {_FORECAST_CTES}, {FEED_TREND},
totals AS (
    SELECT day, coalesce(sum(prediction), 0)::BIGINT AS total
    FROM forecast_days LEFT JOIN estimates USING (day) GROUP BY day
),
eve AS (SELECT max(day) FROM observed WHERE day < (SELECT min(day) FROM forecast_days))
SELECT day, n AS actual, if(day = (FROM eve), n, total) AS forecast FROM observed FULL JOIN totals USING (day)
"""

FORECAST_SERIES_EXPORT = f"""
SELECT unnest(['actual', 'forecast']) AS kind, 'all' AS name, list(day::VARCHAR ORDER BY day) AS days,
    unnest([list(actual::DOUBLE ORDER BY day), list(forecast::DOUBLE ORDER BY day)]) AS points
FROM ({FORECAST_OVERLAY})
"""

BACKCAST = f"""
WITH {PRODUCTION_SERIES}, {FEED_TREND}, {seasonal_estimates("trend")}
SELECT day, n AS actual, coalesce(sum(prediction), 0)::BIGINT AS forecast, coalesce(sum(estimate), 0) AS uncut
FROM trend LEFT JOIN estimates USING (day) GROUP BY ALL
"""

KNN_FORECAST = f"""
WITH {PRODUCTION_SERIES}, {FORECAST_DAYS}, {SCALING_STATS},
asked AS (SELECT district, unnest((SELECT list(day) FROM forecast_days)) AS day FROM training GROUP BY district),
estimates AS (SELECT district, day, avg(neighbor_n) AS estimate FROM ({nearest("asked", 20, 2)}) GROUP BY ALL)
SELECT day, coalesce(sum(floor(estimate)), 0)::BIGINT AS forecast, coalesce(sum(estimate), 0) AS uncut
FROM forecast_days LEFT JOIN estimates USING (day) GROUP BY day
"""

RETRAINED_FORECAST = f"""
WITH {MERGED_REPORTS}, {FORECAST_DAYS},
events AS (SELECT police_district AS district, {DAY} AS day FROM merged WHERE {IS_PLACED} AND {IS_COMPLETE}),
training AS (FROM ({zero_filled_counts("events", "district")}) QUALIFY day <= max(day) OVER (PARTITION BY district) - 10),
{seasonal_estimates("forecast_days")}
SELECT district, day, estimate, prediction, (sum(prediction) OVER (PARTITION BY day))::BIGINT AS day_total
FROM estimates
"""

FORECAST_ERRORS = f"""
WITH {PRODUCTION_SERIES},
later AS (
    SELECT police_district AS district, {DAY} AS day, count(*) FILTER ({IS_COMPLETE}) AS n
    FROM incident_feed WHERE {DAY} > (SELECT max({DAY}) FROM incident_history) GROUP BY ALL
),
{seasonal_estimates("later")},
scored AS (SELECT district, estimate, coalesce(n, 0) AS actual FROM estimates LEFT JOIN later USING (district, day))
SELECT district, count(*) AS n_days, avg(abs(estimate - actual)) AS mae, avg((estimate - actual) ** 2) AS mse,
    avg(actual) AS mean_actual, avg(estimate) AS mean_estimate
FROM scored GROUP BY district
"""

FORECAST_BACKTEST = f"""
WITH {SERIES},
origins AS (
    SELECT DISTINCT date_trunc('month', day)::DATE AS origin FROM series
    WHERE origin >= (SELECT min(day) + 365 FROM series)
),
known AS (SELECT origin, district, strftime(day, '%m%d') AS season, n FROM origins JOIN series ON day < origin),
scored AS (
    SELECT origin, day, n, coalesce(seasonal, overall) AS estimate
    FROM (SELECT *, strftime(day, '%m%d') AS season FROM origins JOIN series ON day BETWEEN origin AND origin + 11)
    JOIN (SELECT origin, district, avg(n) AS overall FROM known GROUP BY ALL) USING (origin, district)
    LEFT JOIN (SELECT origin, district, season, avg(n) AS seasonal FROM known GROUP BY ALL)
        USING (origin, district, season)
),
days AS (SELECT origin, day, abs(sum(n) - sum(floor(estimate))) AS miss FROM scored GROUP BY ALL)
SELECT origin, count(*) AS n_scored, avg(abs(estimate - n)) AS mae, avg((estimate - n) ** 2) AS mse,
    (SELECT avg(miss) FROM days WHERE days.origin = scored.origin) AS total_mae
FROM scored GROUP BY origin
"""
