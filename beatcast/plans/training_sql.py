"""DuckDB SQL queries for the training tables and nearest-neighbour search."""

from beatcast.plans.common_sql import (
    PRODUCTION_SERIES,
    SCALING_STATS,
    SPLIT_SERIES,
    STACKED_SERIES,
    nearest,
    build_standardize_sql,
)

_TEST_SET_CTES = f"{SPLIT_SERIES}, {SCALING_STATS}, test AS (FROM split WHERE is_test)"

PRODUCTION_FEATURES = f"""
WITH {PRODUCTION_SERIES},
levels AS (SELECT district, row_number() OVER (ORDER BY district) - 1 AS level FROM series GROUP BY district)
SELECT district, day, level::INT AS indicator_index, month(day)::INT AS month, day(day)::INT AS day_of_month,
    (SELECT count(*) + 2 FROM levels)::INT AS n_features, n::DOUBLE AS label
FROM training JOIN levels USING (district)
"""

SELECTION_FEATURES = f"""
WITH {STACKED_SERIES},
levels AS (SELECT district, row_number() OVER (ORDER BY district) - 1 AS level FROM stacked GROUP BY district),
training AS (FROM stacked ORDER BY era = 'current', district DESC, day DESC OFFSET 10)
SELECT era, district, day, level::INT AS indicator_index,
    year(day)::INT AS year, month(day)::INT AS month, day(day)::INT AS day_of_month,
    (SELECT count(*) + 3 FROM levels)::INT AS n_features, n::DOUBLE AS label
FROM training JOIN levels USING (district)
"""

SPLIT_AND_FOLDS = f"WITH {SPLIT_SERIES} FROM split"

STANDARDIZE_FEATURES = f"""
WITH {SPLIT_SERIES}, {SCALING_STATS}
SELECT district, day, is_test, (1 - share) / deviation AS z_district, z_year, z_month, z_day,
    z_district ** 2 + z_year ** 2 + z_month ** 2 + z_day ** 2
    + (SELECT coalesce(sum((o.share / o.deviation) ** 2), 0) FROM shares o WHERE o.district <> scaled.district)
        AS squared_length
FROM ({build_standardize_sql("split")}) scaled
"""

NEAREST_NEIGHBORS = f"WITH {_TEST_SET_CTES} {nearest('test', 5, 2)}"

KNN_REGRESSION = f"""
WITH {_TEST_SET_CTES},
neighbors AS (SELECT 1 AS p, * FROM ({nearest("test", 20, 1)}) UNION ALL SELECT 2, * FROM ({nearest("test", 20, 2)}))
SELECT district, day, p, n, avg(neighbor_n) AS uniform_prediction,
    coalesce(avg(neighbor_n) FILTER (distance = 0), sum(neighbor_n / distance) / sum(1 / distance))
        AS weighted_prediction
FROM test JOIN neighbors USING (district, day) GROUP BY ALL
"""
