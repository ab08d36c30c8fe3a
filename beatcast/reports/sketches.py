"""Approximate aggregations with bounded error, for keys and groups that are too expensive to count exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
)

from beatcast.functions.calendar import seconds_between
from beatcast.operators.ranking import top_rows
from beatcast.operators.series import count_rows, weekly_counts
from beatcast.reports.revisions import find_new_reports

# A HyperLogLog sketch with 2 ** REGISTER_BITS registers has a standard error of 1.2%.
REGISTER_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_top_intersections(reports: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` intersections by report count. Counts are exact, as partial aggregation keeps the shuffle small."""
    counts = count_rows(reports.where(isnotnull("intersection")), "intersection")
    ranked = top_rows(counts, k, [desc("n"), "intersection"]).withColumnRenamed(
        "n", "n_estimate"
    )
    return ranked.withColumn("n_total", counts.agg(F.sum("n")).scalar())


def estimate_distinct_reports(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count and approximate distinct report count per district and week."""
    n_reports = hll_sketch_estimate(hll_sketch_agg("row_id", REGISTER_BITS))
    return weekly_counts(deliveries, n_reports=n_reports).withColumnRenamed(
        "n", "n_rows"
    )


def estimate_delay_quantiles(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay of new reports per district, in seconds."""
    delay_seconds = seconds_between(col("incident_datetime"), col("fetched_at"))
    quantiles = percentile_approx(
        delay_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = count_rows(
        find_new_reports(deliveries, feed), "district", quantiles=quantiles
    )
    return summary.select(
        "district",
        "n",
        *(col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
