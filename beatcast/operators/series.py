"""Aggregating reports into daily and weekly time series.

Reports are counted first. Spark partially aggregates before the shuffle, so high-volume districts or days
cause no skew. Window functions then see one row per period, so their size is bounded by the date range.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from beatcast.functions.calendar import DAYS_PER_WEEK, date_range, week_end
from beatcast.operators.cleaning import has_district_and_day


def count_rows(rows: DataFrame, *keys: Column | str, **measures: Column) -> DataFrame:
    """Count rows per key as ``n``, along with any additional named aggregates."""
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return rows.groupBy(*keys).agg(count("*").alias("n"), *agg_exprs)


def sum_counts(counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll the counts ``n`` up to coarser keys."""
    return counts_df.groupBy(*keys).agg(F.sum("n").alias("n"))


def daily_counts(reports: DataFrame, **measures: Column) -> DataFrame:
    """Count reports per ``district`` and ``day``. Null districts are kept so that totals are complete."""
    dated_df = reports.where(isnotnull("incident_datetime"))
    district = col("police_district").alias("district")
    day = to_date("incident_datetime").alias("day")
    return count_rows(dated_df, district, day, **measures)


def weekly_counts(reports: DataFrame, **measures: Column) -> DataFrame:
    """Count reports per ``district`` and Monday-to-Sunday week, with the Sunday as ``week_end``."""
    district = col("police_district").alias("district")
    week = week_end("incident_datetime").alias("week_end")
    return count_rows(reports.where(has_district_and_day()), district, week, **measures)


def roll_up_to_weeks(daily_df: DataFrame) -> DataFrame:
    """Roll daily counts up to weekly counts per district, excluding null districts."""
    return sum_counts(
        daily_df.where(isnotnull("district")),
        "district",
        week_end("day").alias("week_end"),
    )


def fill_gaps(
    counts_df: DataFrame, keys: Sequence[str], period: str = "day", step_days: int = 1
) -> DataFrame:
    """Add a row with ``n = 0`` for each missing period between a key's first and last period.

    Each row is exploded into the missing periods that follow it, which avoids a join to a calendar table.
    """
    next_period = lead(period).over(Window.partitionBy(*keys).orderBy(period))
    ranges_df = counts_df.withColumn(
        "until", coalesce(date_sub(next_period, step_days), period)
    )
    periods = posexplode(date_range(col(period), col("until"), step_days)).alias(
        "step", period
    )
    exploded_df = ranges_df.select(*keys, "n", periods)
    return exploded_df.select(
        *keys, period, when(col("step") == 0, col("n")).otherwise(0).alias("n")
    )


def resample_daily(reports: DataFrame) -> DataFrame:
    """Aggregate reports into a zero-filled daily series ``(district, day, n)``."""
    return fill_gaps(daily_counts(reports.where(has_district_and_day())), ["district"])


def resample_weekly(weekly_df: DataFrame) -> DataFrame:
    """Convert weekly counts into a zero-filled weekly series ``(district, week_end, n)``."""
    return fill_gaps(weekly_df, ["district"], "week_end", DAYS_PER_WEEK)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and recording each row's source in ``label_col``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def drop_first_period(
    series_df: DataFrame, period: str = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Drop the earliest row of each series. Assumes one row per period."""
    ranked_df = series_df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(period))
    )
    return ranked_df.where(col("position") > 1).drop("position")


def drop_last_periods(
    series_df: DataFrame, n: int, by: Sequence[str], period: str = "day"
) -> DataFrame:
    """Drop the ``n`` latest rows of each series."""
    recency_rank = row_number().over(Window.partitionBy(*by).orderBy(desc(period)))
    return series_df.withColumn("age", recency_rank).where(col("age") > n).drop("age")


def drop_tail(rows: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Drop the last ``n`` rows of the table, ordered by the unique key ``order``, without a global sort."""
    if n == 0:
        return rows
    # Comparing full rows gives the query and its subquery the same columns, so Spark can reuse their shuffles.
    row_struct = struct(*order, *(name for name in rows.columns if name not in order))
    cutoff_df = rows.orderBy(*map(desc, order)).limit(n).agg(F.min(row_struct))
    return rows.where(row_struct < cutoff_df.scalar())


def extend_horizon(
    series_df: DataFrame, days: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Append ``days`` future dates to each series, with all measures set to null."""
    is_last = lead("day").over(Window.partitionBy(*by).orderBy("day")).isNull()
    horizon_df = series_df.withColumn("horizon", when(is_last, days).otherwise(0))
    extended_df = horizon_df.withColumn("ahead", explode(sequence(lit(0), "horizon")))
    measures = (name for name in series_df.columns if name not in (*by, "day"))
    masked_measures = {name: when(col("ahead") == 0, col(name)) for name in measures}
    return extended_df.withColumns(
        {"day": date_add("day", "ahead"), **masked_measures}
    ).select(*series_df.columns)


def date_axis(df: DataFrame) -> Column:
    """Return the distinct ``day`` values as a single array, whose size is bounded by the date range."""
    return df.agg(collect_set("day")).scalar()


def align_to_axis(counts_df: DataFrame, axis: Column, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and date in ``axis``, filling missing counts with 0."""
    date_spine_df = counts_df.select(*keys).distinct().withColumn("day", explode(axis))
    return date_spine_df.join(counts_df, [*keys, "day"], "left").fillna(0, ["n"])


def collect_series_arrays(
    rows: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Collect each series into one row of aligned ``order_col`` and ``value_col`` arrays, preserving nulls."""
    pairs_df = rows.groupBy(*keys).agg(
        sort_array(collect_list(struct(order_col, value_col))).alias("pairs")
    )
    return pairs_df.select(*keys, f"pairs.{order_col}", f"pairs.{value_col}")
