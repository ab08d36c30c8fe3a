"""Reports that span both record systems: the ``current`` era and the earlier ``legacy`` era."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lower,
    struct,
    to_date,
    when,
)

from beatcast.functions.parsing import parse_day
from beatcast.functions.text import sentence_case
from beatcast.operators.cleaning import (
    drop_incomplete,
    is_complete,
    rename_legacy_columns,
)
from beatcast.operators.series import (
    count_rows,
    daily_counts,
    drop_tail,
    fill_gaps,
    resample_weekly,
    union_with_label,
    sum_counts,
    roll_up_to_weeks,
)
from beatcast.operators.smoothing import smooth
from beatcast.reports.forecast import SERIES_INPUTS, UNSETTLED_ROWS
from beatcast.sources.records import cast_report_columns
from beatcast.sources.snapshots import parse_csv_records, parse_legacy_records
from beatcast.workspace import materialize

CURRENT, LEGACY = "current", "legacy"
SERIES_KEY = ("era", "district", "day")


def count_by_era(history: DataFrame, legacy: DataFrame) -> DataFrame:
    """Count complete reports from both systems by ``era``, ``district`` and ``day``.

    Legacy records are pre-aggregated on their raw values, so strings are converted per group instead of per row.
    """
    raw_counts = count_rows(
        drop_incomplete(rename_legacy_columns(legacy)),
        "police_district",
        "incident_datetime",
    )
    # Use explode to drop invalid dates: Spark would push a filter down into the scan and parse every record.
    valid_day = explode(array_compact(array(parse_day(col("incident_datetime")))))
    legacy_counts = raw_counts.select(
        sentence_case("police_district").alias("district"), valid_day.alias("day"), "n"
    )
    combined = union_with_label(
        "era", {CURRENT: daily_counts(drop_incomplete(history)), LEGACY: legacy_counts}
    )
    # Repartition by district so that merging name variants and the downstream windows share one shuffle.
    return sum_counts(combined.repartition("district"), *SERIES_KEY)


def stack_eras(history: DataFrame, legacy: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per era and district. A day covered by both eras has two rows."""
    return fill_gaps(count_by_era(history, legacy), ["era", "district"])


def build_selection_series(era_series: DataFrame) -> DataFrame:
    """Build the model selection input by dropping the last ten rows, with the current era sorted first."""
    return drop_tail(era_series, UNSETTLED_ROWS, SERIES_KEY)


def count_snapshot_records(
    current_files: DataFrame, legacy_files: DataFrame
) -> DataFrame:
    """Count CSV snapshot records by era, district and day. Invalid or incomplete records get a null day."""
    current_records = cast_report_columns(
        parse_csv_records(current_files, SERIES_INPUTS)
    )
    records = union_with_label(
        "era", {CURRENT: current_records, LEGACY: parse_legacy_records(legacy_files)}
    )
    day = when(isnull("reason") & is_complete(), to_date("incident_datetime"))
    return count_rows(
        records, "era", col("police_district").alias("district"), day.alias("day")
    )


def build_long_run_weekly_trend(history: DataFrame, legacy: DataFrame) -> DataFrame:
    """Build a smoothed weekly series per district, using legacy data only before the cutover to the current system."""
    counts = materialize(count_by_era(history, legacy))
    cutover_day = counts.agg(F.min(_value_for_era(CURRENT, "day"))).scalar()
    non_overlapping = counts.where(
        (col("era") == CURRENT) | cutover_day.isNull() | (col("day") < cutover_day)
    )
    return smooth(
        resample_weekly(roll_up_to_weeks(non_overlapping)), "week_end", by=["district"]
    ).drop("trailing_avg")


def compare_era_overlap(history: DataFrame, legacy: DataFrame) -> DataFrame:
    """Compare both systems' counts per district and day over their overlapping date range."""
    counts = materialize(count_by_era(history, legacy))
    overlap = counts
    for era in (CURRENT, LEGACY):
        first_day, last_day = (
            counts.agg(agg_func(_value_for_era(era, "day"))).scalar()
            for agg_func in (F.min, F.max)
        )
        overlap = overlap.where(col("day").between(first_day, last_day))
    comparison = overlap.groupBy("district", "day").agg(*_totals_by_era())
    return comparison.withColumn("difference", col("n_current") - col("n_legacy"))


def build_category_crosswalk(history: DataFrame, legacy: DataFrame) -> DataFrame:
    """Match categories across eras case-insensitively and flag whether the current name is the sentence-cased legacy name."""
    categories = union_with_label(
        "era",
        {
            CURRENT: history.select(col("incident_category").alias("category")),
            LEGACY: legacy,
        },
    )
    variant_counts = count_rows(
        categories.where(isnotnull("category")), "era", "category"
    )
    most_common_name = F.min(
        when(col("era") == CURRENT, struct(-col("n"), "category"))
    )["category"]
    category_totals = variant_counts.groupBy(
        lower("category").alias("category_key")
    ).agg(*_totals_by_era(), most_common_name.alias("current_name"))
    crosswalk = category_totals.withColumn(
        "legacy_name", when(col("n_legacy") > 0, sentence_case("category_key"))
    )
    return crosswalk.withColumn(
        "same_name", col("current_name").eqNullSafe(col("legacy_name"))
    )


def _value_for_era(era: str, column: str) -> Column:
    return when(col("era") == era, col(column))


def _totals_by_era() -> list[Column]:
    return [
        F.sum(_value_for_era(era, "n").otherwise(0)).alias(f"n_{era}")
        for era in (CURRENT, LEGACY)
    ]
