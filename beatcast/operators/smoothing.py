"""Moving averages over series that have one row per period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, count, desc, last, when

# Window size, in rows, of the published trend's moving average.
TREND_ROWS = 5


def rolling_mean(
    value_col: str,
    order_col: str,
    by: Sequence[str] = (),
    window_size: int = TREND_ROWS,
) -> Column:
    """Return the trailing mean, or null with fewer than ``window_size`` values. Missing periods are not counted."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    return when(
        count(value_col).over(window) == window_size, avg(value_col).over(window)
    )


def backfill(value_col: str, order_col: str, by: Sequence[str] = ()) -> Column:
    """Fill nulls with the next non-null value."""
    # Sort descending: Spark evaluates an expanding window frame in linear time and a shrinking one in quadratic time.
    window = (
        Window.partitionBy(*by)
        .orderBy(desc(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(value_col, ignorenulls=True).over(window)


def smooth(
    series_df: DataFrame,
    order_col: str = "day",
    by: Sequence[str] = (),
    window_size: int = TREND_ROWS,
) -> DataFrame:
    """Add ``trailing_avg``, the rolling mean of ``n``, and ``moving_avg``, which backfills its leading nulls."""
    averaged_df = series_df.withColumn(
        "trailing_avg", rolling_mean("n", order_col, by, window_size)
    )
    return averaged_df.withColumn("moving_avg", backfill("trailing_avg", order_col, by))
