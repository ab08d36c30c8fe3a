"""Exact selection of the latest reports without a global sort.

Reports follow the portal's sort order: ``incident_date``, then ``row_id``, both descending, with null
dates last. Rows with the same ``row_id`` are exact duplicates. Histograms narrow the window boundary to a
date and then to an id range, in at most five small aggregations; the window is then applied as a filter.
"""

from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, shiftright, struct

from beatcast.operators.ranking import top_rows
from beatcast.operators.series import count_rows

# A row id histogram has about 2 ** HISTOGRAM_BITS buckets, regardless of the width of the id range.
HISTOGRAM_BITS = 16
# Ranking up to this many extra rows is cheaper than computing another histogram.
MAX_BOUNDARY_ROWS = 100_000


@dataclass(frozen=True)
class _WindowBoundary:
    """A window's cutoff: it includes ``wanted`` of the rows on ``day`` with ids from ``low`` to ``high`` inclusive."""

    day: date | None
    low: int
    high: int
    wanted: int

    def holds(self) -> Column:
        return col("incident_date").eqNullSafe(self.day) & col("row_id").between(
            self.low, self.high
        )

    def is_newer(self) -> Column:
        day = col("incident_date")
        on_newer_day = day.isNotNull() if self.day is None else day > self.day
        return on_newer_day | (day.eqNullSafe(self.day) & (col("row_id") > self.high))


def newest_rows(
    reports: DataFrame, n: int, ranked_surplus: int = MAX_BOUNDARY_ROWS
) -> DataFrame:
    """Return the ``n`` latest reports with their rank in ``place``. Older row groups are skipped, not ranked."""
    if boundary := _find_boundary(reports, lit(n), ranked_surplus):
        reports = _filter_to_boundary(boundary, reports)
    return top_rows(reports, n, [desc("incident_date"), desc("row_id")])


def get_latest_fraction(reports: DataFrame, fraction: Fraction) -> DataFrame:
    """Return the latest ``fraction`` of reports (rounded down) in no particular order, without shuffling them."""
    boundary = _find_boundary(
        reports,
        expr(f"sum(n) over () * {fraction.numerator} div {fraction.denominator}"),
    )
    return _filter_to_boundary(boundary, reports) if boundary else reports.limit(0)


def _find_boundary(
    reports: DataFrame, target_count: Column, max_rows: int = 0
) -> _WindowBoundary | None:
    """Narrow the boundary to one id or at most ``max_rows`` rows. Return None if ``target_count`` is out of range."""
    bucket_stats = _find_boundary_bucket(reports, col("incident_date"), target_count)
    if bucket_stats is None:
        return None
    boundary = _WindowBoundary(
        bucket_stats.bucket, bucket_stats.low, bucket_stats.high, bucket_stats.wanted
    )
    while bucket_stats.n > max_rows and boundary.low < boundary.high:
        shift = max((boundary.high - boundary.low).bit_length() - HISTOGRAM_BITS, 0)
        bucket_stats = _find_boundary_bucket(
            reports.where(boundary.holds()),
            shiftright("row_id", shift),
            lit(boundary.wanted),
        )
        boundary = _WindowBoundary(
            boundary.day, bucket_stats.low, bucket_stats.high, bucket_stats.wanted
        )
    return boundary


def _find_boundary_bucket(
    reports: DataFrame, bucket: Column, target_count: Column
) -> Row | None:
    """Return the bucket containing the cutoff row, with its size, id range and the number of rows to take from it."""
    histogram_df = count_rows(
        reports, bucket.alias("bucket"), low=F.min("row_id"), high=F.max("row_id")
    )
    newer_count = F.sum("n").over(Window.orderBy(desc("bucket"))) - col("n")
    return (
        histogram_df.withColumn("wanted", target_count - newer_count)
        .where(col("wanted").between(1, col("n")))
        .first()
    )


def _filter_to_boundary(boundary: _WindowBoundary, reports: DataFrame) -> DataFrame:
    """Filter to the window. Exact if the boundary is a single id; otherwise includes the whole boundary bucket."""
    if boundary.low < boundary.high:
        return reports.where(boundary.is_newer() | boundary.holds())
    # Replicate one row, because a limit would send all the required duplicates through a single task.
    boundary_row = reports.where(boundary.holds()).limit(1).select(struct("*")).scalar()
    duplicates_df = (
        reports.sparkSession.range(boundary.wanted)
        .select(boundary_row.alias("row"))
        .select("row.*")
    )
    return reports.where(boundary.is_newer()).unionByName(duplicates_df)
