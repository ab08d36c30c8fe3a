"""Column expressions for dates, weeks and date ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    dayofmonth,
    lit,
    make_interval,
    month,
    next_day,
    sequence,
    to_date,
    when,
    year,
)

DAYS_PER_WEEK = 7
CALENDAR_PART_NAMES = ("year", "month", "day_of_month")


def format_day(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``, avoiding the time zone conversion in ``date_format``."""
    return to_date(day).cast("string")


def week_end(day: Column | str) -> Column:
    """Return the last day of the Monday-to-Sunday week containing a date or timestamp."""
    return next_day(date_sub(to_date(day), 1), "Sun")


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Return year, month and day-of-month expressions for ``withColumns``."""
    return dict(zip(CALENDAR_PART_NAMES, (year(day), month(day), dayofmonth(day))))


def date_range(start: Column, end: Column, step_days: int = 1) -> Column:
    """Return an inclusive date range, or null if ``start > end``, where Spark would count down."""
    return when(start <= end, sequence(start, end, make_interval(days=lit(step_days))))


def date_spine(run_date: Column, days_back: int = 10, days_ahead: int = 1) -> Column:
    """Return the dates from ``run_date - days_back`` to ``run_date + days_ahead``, inclusive."""
    return date_range(date_sub(run_date, days_back), date_add(run_date, days_ahead))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``, ignoring daylight saving changes."""
    return (end - start).cast("long")
