"""Calendar arithmetic on wall-clock timestamps and on year and month numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.functions import ColumnOrName, as_column

SUNDAY, SATURDAY = 0, 6
WEEKEND = (SUNDAY, SATURDAY)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

Month = tuple[int, int]


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(to_date(timestamp), "month")


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(to_date(timestamp)) - 1


def is_weekend(
    timestamp: ColumnOrName, weekend_days: Sequence[int] = WEEKEND
) -> Column:
    """Return whether the timestamp falls on one of `weekend_days`. Null input returns false."""
    return F.coalesce(day_of_week(timestamp).isin(*weekend_days), F.lit(False))


def minute_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increments at each wall-clock minute boundary.

    Avoids `date_trunc` and `timestampdiff`, which convert through the session time zone and shift times that fall in
    a daylight-saving gap.
    """
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
    return elapsed.cast("interval minute").cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    seconds = (
        as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed, e.g. 1 for 10:00:59 to 10:01:00. Negative if `end` is earlier."""
    return minute_index(end) - minute_index(start)


def period(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the period as a YYYYMM integer, e.g. 202211. Closing period 13 sorts after December."""
    return as_column(year).cast("bigint") * 100 + as_column(month)


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return an index that increments with each calendar month."""
    return as_column(year).cast("bigint") * 12 + as_column(month)


def in_months(
    year: ColumnOrName, month: ColumnOrName, start: Month, end: Month
) -> Column:
    """Build a predicate for (year, month) between `start` and `end` inclusive that supports partition pruning."""
    year, month = as_column(year), as_column(month)
    on_or_after_start = (year > start[0]) | ((year == start[0]) & (month >= start[1]))
    on_or_before_end = (year < end[0]) | ((year == end[0]) & (month <= end[1]))
    return on_or_after_start & on_or_before_end
