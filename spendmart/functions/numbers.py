"""Sum and division expressions with controlled precision and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.functions import ColumnOrName, as_column
from spendmart.schemas import TOTAL


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_amount_or_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def sum_or_zero(count: ColumnOrName) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null if `divisor` is 0. Decimal division would round to only a few places."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a bigint truncated toward zero, or null if `divisor` is 0."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Return the integer quotient rounded down, which gives equal-width buckets on both sides of zero."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def divide_and_truncate(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Divide two numbers with at most two decimal places, truncating toward zero at `scale` places.

    The remainder is subtracted first because decimal division would round. Returns null if `divisor` is 0.
    """
    scaled_dividend = (dividend * 10 ** (scale + 2)).cast("decimal(36,0)")
    scaled_divisor = F.when(divisor != 0, (divisor * 100).cast("decimal(30,0)"))
    scaled_quotient = (
        (scaled_dividend - scaled_dividend % scaled_divisor) / scaled_divisor
    ).cast(f"decimal({precision},0)")
    return (scaled_quotient / 10**scale).cast(f"decimal({precision},{scale})")
