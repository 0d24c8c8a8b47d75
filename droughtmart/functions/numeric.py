"""Exact decimal arithmetic, so that threshold comparisons are deterministic for boundary values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip ``value`` to the given bounds. Unlike plain ``least`` and ``greatest``, this preserves nulls."""
    clipped = value if low is None else F.greatest(value, F.lit(low))
    clipped = clipped if high is None else F.least(clipped, F.lit(high))
    return F.when(value.isNotNull(), clipped)


def total(measure: Column) -> Column:
    """Sum a two-decimal measure with enough precision for trillions of rows.

    Spark adds ten digits of precision to the input type, too few for a ``decimal(5,2)`` over a whole warehouse.
    A precision of eight is the widest input that it still sums as a 64-bit integer.
    """
    return F.sum(measure.cast("decimal(8,2)"))


def to_hundredths(value: Column) -> Column:
    """Convert a number with at most two decimals to integer hundredths, which Spark processes much faster."""
    return (value * F.expr("100BD")).cast("bigint")


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide integer hundredths by an integer, rounding half away from zero to 1 or 2 decimals.

    Returns null when ``divisor`` is 0.
    """
    scaled_divisor = F.nullif(divisor, F.lit(0)) * 10 ** (2 - scale)
    half = F.shiftright(scaled_divisor, 1)
    quotient = F.call_function(
        "div", dividend + F.when(dividend < 0, -half).otherwise(half), scaled_divisor
    )
    return quotient.cast("decimal(15,0)") * Decimal(1).scaleb(-scale)


def rounded_ratio(amount: Column, count: Column, scale: int) -> Column:
    """Return ``amount / count``, exactly rounded half away from zero to 1 or 2 decimals; null when ``count`` is 0."""
    return rounded_quotient(to_hundredths(amount), count, scale)


def rounded_mean(measure: Column, scale: int) -> Column:
    """Return the exact mean, rounded once. ``round(avg(x))`` would round twice, first to six decimals."""
    return rounded_ratio(total(measure), F.count(measure), scale)


def ratio(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` as a double; null when ``count`` is 0."""
    return F.try_divide(amount.cast("double"), count)


def mean(measure: Column) -> Column:
    """Return the mean as a double. It uses an exact sum, so the result is independent of row order."""
    return ratio(total(measure), F.count(measure))
