"""Exact means and rounding rules for the gold tables.

Means are computed from integer sums and counts. ``avg`` would lose precision before the final
rounding, and its floating-point result would depend on how the rows are partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, rint, try_divide, when

from cinestrata.functions import ColumnOrName, column


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division by a positive divisor."""
    divisor = lit(divisor)
    dividend = dividend.cast("long")
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def divide_half_even(total: Column, count: Column) -> Column:
    """Round ``total / count`` to an integer, half to even; null if ``count`` is 0."""
    quotient = floor_divide(total, count)
    midpoint_offset = pmod(total, count) * 2 - count
    round_up = (midpoint_offset > 0) | ((midpoint_offset == 0) & (quotient % 2 != 0))
    return when(count > 0, quotient + round_up.cast("long"))


def divide_half_away(total: Column, count: Column) -> Column:
    """Round ``total / count`` to an integer, half away from zero; null if ``count`` is 0."""
    numerator = total * 2 + when(total < 0, -count).otherwise(count)
    return when(count > 0, call_function("div", numerator, count * 2))


def nearest_int(value: ColumnOrName) -> Column:
    """Round a double to a 32-bit integer, half to even. A plain cast would truncate."""
    return rint(value).cast("int")


def to_tenths(rating: ColumnOrName) -> Column:
    """Convert a rating to integer tenths: 7.4 becomes 74."""
    return (column(rating) * 10).cast("int")


def from_tenths(tenths: Column) -> Column:
    """Convert tenths to a rating, truncating fractional tenths toward zero."""
    return (tenths.cast("int") * lit(Decimal("0.1"))).cast("decimal(2,1)")


def mean_int(value: ColumnOrName) -> Column:
    """Return the mean of a group's integers as a 32-bit integer, rounded half to even."""
    return divide_half_even(F.sum(value), F.count(value)).cast("int")


def mean_rating(rating: ColumnOrName) -> Column:
    """Return a group's mean rating, rounded once to one decimal place, half away from zero."""
    return from_tenths(
        divide_half_away((F.sum(rating) * 10).cast("long"), F.count(rating))
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Return the unrounded mean of a group's integers or decimals as a double."""
    return ratio(F.sum(value), F.count(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(column(numerator).cast("double"), denominator)
