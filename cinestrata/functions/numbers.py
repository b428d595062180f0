"""Numeric parsing for unvalidated strings.

Spark's casts are both too lenient (``'1d'`` and ``'NaN'`` are doubles, tabs are trimmed) and too
strict (``'12.0'`` is not an integer), so the format is validated with a regex before casting.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

MALFORMED = "junk"
FRACTIONAL = "fraction"
OUT_OF_RANGE = "range"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
# Capture groups: integer part, fractional part, exponent.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)


class ParsedNumber(NamedTuple):
    """The result of parsing a string column as a number.

    Attributes:
        well_formed: Whether the string matches the expected numeric format.
        cast: The unchecked cast result, valid only when ``problem`` is null.
        problem: The error code for invalid non-null input: ``junk``, ``fraction`` or ``range``.
    """

    well_formed: Column
    cast: Column
    problem: Column

    @property
    def value(self) -> Column:
        """The parsed number, or null if parsing failed."""
        return when(self.problem.isNull(), self.cast)


def parse_integer(text: Column) -> ParsedNumber:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    well_formed = text.rlike(_INTEGER_PATTERN)
    cast = text.try_cast("int")
    return ParsedNumber(
        well_formed,
        cast,
        when(~well_formed, MALFORMED).when(_cast_failed(text, cast), OUT_OF_RANGE),
    )


def parse_leading_integer(text: Column) -> ParsedNumber:
    """Parse the integer before the first space, ignoring any unit: ``'142 min'`` becomes 142."""
    return parse_integer(substring_index(text, " ", 1))


def parse_grouped_integer(text: Column) -> ParsedNumber:
    """Parse an integer with comma separators, such as ``'5,310,772'``."""
    return parse_integer(replace(text, lit(",")))


def parse_whole_numeral(text: Column) -> ParsedNumber:
    """Parse a whole number such as ``'12'``, ``'12.0'`` or ``'1.2e1'`` as a 32-bit integer."""
    well_formed = text.rlike(_DECIMAL_PATTERN)
    digits, exponent = _significant_digits(text)
    is_integer = (digits == "") | (length(digits) <= exponent)
    cast = text.try_cast("double").try_cast("int")
    error_code = (
        when(~well_formed, MALFORMED)
        .when(~is_integer, FRACTIONAL)
        .when(_cast_failed(text, cast), OUT_OF_RANGE)
    )
    return ParsedNumber(well_formed, cast, error_code)


def parse_rating(text: Column) -> ParsedNumber:
    """A decimal numeral as ``decimal(2,1)``, with halves rounded away from zero."""
    well_formed = text.rlike(_DECIMAL_PATTERN)
    magnitude = F.abs(text.try_cast("double"))
    # Check the magnitude as a double first, since the decimal cast would expand extreme exponents.
    cast = (
        when(magnitude < 0.01, lit("0"))
        .when(magnitude < 10, text)
        .try_cast("decimal(2,1)")
    )
    return ParsedNumber(
        well_formed,
        cast,
        when(~well_formed, MALFORMED).when(_cast_failed(text, cast), OUT_OF_RANGE),
    )


def parse_double(text: Column) -> Column:
    """Parse a numeric string as the nearest double, returning null if it is malformed."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def compare_numeric_string(text: Column, bound: float | Decimal) -> Column:
    """Return -1, 0 or 1 if the number is below, equal to or above ``bound``, or null if malformed.

    The comparison is exact: values that are equal as doubles are compared by exponent and digits.
    """
    value = parse_double(text)
    digits, exponent = _significant_digits(text)
    if bound == 0:
        magnitude_cmp = (digits != "").cast("int")
    else:
        bound_digits, bound_exponent = _significant_digits(lit(str(bound)))
        value_key = struct(exponent.alias("point"), digits.alias("digits"))
        bound_key = struct(bound_exponent.alias("point"), bound_digits.alias("digits"))
        magnitude_cmp = (
            when(value_key > bound_key, 1).when(value_key < bound_key, -1).otherwise(0)
        )
    sign = when(ltrim(text).startswith("-"), -1).otherwise(1)
    return (
        when(value > float(bound), 1)
        .when(value < float(bound), -1)
        .when(value.isNotNull(), sign * magnitude_cmp)
    )


def _significant_digits(text: Column) -> tuple[Column, Column]:
    """Return ``(digits, exponent)`` such that the magnitude is ``0.<digits> * 10**exponent``."""
    int_part, frac_part, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    unpadded = regexp_replace(concat(int_part, frac_part), r"\A0+", "")
    adjusted_exponent = (
        length(unpadded)
        - length(frac_part)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    return btrim(unpadded, lit("0")), adjusted_exponent


def _cast_failed(text: Column, value: Column) -> Column:
    return text.isNotNull() & value.isNull()
