"""Numeric parsing and safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    greatest,
    lit,
    replace,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\s*$"
_RELATIVE_TOLERANCE = 1e-9


def parse_count(text: Column) -> Column:
    """Parse a bigint with optional sign, padding and thousands separators; null if invalid."""
    return replace(text, lit(",")).try_cast("bigint")


def parse_degrees(text: Column) -> Column:
    """Parse a double; null if invalid. Unlike a cast, this rejects ``NaN``, ``inf`` and ``12d``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def threshold_flag(value: Column, threshold: Column | float) -> Column:
    """Return 1 if ``value`` is at least ``threshold``, 0 if it is lower, and null if it is null."""
    return (value >= threshold).cast("int")


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def ceil_percent_of(amount: Column, percent: Column | int) -> Column:
    """Return ``percent`` % of an integer, rounded up. Uses decimals to avoid rounding error."""
    return ceil(amount.cast("decimal(19,0)") * percent / 100).cast("bigint")


def differs_beyond_tolerance(left: Column, right: Column) -> Column:
    """Return whether two numbers differ beyond the relative tolerance. Null equals only null."""
    differs = F.abs(left - right) > _RELATIVE_TOLERANCE * greatest(
        F.abs(left), F.abs(right)
    )
    return coalesce(differs, left.isNull() != right.isNull())
