"""Exact arithmetic on integers and decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(25,2)"

DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?0*\d{1,4})? *\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    return floor_div(value + (divisor - 1), divisor)


def clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def clamp_non_negative(value: Column) -> Column:
    """Clamp negative values to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse plain or scientific notation, rounding half up. Return null on invalid input or overflow."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(decimal_type))


def money_ratio(numerator: Column, divisor: Column, times: int = 1) -> Column:
    """Return `times * numerator / divisor` to two decimal places, or null if the divisor is null or 0.

    Ties round away from zero. Decimal division already rounds, and double rounding can be off by a cent for
    large divisors. Subtracting the remainder first makes the division exact.
    """
    abs_numerator = F.abs(numerator.cast(MONEY_TOTAL_TYPE))
    abs_divisor = F.abs(divisor.cast(MONEY_TOTAL_TYPE))
    scaled = (abs_numerator * (200 * times) + abs_divisor).cast("decimal(32,2)")
    cents = ((scaled - scaled % (abs_divisor * 2)) / (abs_divisor * 2)).cast(
        "decimal(27,0)"
    )
    signed_cents = F.when((numerator < 0) != (divisor < 0), -cents).otherwise(cents)
    return F.when(divisor != 0, signed_cents / 100).cast(MONEY_TOTAL_TYPE)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change relative to `abs(previous)`, so a shrinking debt counts as an increase."""
    return money_ratio(current - previous, F.abs(previous), times=100)
