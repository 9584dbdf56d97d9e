"""Exact arithmetic for monetary amounts and ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
CENT = Decimal("0.01")
WIDE_INTEGER = "decimal(38,0)"


def money_sum(amounts: Column | str) -> Column:
    """Return the exact sum of any number of amounts as ``MONEY``, or null if there are none."""
    return F.sum((F.col(amounts) if isinstance(amounts, str) else amounts).cast(MONEY))


def money_total(amounts: Column | str) -> Column:
    """Return ``money_sum``, or 0 if there are no amounts."""
    return F.coalesce(money_sum(amounts), F.lit(0))


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a count, rounding half away from zero; return null if the count is 0.

    Uses integer arithmetic because a floating-point quotient can fall just below an exact half.
    """
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = denominator.cast(WIDE_INTEGER)
    abs_quotient = F.call_function(
        "div", F.abs(dividend) * 2 + divisor, F.when(divisor > 0, divisor * 2)
    )
    return F.when(dividend < 0, -abs_quotient).otherwise(abs_quotient)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Apply ``rounded_quotient`` at ``digits`` decimal places: 2300 / 80 = 28.75 rounds to 28.8."""
    return (
        rounded_quotient(numerator.cast(WIDE_INTEGER) * 10**digits, denominator)
        / 10**digits
    )


def percent(part: Column, whole: Column, digits: int) -> Column:
    """Return ``part`` as a rounded percentage of ``whole``, or null if ``whole`` is 0."""
    return rounded_ratio(part * 100, whole, digits)
