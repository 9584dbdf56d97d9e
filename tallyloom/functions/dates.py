"""Calendar arithmetic on date columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for open-ended periods.
OPEN_END = date(9999, 12, 31)

# Month names are padded to the longest one, "september".
_MONTH_NAME_WIDTH = 9


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in days."""
    return F.datediff(end, start).cast("long")


def month_start(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index for the date's month that is continuous across years."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_index(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return F.make_date(F.floor(index / 12), F.pmod(index, 12) + 1, F.lit(1))


def month_name(month_of_year: Column) -> Column:
    """Return the lowercase English name of month 1 to 12, space-padded to a fixed width."""
    name = F.date_format(F.make_date(F.lit(2000), month_of_year, F.lit(15)), "MMMM")
    return F.rpad(F.lower(name), _MONTH_NAME_WIDTH, " ")


def add_months_stepwise(start: Column, months: Column) -> Column:
    """Add months as if one at a time, e.g. January 31, February 29, March 29.

    The day is clamped to the length of the shortest month traversed. That month is among the first
    three (one has at most 30 days) or is one of the first two Februaries, so no loop is needed.
    """
    months_to_february = F.pmod(1 - F.month(start), 12) + 1
    offsets = (
        F.lit(1),
        F.lit(2),
        F.lit(3),
        months_to_february,
        months_to_february + 12,
    )
    clamped_day = F.least(
        *(F.day(F.add_months(start, F.least(offset, months))) for offset in offsets)
    )
    shifted_date = F.add_months(start, months)
    return F.when(F.day(start) <= 28, shifted_date).otherwise(
        F.date_add(month_start(shifted_date), clamped_day - 1)
    )


def add_years_stepwise(start: Column, years: Column) -> Column:
    """Add years as if one at a time: February 29 becomes the 28th, even in later leap years."""
    shifted_date = F.add_months(F.add_months(start, 12), (years - 1) * 12)
    return F.when(years == 0, start).otherwise(shifted_date)


def monthly_steps_before(start: Column, end: Column) -> Column:
    """Count the one-month steps from ``start`` that fall strictly before ``end``."""
    months = month_index(end) - month_index(start)
    is_last_step_before_end = add_months_stepwise(start, months) < end
    return F.greatest(months - 1 + is_last_step_before_end.cast("int"), F.lit(0))


def cycles_in_range(
    start: Column, cycle_months: Column, range_start: Column, range_end: Column
) -> Column:
    """Return the indices of the recurring cycles that may begin in the inclusive date range.

    Cycle 0 begins at ``start``. Matching is at month granularity, so the caller must still compare
    exact dates. The result is null rather than an empty array if no cycle matches.
    """

    def cycle_index(day: Column) -> Column:
        return F.floor((month_index(day) - month_index(start)) / cycle_months).cast(
            "int"
        )

    first_cycle = F.greatest(cycle_index(range_start), F.lit(0))
    last_cycle = cycle_index(range_end)
    return F.when(first_cycle <= last_cycle, F.sequence(first_cycle, last_cycle))
