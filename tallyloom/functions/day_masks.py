"""Sets of dates encoded as bitmasks, with 64 days per mask.

Grouping by ``day_block_index`` and aggregating with ``day_mask`` gives exact distinct days in up to
64 times fewer rows than grouping by date. Use ``bit_count`` to count the days in a mask and bitwise
AND to intersect two masks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAYS_PER_MASK = 64


def day_block_index(day: Column | str) -> Column:
    """Return the index of the 64-day block that contains the date."""
    return F.floor(F.unix_date(day) / _DAYS_PER_MASK)


def day_mask(day: Column | str) -> Column:
    """Aggregate dates with the same ``day_block_index`` into a bitmask."""
    bit_position = F.pmod(F.unix_date(day), _DAYS_PER_MASK)
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_position))
