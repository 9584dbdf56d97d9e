"""Row-level array expressions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks: each block is scanned
    independently, then combined with an offset from a scan of the block totals.
    """

    def scan(items: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(F.lit(0)), accumulate)

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: scan(F.slice(items, start, _BLOCK_SIZE))
        )

    def apply_offset(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(block, 2, _BLOCK_SIZE), lambda item: combine(offset, item)
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), apply_offset)
        )

    return bind(bind(values, scan_blocks), merge_blocks)
