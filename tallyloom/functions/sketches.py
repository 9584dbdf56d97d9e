"""Fixed-size, mergeable sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: 16 KB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def hll_sketch(values: Column | str) -> Column:
    """Aggregate the values into a HyperLogLog sketch for approximate distinct counts."""
    return F.hll_sketch_agg(values, _LOG2_REGISTERS)
