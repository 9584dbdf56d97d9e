"""Null-safe joins and size-checked broadcast hints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.scratch import checkpoint_to_shared_dir

MAX_LOOKUP_BYTES = 8 << 20
MAX_BROADCAST_ROWS = 1_000_000
LARGEST_GROUPS = 10_000
GROUP_ROWS = "_group_rows"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality. Supports inner, left, semi and anti."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_lookup(lookup_df: DataFrame) -> DataFrame:
    """Mark a lookup table for broadcast if Spark's file-based size estimate is small enough.

    Fact rows are skewed towards a few codes, so this join should avoid a shuffle even when
    automatic broadcasts are disabled. Larger tables and tables of unknown size use a shuffle join.
    """
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(lookup_df) if int(size_bytes) <= MAX_LOOKUP_BYTES else lookup_df


def broadcast_if_small(rows: DataFrame, width: int = 1) -> DataFrame:
    """Materialise an aggregate and mark it for broadcast if its row count is small enough.

    Otherwise Spark only learns the aggregate's size after it has also shuffled the other side of
    the join. Each wide row counts as ``width`` rows towards the limit.
    """
    rows = checkpoint_to_shared_dir(rows)
    return F.broadcast(rows) if rows.count() * width <= MAX_BROADCAST_ROWS else rows


def join_group_values(
    rows: DataFrame, values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``values``, which has one row per group and its size in ``GROUP_ROWS``.

    If ``values`` is too large to broadcast, only groups with over ``1 / LARGEST_GROUPS`` of the
    rows are broadcast; there can be at most ``LARGEST_GROUPS`` of them. Their rows are not
    shuffled, and each remaining group is too small a share of the data to overload a task.
    """
    values = checkpoint_to_shared_dir(values)
    num_groups, total_rows = values.agg(F.count("*"), F.sum(GROUP_ROWS)).first()
    if num_groups <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, F.broadcast(values), group_cols, "left").drop(
            GROUP_ROWS
        )
    largest_df = F.broadcast(
        values.filter(F.col(GROUP_ROWS) > total_rows / LARGEST_GROUPS)
    )
    remaining_df = join_null_safe(
        rows, largest_df.select(*group_cols), group_cols, "anti"
    )
    shuffled_df = join_null_safe(remaining_df, values, group_cols, "left")
    return (
        join_null_safe(rows, largest_df, group_cols)
        .unionByName(shuffled_df)
        .drop(GROUP_ROWS)
    )
