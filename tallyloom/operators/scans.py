"""Per-key lag and running aggregates, with skewed keys split across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.skew import find_skewed_keys, repartition_by_key

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Scan:
    """Running aggregates over distinct rows with no nulls in ``key`` or ``order``.

    With ``in_blocks``, each key's rows are partitioned into blocks by the first sort column. Each
    block is scanned independently and combined with the aggregate of all preceding blocks, so a
    window partition holds only one block, or one summary row per block.
    """

    key: str
    order: Sequence[str]
    in_blocks: bool

    def previous_row(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of the previous row's sort columns, or null for a key's first row."""
        sort_key = F.struct(*self.order)
        if self.in_blocks:
            return self.max_before(df, output_col, sort_key)
        window = Window.partitionBy(self.key).orderBy(*self.order)
        return df.withColumn(output_col, F.lag(sort_key).over(window))

    def max_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over the preceding rows, or null for a key's first row."""
        return self._before(df, output_col, value, F.max, F.greatest)

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` up to and including each row."""
        preceding_sum_df = self._before(df, output_col, value, F.sum, _null_safe_add)
        return preceding_sum_df.withColumn(
            output_col, _null_safe_add(F.col(output_col), value)
        )

    def _before(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        group_cols = [self.key, self.order[0]] if self.in_blocks else [self.key]
        row_window = (
            Window.partitionBy(*group_cols)
            .orderBy(*self.order)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        running_agg = aggregate(value).over(row_window)
        if not self.in_blocks:
            return df.withColumn(output_col, running_agg)
        block_window = (
            Window.partitionBy(self.key)
            .orderBy(self.order[0])
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        block_prefix_df = (
            df.groupBy(*group_cols)
            .agg(aggregate(value).alias(output_col))
            .withColumn(output_col, aggregate(F.col(output_col)).over(block_window))
        )
        # Force a sort-merge join: broadcasting df would put all of a key's rows in the single task
        # that holds its block summaries.
        joined_df = df.join(block_prefix_df.hint("merge"), group_cols)
        return joined_df.withColumn(output_col, combine(F.col(output_col), running_agg))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _deduplicate_sorted(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows using the sort that the scan already requires.

    ``distinct`` would hold two extra copies of a task's rows, in the partial and final hash tables.
    """
    other_cols = [
        column for column in df.columns if column != key and column not in order_cols
    ]
    window = Window.partitionBy(key).orderBy(*order_cols, *other_cols)
    is_first = F.row_number().over(window) == F.rank().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def scan_distinct(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply a per-key ``transform`` to the distinct rows, scanning only skewed keys in blocks.

    The partition count for non-skewed keys scales with the table, keeping memory per task stable.
    """
    is_skewed = find_skewed_keys(df, key)
    regular_df = repartition_by_key(
        df if is_skewed is None else df.filter(~is_skewed), key
    )
    regular_result_df = transform(
        _deduplicate_sorted(regular_df, key, order_cols),
        Scan(key, order_cols, in_blocks=False),
    )
    if is_skewed is None:
        return regular_result_df
    skewed_result_df = transform(
        df.filter(is_skewed).distinct(), Scan(key, order_cols, in_blocks=True)
    )
    return regular_result_df.unionByName(skewed_result_df)
