"""Skew handling, so that keys with a large share of a table do not overload a single task.

Most analyses do not need this: they first aggregate to one row per customer and day, which bounds
every window by the number of days. These operators are for analyses that must keep every row, or
whose first aggregation barely reduces the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import GROUP_ROWS, join_group_values

ROWS_PER_KEY_SETTING = "spark.tallyloom.maxRowsPerKey"
DEFAULT_ROWS_PER_KEY = 100_000
ROWS_PER_TASK_SETTING = "spark.tallyloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
MAX_LISTED_KEYS = 1_000
HEAVY_SHARE = 0.01


def max_rows_per_key(rows: DataFrame) -> int:
    """Return the session's limit on the rows per key that a single task may sort or generate."""
    return int(
        rows.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY))
    )


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the row count.

    Spark sizes shuffle partitions by compressed bytes, up to a fixed partition count, whereas
    memory for sorts and hash tables grows with the number of rows. Triggers one count job.
    """
    return rows.repartition(
        _compute_num_partitions(rows.sparkSession, rows.count()), *keys
    )


def _compute_num_partitions(spark: SparkSession, rows: int) -> int:
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(math.ceil(rows / rows_per_task), spark.sparkContext.defaultParallelism)


def find_skewed_keys(
    rows: DataFrame, key: str, size: Column | None = None
) -> Column | None:
    """Return a never-null predicate for keys above ``max_rows_per_key``, or None if there are none.

    ``size`` is a per-key aggregate that defaults to the row count. This triggers one count job, and
    is only used to choose between two equivalent plans. If more than ``MAX_LISTED_KEYS`` keys are
    skewed, the predicate matches all keys.
    """
    sizes_df = rows.groupBy(key).agg(
        (F.count("*") if size is None else size).alias("size")
    )
    return find_skewed_keys_from_sizes(sizes_df, key)


def find_skewed_keys_from_sizes(
    sizes_df: DataFrame, key: str, limit: int | None = None
) -> Column | None:
    """Like ``find_skewed_keys``, with a precomputed ``size`` column and an optional ``limit``."""
    limit = max_rows_per_key(sizes_df) if limit is None else limit
    skewed_df = sizes_df.filter(F.col("size") > limit).orderBy(F.desc("size"))
    skewed_keys = [row[key] for row in skewed_df.take(MAX_LISTED_KEYS + 1)]
    if not skewed_keys:
        return None
    if len(skewed_keys) > MAX_LISTED_KEYS:
        return F.lit(True)
    is_listed = F.col(key).isin([value for value in skewed_keys if value is not None])
    return (
        (F.col(key).isNull() | is_listed)
        if None in skewed_keys
        else (F.col(key).isNotNull() & is_listed)
    )


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame prepared for repeated skew-aware aggregation by key. See ``key_by``."""

    rows: DataFrame
    spread: DataFrame
    heavy: Column | None

    def summarise(
        self, aggregate: Callable[..., DataFrame], *dfs: DataFrame
    ) -> DataFrame:
        """Apply ``aggregate(rows, *dfs)``, which must only group, window and join within a key.

        Non-skewed keys are shuffled once, unaggregated, and every step then runs within balanced
        partitions. Skewed keys go through ``aggregate`` separately, so that its first aggregation
        reduces them before any shuffle.
        """
        if self.heavy is None:
            return aggregate(self.spread, *dfs)
        # Spark pushes this filter below the shuffle.
        regular_df = aggregate(*(df.filter(~self.heavy) for df in (self.spread, *dfs)))
        skewed_df = aggregate(*(df.filter(self.heavy) for df in (self.rows, *dfs)))
        return regular_df.unionByName(skewed_df)


def key_by(rows: DataFrame, key: str) -> KeyedRows:
    """Size partitions and detect skew for aggregations by ``key``. Triggers two count jobs.

    A key with over ``HEAVY_SHARE`` of the rows counts as skewed even below ``max_rows_per_key``,
    because its task would be a straggler.
    """
    total_rows = rows.count()
    limit = min(max_rows_per_key(rows), math.ceil(total_rows * HEAVY_SHARE))
    is_skewed = find_skewed_keys_from_sizes(
        rows.groupBy(key).agg(F.count("*").alias("size")), key, limit
    )
    return KeyedRows(
        rows,
        rows.repartition(_compute_num_partitions(rows.sparkSession, total_rows), key),
        is_skewed,
    )


def annotate_by_key(
    rows: DataFrame,
    key: str,
    grain_cols: Sequence[str],
    annotate: Callable[[DataFrame], DataFrame],
    additive_cols: Sequence[str] = (),
) -> DataFrame:
    """Add columns computed by windows over ``key`` to every row, handling skewed keys.

    ``annotate`` may read the key, ``grain_cols`` (usually a date) and sums of ``additive_cols``,
    and must produce the same values for rows with the same key and grain. Non-skewed keys are
    annotated directly, in one shuffle. Skewed keys are first aggregated to one row per grain, and
    the result is joined back without shuffling the rows of large groups.
    """
    is_skewed = find_skewed_keys(rows, key)
    if is_skewed is None:
        return annotate(rows)
    group_cols = [key, *grain_cols]
    sums = [F.sum(column).alias(column) for column in additive_cols]
    aggregated_df = rows.groupBy(*group_cols).agg(F.count("*").alias(GROUP_ROWS), *sums)
    # Filtering afterwards lets Spark push the predicate down to every table that annotate reads.
    values_df = annotate(aggregated_df).filter(is_skewed).drop(*additive_cols)
    skewed_df = join_group_values(rows.filter(is_skewed), values_df, group_cols)
    return annotate(rows).filter(~is_skewed).unionByName(skewed_df)


def sort_with_salt(rows: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort globally, salting the sort key so that ties can span several partitions.

    The salt is the row's source partition id. Unlike a random salt, it is stable across task
    retries.
    """
    salted_df = rows.withColumn("_origin", F.spark_partition_id())
    return salted_df.orderBy(*order_cols, "_origin").drop("_origin")


def repeat_rows(rows: DataFrame, count_col: str, is_skewed: Column | None) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows matching ``is_skewed`` (see ``find_skewed_keys``) are first split into chunks and
    repartitioned across the cluster.
    """
    count = F.col(count_col)
    if is_skewed is not None:
        rows = rows.filter(~is_skewed).unionByName(
            _repartition_in_chunks(rows.filter(is_skewed & (count > 0)), count_col)
        )
    return rows.withColumn(
        count_col, F.explode(F.array_repeat(count, count.cast("int")))
    ).drop(count_col)


def _repartition_in_chunks(rows: DataFrame, count_col: str) -> DataFrame:
    count = F.col(count_col)
    chunk_size = F.lit(max_rows_per_key(rows))
    # Set the partition count explicitly, or AQE would coalesce the tiny chunk rows into one task.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("_done", F.explode(F.sequence(F.lit(0), count - 1, chunk_size)))
        .repartition(num_partitions, *rows.columns, "_done")
        .withColumn(count_col, F.least(count - F.col("_done"), chunk_size))
        .drop("_done")
    )
