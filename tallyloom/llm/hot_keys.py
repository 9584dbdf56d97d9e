"""Skewed joins, where one key (e.g. a heavily duplicated text's fingerprint) may have most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.scratch import checkpoint_to_shared_dir

MIN_HOT_ROWS = 1000
MAX_HOT_KEYS = 1000


def find_hot_keys(key_counts: DataFrame, key: str) -> list:
    """Return up to ``MAX_HOT_KEYS`` keys whose ``count`` exceeds ``MIN_HOT_ROWS``, largest first.

    Any other key has too few rows, or too small a share of the total, to overload a task.
    """
    hot_key_counts = key_counts.filter(F.col("count") > MIN_HOT_ROWS).orderBy(
        F.desc("count"), key
    )
    return [row[key] for row in hot_key_counts.take(MAX_HOT_KEYS)]


def join_skewed(
    rows: DataFrame,
    values: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to ``values``, which has a bounded number of rows per ``key``.

    Rows with hot keys use a broadcast join; only the remaining rows are shuffled. If ``hot_keys``
    is not given, one extra job counts rows per key to find them. Null keys never match, as in a
    regular join.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(rows.groupBy(key).count(), key)
    if not hot_keys:
        return rows.join(values, key, how)
    values = checkpoint_to_shared_dir(values)
    is_hot = F.col(key).isin([hot_key for hot_key in hot_keys if hot_key is not None])
    is_hot_or_null = F.col(key).isNull() | is_hot
    hot_joined = rows.filter(is_hot_or_null).join(
        F.broadcast(values.filter(is_hot)), key, how
    )
    return rows.filter(~is_hot_or_null).join(values, key, how).unionByName(hot_joined)
