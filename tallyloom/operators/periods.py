"""Gap filling for sparse time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    *,
    through: Column | None = None,
    when_idle: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a row for every missing period, optionally extending each series to ``through``.

    ``period_col`` is an integer day, month or year index that is unique within a series. Added rows
    are forward-filled, except for the columns overridden in ``when_idle``. Each row is exploded to
    fill the gap after it, which avoids a join with a calendar table.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    end = F.col(period_col) if through is None else F.greatest(period_col, through)
    is_filled = F.col("_offset") > 0
    overrides = {
        name: F.when(is_filled, value).otherwise(F.col(name))
        for name, value in (when_idle or {}).items()
    }
    return (
        df.withColumn("_last", F.coalesce(F.lead(period_col).over(window) - 1, end))
        .withColumn(
            "_offset",
            F.explode(F.sequence(F.lit(0), F.col("_last") - F.col(period_col))),
        )
        .withColumns({period_col: F.col(period_col) + F.col("_offset"), **overrides})
        .drop("_last", "_offset")
    )
