"""Single-pass approximate sales metrics. Shuffles only fixed-size sketches, never customer ids."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.sketches import hll_sketch
from tallyloom.operators.periods import fill_periods

_HEAVY_HITTER_COLUMNS = {"customer": "customer_id", "product": "product_id"}
_SKETCHES_PER_MERGE = 512


def rolling_buyers(sales: DataFrame, window_days: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimate distinct buyers per trailing window for each day from the first sale to the last."""
    sales = sales.filter(all_not_null("customer_id", "order_date"))
    daily_sketches = sales.groupBy("order_date").agg(
        hll_sketch("customer_id").alias("buyers")
    )
    # There is only one row per day, so the unpartitioned window is small.
    daily_sketches = daily_sketches.withColumn(
        "last_day", F.max("order_date").over(Window.partitionBy())
    )
    age, buyer_sketch = F.col("age"), F.col("buyers")
    estimates = {
        f"buyers_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, buyer_sketch))
        )
        for days in window_days
    }
    rolling_counts = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .withColumn("day", F.unix_date("order_date") + age)
        .filter(F.col("day") <= F.unix_date("last_day"))
        .groupBy("day")
        .agg(*(estimate.alias(name) for name, estimate in estimates.items()))
    )
    gap_filled = fill_periods(
        rolling_counts, [], "day", when_idle=dict.fromkeys(estimates, F.lit(0))
    )
    return gap_filled.select(
        F.date_from_unix_date("day").alias("report_date"), *estimates
    )


def heavy_hitters(
    sales: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find customers and products with at least ``min_share`` of the rows where the id is non-null.

    Ids with a share as low as ``min_share - max_error`` may also be returned, and
    ``estimated_rows`` is off by less than ``max_error`` times the non-null row count. Both bounds
    are guaranteed: a frequent-items sketch tracking m items has an error below 3 / m, which is
    limited to half of ``max_error`` on either side of the threshold.
    """
    max_items_tracked = F.lit(math.ceil(6 / max_error))
    max_results = F.lit(math.ceil(1 / (min_share - max_error)))

    def build_summary(kind: str, column: str) -> Column:
        sketch = F.call_function(
            "approx_top_k_accumulate", F.col(column), max_items_tracked
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            F.count(column).alias("rows"),
            sketch.alias("sketch"),
        )

    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    # Merge in two stages so that no single task receives the sketches of every scan task.
    return (
        sales.withColumn(
            "merge_group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(
            F.array(*starmap(build_summary, _HEAVY_HITTER_COLUMNS.items())).alias(
                "summaries"
            )
        )
        .select(F.inline("summaries"))
        .groupBy("kind")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select("kind", "rows", F.inline(top_items))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("rows") * (min_share - max_error / 2))
        )
        .select(
            "kind", F.col("item").alias("id"), F.col("count").alias("estimated_rows")
        )
    )
