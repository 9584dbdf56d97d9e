"""Approximate allocation metrics, computed in one pass with memory independent of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.bank.allocation import (
    PERCENTILES,
    percentile_columns,
    stay_duration_days,
)
from tallyloom.functions.dates import OPEN_END, month_start
from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.sketches import hll_sketch
from tallyloom.operators.joins import broadcast_lookup


def monthly_customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers who started a stay in each region."""
    running_window = Window.partitionBy("region_id").orderBy("month_start")
    cumulative_sketch = F.hll_union_agg("customers").over(running_window)
    return (
        nodes.filter(all_not_null("customer_id", "start_date"))
        .groupBy("region_id", month_start("start_date").alias("month_start"))
        .agg(hll_sketch("customer_id").alias("customers"))
        .join(broadcast_lookup(regions), "region_id")
        .select(
            "region_id",
            "month_start",
            F.hll_sketch_estimate("customers").alias("customers_in_month"),
            F.hll_sketch_estimate(cumulative_sketch).alias("customers_to_date"),
        )
    )


def reallocation_percentiles(
    nodes: DataFrame, regions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate ``PERCENTILES`` of closed allocation durations per region name, within ``rank_error``."""
    estimates = F.percentile_approx(
        stay_duration_days(), list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        nodes.filter(F.col("start_date").isNotNull() & (F.col("end_date") != OPEN_END))
        .join(broadcast_lookup(regions), "region_id")
        .groupBy("region_name")
        .agg(F.count("*").alias("stay_count"), *percentile_columns(estimates))
    )
