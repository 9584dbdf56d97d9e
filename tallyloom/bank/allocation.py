"""Standard node allocation report.

Each allocation row is counted separately, and regions with the same name are grouped together. To
report on merged stays, pass ``stays.merge_node_stays(nodes)`` instead of ``nodes``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import OPEN_END, days_between
from tallyloom.functions.numbers import rounded_ratio
from tallyloom.operators.joins import broadcast_lookup

# Stay duration percentiles to report, keyed by output column name.
PERCENTILES = {"median": 0.5, "percentile_80": 0.8, "percentile_95": 0.95}


def stay_duration_days() -> Column:
    return days_between("start_date", "end_date")


def percentile_columns(values: Column) -> list[Column]:
    """Unpack an array of ``PERCENTILES`` values into named columns."""
    return [
        values[index].cast("double").alias(name)
        for index, name in enumerate(PERCENTILES)
    ]


def exact_percentiles(duration_col: str, frequency_col: str) -> list[Column]:
    """Compute interpolated ``PERCENTILES`` of ``duration_col``, weighted by ``frequency_col``."""
    return percentile_columns(
        F.percentile(duration_col, list(PERCENTILES.values()), F.col(frequency_col))
    )


def count_unique_nodes(nodes: DataFrame) -> DataFrame:
    """Count distinct node ids, ignoring region."""
    return nodes.agg(F.count_distinct("node_id").alias("node_count"))


def count_nodes_per_region(
    nodes: DataFrame, regions: DataFrame, distinct: bool = False
) -> DataFrame:
    """Count allocations (or unique node ids if ``distinct``) per region name, largest first."""
    count_fn = F.count_distinct if distinct else F.count
    return _aggregate_by_region(nodes, regions, count_fn("node_id"), "node_num")


def count_customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Count distinct customers ever allocated per region name, largest first."""
    return _aggregate_by_region(
        nodes, regions, F.count_distinct("customer_id"), "customer_num"
    )


def _aggregate_by_region(
    nodes: DataFrame, regions: DataFrame, agg_expr: Column, output_col: str
) -> DataFrame:
    joined = nodes.join(broadcast_lookup(regions), "region_id")
    return (
        joined.groupBy("region_name")
        .agg(agg_expr.alias(output_col))
        .orderBy(F.desc(output_col))
    )


def avg_reallocation_days(nodes: DataFrame, open_end: date = OPEN_END) -> DataFrame:
    """Return the mean duration of closed allocations in days, rounded to one decimal place."""
    avg_days = rounded_ratio(
        F.sum(stay_duration_days()), F.count(stay_duration_days()), 1
    )
    return nodes.filter(F.col("end_date") != open_end).agg(avg_days.alias("avg_days"))


def reallocation_percentiles(
    nodes: DataFrame, regions: DataFrame, open_end: date = OPEN_END
) -> DataFrame:
    """Compute exact ``PERCENTILES`` of closed allocation durations per region name.

    Durations are whole days, so each region's rows are pre-aggregated into a histogram whose size
    is bounded by the date range.
    """
    return (
        nodes.filter(F.col("end_date") != open_end)
        .groupBy("region_id", stay_duration_days().alias("days"))
        .count()
        .join(broadcast_lookup(regions), "region_id")
        .groupBy("region_name")
        .agg(*exact_percentiles("days", "count"))
    )
