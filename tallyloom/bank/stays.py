"""Customer stay history: interval merging, gap and overlap detection, and node load.

Stays that have null fields or end before they start are ignored, and duplicate rows are counted
once. A node is identified by the composite key (``region_id``, ``node_id``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.bank.allocation import exact_percentiles, stay_duration_days
from tallyloom.functions.dates import OPEN_END, days_between
from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.numbers import total
from tallyloom.operators.markov import flow_struct, project_population
from tallyloom.operators.periods import fill_periods
from tallyloom.operators.scans import Scan, scan_distinct

NODE = ("region_id", "node_id")
STAY_ORDER = ("start_date", "end_date", *NODE)


def _filter_valid_stays(nodes: DataFrame) -> DataFrame:
    columns = ("customer_id", *STAY_ORDER)
    is_valid_range = F.col("end_date") >= F.col("start_date")
    return nodes.select(*columns).filter(all_not_null(*columns) & is_valid_range)


def _scan_stays_per_customer(
    nodes: DataFrame, transform: Callable[[DataFrame, Scan], DataFrame]
) -> DataFrame:
    return scan_distinct(
        _filter_valid_stays(nodes), "customer_id", STAY_ORDER, transform
    )


def _with_previous_node(stays: DataFrame, scan: Scan) -> DataFrame:
    previous_row = F.col("previous_node")
    previous_node = F.when(
        previous_row.isNotNull(),
        F.struct(*(previous_row[name].alias(name) for name in NODE)),
    )
    return scan.previous_row(stays, "previous_node").withColumn(
        "previous_node", previous_node
    )


def merge_node_stays(nodes: DataFrame) -> DataFrame:
    """Merge a customer's consecutive allocations to the same node, even across date gaps."""

    def merge_consecutive(stays: DataFrame, scan: Scan) -> DataFrame:
        node_changed = ~F.struct(*NODE).eqNullSafe(F.col("previous_node"))
        return (
            scan.running_sum(
                _with_previous_node(stays, scan),
                "stay_number",
                node_changed.cast("long"),
            )
            .groupBy("customer_id", "stay_number", *NODE)
            .agg(
                F.min("start_date").alias("start_date"),
                F.max("end_date").alias("end_date"),
                F.count("*").alias("merged_rows"),
            )
        )

    return _scan_stays_per_customer(nodes, merge_consecutive)


def find_stay_conflicts(nodes: DataFrame) -> DataFrame:
    """Find customers with a gap or overlap between a stay and the latest end of their prior stays."""

    def count_conflicts(stays: DataFrame, scan: Scan) -> DataFrame:
        gap_days = days_between("covered_until", "start_date")
        return (
            scan.max_before(stays, "covered_until", F.col("end_date"))
            .groupBy("customer_id")
            .agg(
                F.count_if(gap_days > 0).alias("gap_count"),
                total(F.when(gap_days > 0, gap_days)).alias("gap_days"),
                F.count_if(gap_days < 0).alias("overlap_count"),
                F.count_if(F.col("end_date") == OPEN_END).alias("open_stays"),
            )
        )

    return _scan_stays_per_customer(nodes, count_conflicts).filter(
        F.col("gap_count") + F.col("overlap_count") > 0
    )


def region_allocation_summary(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Summarise distinct nodes, distinct customers and closed stay durations per known region.

    Grouping sets count the merged stays by node, by customer and by duration in a single pass.
    """
    days, stay_count = F.col("days"), F.col("count")
    closed_stays = total(F.when(days.isNotNull(), stay_count))
    grouping_cols = ("node_id", "customer_id", "days")
    summary = (
        merge_node_stays(nodes)
        .withColumn("days", F.when(F.col("end_date") != OPEN_END, stay_duration_days()))
        .groupingSets(
            [["region_id", column] for column in grouping_cols],
            "region_id",
            *grouping_cols,
        )
        .count()
        .groupBy("region_id")
        .agg(
            F.count("node_id").alias("node_count"),
            F.count("customer_id").alias("customer_count"),
            closed_stays.alias("closed_stays"),
            F.try_divide(F.sum(days * stay_count), closed_stays).alias("avg_days"),
            *exact_percentiles("days", "count"),
        )
    )
    return regions.select("region_id", "region_name").join(summary, "region_id")


def node_daily_load(nodes: DataFrame) -> DataFrame:
    """Count distinct customers per node and day, up to the latest start date of any stay.

    Start dates are inclusive and end dates are exclusive. Each stay emits a +1 and a -1 event, and
    the load is their running sum, which avoids exploding stays into one row per day.
    """
    stays = _filter_valid_stays(nodes).filter(F.col("end_date") > F.col("start_date"))
    last_day = F.unix_date(stays.agg(F.max("start_date")).scalar())
    node_window = Window.partitionBy(*NODE).orderBy("day")
    prior_stays_window = (
        Window.partitionBy("customer_id", *NODE)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_event(date_col: str, delta: int) -> Column:
        return F.struct(
            F.unix_date(date_col).alias("day"), F.lit(delta).alias("change")
        )

    node_load = (
        stays.groupBy("customer_id", *NODE, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        # Trim any overlap with the customer's earlier stays on this node to avoid double counting.
        .withColumn(
            "arrival",
            F.greatest("start_date", F.max("end_date").over(prior_stays_window)),
        )
        .filter(F.col("arrival") < F.col("end_date"))
        .select(
            *NODE,
            F.inline(F.array(build_event("arrival", 1), build_event("end_date", -1))),
        )
        .groupBy(*NODE, "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("customer_count", F.sum("change").over(node_window))
        .filter(F.col("day") <= last_day)
    )
    return (
        fill_periods(node_load, NODE, "day", through=last_day)
        .filter(F.col("customer_count") > 0)
        .select(
            *NODE, F.date_from_unix_date("day").alias("load_date"), "customer_count"
        )
    )


def node_load_projection(nodes: DataFrame, reallocations: int = 20) -> DataFrame:
    """Return current and projected customer counts per node.

    The projection runs a Markov chain for ``reallocations`` steps using observed transition rates.
    """
    node = F.struct(*NODE)
    previous_node = F.col("previous_node")
    transition_count = F.col("count")
    null_target = F.lit(None)
    # A node's current population is its arrivals minus its departures.
    flows = (
        _scan_stays_per_customer(nodes, _with_previous_node)
        .groupBy("previous_node", *NODE)
        .count()
        .select(
            F.inline(
                F.array(
                    flow_struct(previous_node, node, transition_count),
                    flow_struct(node, null_target, transition_count),
                    flow_struct(previous_node, null_target, -transition_count),
                )
            )
        )
        .filter(F.col("source").isNotNull())
    )

    def population_at_step(step: int) -> Column:
        return F.max(F.when(F.col("step") == step, F.col("population")))

    return (
        project_population(flows, (0, reallocations))
        .groupBy(*(F.col("state")[name].alias(name) for name in NODE))
        .agg(
            population_at_step(0).cast("long").alias("current_customers"),
            population_at_step(reallocations).alias("projected_customers"),
        )
    )
