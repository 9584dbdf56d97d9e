"""Attribute transactions to nodes using as-of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.bank.balances import postings
from tallyloom.bank.stays import NODE, STAY_ORDER
from tallyloom.functions.dates import month_start
from tallyloom.functions.nulls import all_not_null
from tallyloom.operators.asof import join_state_as_of, look_up_state


def transactions_asof_node(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each transaction to the node of its customer's latest stay starting on or before its date.

    Stays with null fields are ignored. Ties on start date are broken by latest end date, then by
    lowest region and node id. ``covered`` indicates whether the stay was still active.
    """
    joined = join_state_as_of(
        txns, _latest_stays(nodes), "customer_id", "txn_date", "stay"
    )
    return joined.select(*txns.columns, "stay.region_id", "stay.node_id", _is_covered())


def _latest_stays(nodes: DataFrame) -> DataFrame:
    sort_key = F.struct(
        (-F.unix_date("end_date")).alias("ends_later"), *NODE, "end_date"
    )
    return (
        nodes.filter(all_not_null("customer_id", *STAY_ORDER))
        .groupBy("customer_id", F.col("start_date").alias("txn_date"))
        .agg(F.min(sort_key).dropFields("ends_later").alias("stay"))
    )


def _is_covered() -> Column:
    return F.coalesce(F.col("txn_date") < F.col("stay.end_date"), F.lit(False)).alias(
        "covered"
    )


def node_turnover(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate posting counts, inflows and outflows per node and month.

    ``uncovered_count`` counts postings made after the customer's stay had ended. Postings with no
    stay starting on or before their date are grouped under a null node.
    """
    amount = F.col("signed_amount")
    daily_totals = postings(txns).groupBy("customer_id", "txn_date")
    daily_totals = daily_totals.agg(
        F.count("*").alias("txn_count"),
        F.sum(F.greatest(amount, F.lit(0))).alias("money_in"),
        F.sum(F.greatest(-amount, F.lit(0))).alias("money_out"),
    )
    metric_cols = ("txn_count", "uncovered_count", "money_in", "money_out")
    return (
        look_up_state(
            daily_totals, _latest_stays(nodes), "customer_id", "txn_date", "stay"
        )
        .withColumn(
            "uncovered_count", F.when(_is_covered(), 0).otherwise(F.col("txn_count"))
        )
        .groupBy(
            "stay.region_id",
            "stay.node_id",
            month_start("txn_date").alias("month_start"),
        )
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
