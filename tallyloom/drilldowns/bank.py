"""Drill-down queries for bank node allocations and transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.bank import balances
from tallyloom.bank.allocation import stay_duration_days
from tallyloom.bank.stays import NODE
from tallyloom.bank.transactions import (
    DEPOSIT,
    TXN_TYPE_SIGNS,
    PURCHASE,
    WITHDRAWAL,
    has_known_type,
)
from tallyloom.functions.dates import OPEN_END, month_start
from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.numbers import total
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.sources.tables import Tables


def _sum_amount_by_type(txn_type: str) -> Column:
    return total(F.when(F.col("txn_type") == txn_type, F.col("txn_amount")))


def allocation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw allocation rows after schema validation."""
    return Tables(spark, data_dir).nodes


def flagged_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all allocation rows with an ``is_open`` flag."""
    is_open = F.col("end_date") == OPEN_END
    return Tables(spark, data_dir).nodes.select("*", is_open.alias("is_open"))


def open_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open allocations in known regions, with the region name."""
    tables = Tables(spark, data_dir)
    open_rows = tables.nodes.filter(F.col("end_date") == OPEN_END)
    with_region = open_rows.join(broadcast_lookup(tables.regions), "region_id")
    return with_region.select("customer_id", "region_name", "node_id", "start_date")


def closed_allocation_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed allocations with their duration in days."""
    closed_rows = Tables(spark, data_dir).nodes.filter(F.col("end_date") != OPEN_END)
    return closed_rows.withColumn("days", stay_duration_days())


def mean_days_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average duration of closed allocations per node."""
    durations = closed_allocation_lengths(spark, data_dir)
    return durations.groupBy(*NODE).agg(F.avg("days").alias("avg_days"))


def allocation_weeks_histogram(
    spark: SparkSession, data_dir: str, weeks: int = 16
) -> DataFrame:
    """Count closed allocations by duration in one-week buckets.

    Bucket 0 holds negative durations, and ``weeks + 1`` is the overflow bucket.
    """
    week_bucket = F.width_bucket("days", F.lit(0), F.lit(7 * weeks), weeks).alias(
        "week"
    )
    durations = closed_allocation_lengths(spark, data_dir)
    return durations.groupBy(week_bucket).agg(F.count("*").alias("allocations"))


def nodes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null region and node id pairs across all allocations."""
    return (
        Tables(spark, data_dir)
        .nodes.filter(all_not_null(*NODE))
        .select(*NODE)
        .distinct()
    )


def busiest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank nodes by allocation count within each region; ties share a rank and leave a gap."""
    rank_window = Window.partitionBy("region_id").orderBy(F.desc("allocations"))
    allocation_counts = (
        Tables(spark, data_dir)
        .nodes.groupBy(*NODE)
        .agg(F.count("*").alias("allocations"))
    )
    return allocation_counts.withColumn("rank", F.rank().over(rank_window).cast("long"))


def labelled_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allocations per node, with a label such as ``north/7`` that omits null parts."""
    tables = Tables(spark, data_dir)
    allocation_counts = tables.nodes.groupBy(*NODE).agg(
        F.count("*").alias("allocations")
    )
    label = F.concat_ws("/", "region_name", "node_id").alias("label")
    with_region = allocation_counts.join(
        broadcast_lookup(tables.regions), "region_id", "left"
    )
    return with_region.select(*NODE, label, "allocations")


def allocations_with_unknown_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allocations per region name, grouping missing names under ``unknown``."""
    tables = Tables(spark, data_dir)
    with_region = tables.nodes.join(
        broadcast_lookup(tables.regions), "region_id", "left"
    )
    region_name = F.coalesce("region_name", F.lit("unknown")).alias("region_name")
    return with_region.groupBy(region_name).agg(F.count("*").alias("allocations"))


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union transactions and allocations into one table of dated events."""
    tables = Tables(spark, data_dir)
    transactions = tables.transactions.select(
        "customer_id", "txn_date", F.lit("transaction")
    )
    allocations = tables.nodes.select("customer_id", "start_date", F.lit("allocation"))
    return transactions.union(allocations).toDF("customer_id", "event_date", "event")


def journal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings as journal lines: account, booking date and signed amount."""
    return balances.postings(Tables(spark, data_dir).transactions).select(
        F.col("customer_id").alias("account"),
        F.col("txn_date").alias("booked_on"),
        F.col("signed_amount").alias("amount"),
    )


def large_withdrawals(
    spark: SparkSession, data_dir: str, at_least: int = 1000
) -> DataFrame:
    """Return withdrawals with an amount greater than or equal to ``at_least``."""
    txns = Tables(spark, data_dir).transactions
    return txns.filter(
        (F.col("txn_type") == WITHDRAWAL) & (F.col("txn_amount") >= at_least)
    )


def reversed_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases and withdrawals with negative amounts, which increase the balance."""
    is_debit = (F.col("txn_type") == PURCHASE) | (F.col("txn_type") == WITHDRAWAL)
    return Tables(spark, data_dir).transactions.filter(
        (F.col("txn_amount") < 0) & is_debit
    )


def unrecognised_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a non-null type that does not affect the balance."""
    return Tables(spark, data_dir).transactions.filter(~has_known_type())


def transaction_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and distinct spellings per uppercased transaction type."""
    spelling_counts = Tables(spark, data_dir).transactions.groupBy("txn_type").count()
    return spelling_counts.groupBy(F.upper("txn_type").alias("txn_type")).agg(
        F.count("*").alias("spellings"), F.sum("count").alias("txn_count")
    )


def transactions_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per amount bucket: small (below 100), medium or large (1000 and up)."""
    txns = Tables(spark, data_dir).transactions
    amount = F.col("txn_amount")
    bucket = (
        F.when(amount < 100, "small")
        .when(amount < 1000, "medium")
        .when(amount >= 1000, "large")
    )
    return txns.groupBy(bucket.alias("size")).agg(F.count("*").alias("txn_count"))


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count and total balance across all accounts."""
    postings = balances.postings(Tables(spark, data_dir).transactions)
    return postings.agg(
        F.count("*").alias("postings"), total("signed_amount").alias("balance")
    )


def current_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance after all its postings."""
    postings = balances.postings(Tables(spark, data_dir).transactions)
    return postings.groupBy("customer_id").agg(F.sum("signed_amount").alias("balance"))


def end_of_day_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's net change and closing balance for every day with activity."""
    return balances.daily_balances(Tables(spark, data_dir).transactions)


def numbered_banking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct known transaction types per day, numbering days from 1."""
    date_window = Window.partitionBy("customer_id").orderBy("txn_date")
    postings = balances.postings(Tables(spark, data_dir).transactions).filter(
        has_known_type()
    )
    daily_types = postings.select("customer_id", "txn_date", "txn_type").distinct()
    return daily_types.withColumn(
        "day_number", F.dense_rank().over(date_window).cast("long")
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals, pivoted to one column per known transaction type."""
    txns = Tables(spark, data_dir).transactions
    amounts = (
        _sum_amount_by_type(txn_type).alias(f"{txn_type}_amount")
        for txn_type in TXN_TYPE_SIGNS
    )
    return txns.groupBy(month_start("txn_date").alias("month_start")).agg(*amounts)


def deposit_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly deposit total and that of their prior month with deposits."""
    month_window = Window.partitionBy("customer_id").orderBy("month_start")
    return (
        balances.postings(Tables(spark, data_dir).transactions)
        .filter(F.col("txn_type") == DEPOSIT)
        .groupBy("customer_id", month_start("txn_date").alias("month_start"))
        .agg(F.sum("signed_amount").alias("deposited"))
        .withColumn("deposited_before", F.lag("deposited").over(month_window))
    )


def savings_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's net savings as an amount and an unrounded percentage of deposits."""
    total_deposits = _sum_amount_by_type(DEPOSIT)
    net_savings = total_deposits - (
        _sum_amount_by_type(PURCHASE) + _sum_amount_by_type(WITHDRAWAL)
    )
    by_customer = Tables(spark, data_dir).transactions.groupBy("customer_id")
    return by_customer.agg(
        net_savings.alias("saved"),
        F.try_divide(net_savings * 100, total_deposits).alias("rate"),
    )


def top_depositors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total deposits, breaking ties by lowest customer id."""
    txns = Tables(spark, data_dir).transactions
    return (
        txns.filter(F.col("customer_id").isNotNull() & (F.col("txn_type") == DEPOSIT))
        .groupBy("customer_id")
        .agg(total("txn_amount").alias("deposited"))
        .orderBy(F.desc("deposited"), "customer_id")
        .limit(k)
    )
