"""Entry points that run the bank queries on an input directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.bank import (
    allocation,
    anomalies,
    balances,
    estimates,
    holdings,
    routing,
    stays,
    transactions,
)
from tallyloom.sources.tables import Tables


def unique_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct node ids in the network."""
    return allocation.count_unique_nodes(Tables(spark, data_dir).nodes)


def nodes_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count node allocations per region."""
    tables = Tables(spark, data_dir)
    return allocation.count_nodes_per_region(tables.nodes, tables.regions)


def customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers ever allocated to each region."""
    tables = Tables(spark, data_dir)
    return allocation.count_customers_per_region(tables.nodes, tables.regions)


def avg_reallocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days on a node before reallocation."""
    return allocation.avg_reallocation_days(Tables(spark, data_dir).nodes)


def reallocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 80th and 95th percentiles of allocation duration per region."""
    tables = Tables(spark, data_dir)
    return allocation.reallocation_percentiles(tables.nodes, tables.regions)


def approx_reallocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 80th and 95th percentiles of allocation duration per region."""
    tables = Tables(spark, data_dir)
    return estimates.reallocation_percentiles(tables.nodes, tables.regions)


def approx_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per region."""
    tables = Tables(spark, data_dir)
    return estimates.monthly_customers_per_region(tables.nodes, tables.regions)


def merged_node_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a customer's consecutive allocations to the same node into a single stay."""
    return stays.merge_node_stays(Tables(spark, data_dir).nodes)


def region_allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise node counts, customer counts and merged stay durations per region."""
    tables = Tables(spark, data_dir)
    return stays.region_allocation_summary(tables.nodes, tables.regions)


def stay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stays have gaps or overlaps."""
    return stays.find_stay_conflicts(Tables(spark, data_dir).nodes)


def node_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per node and day."""
    return stays.node_daily_load(Tables(spark, data_dir).nodes)


def node_load_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project customer counts per node after 20 more reallocations."""
    return stays.node_load_projection(Tables(spark, data_dir).nodes)


def transactions_asof_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer's node as of the transaction date."""
    tables = Tables(spark, data_dir)
    return routing.transactions_asof_node(tables.transactions, tables.nodes)


def node_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction counts, inflows and outflows per node and month."""
    tables = Tables(spark, data_dir)
    return routing.node_turnover(tables.transactions, tables.nodes)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and total amount per type."""
    return transactions.transaction_summary(Tables(spark, data_dir).transactions)


def avg_customer_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean deposit count and mean deposit total across customers with deposits."""
    return transactions.avg_customer_deposits(Tables(spark, data_dir).transactions)


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with multiple deposits and a single purchase or withdrawal, per month name."""
    return transactions.monthly_active_customers(Tables(spark, data_dir).transactions)


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's running balance, ordered alphabetically by month name."""
    return transactions.closing_balances(Tables(spark, data_dir).transactions)


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's chronological closing balance for every calendar month."""
    return balances.month_end_balances(Tables(spark, data_dir).transactions)


def overdraft_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total overdraft and credit balances at each month end."""
    return balances.overdraft_exposure(Tables(spark, data_dir).transactions)


def balance_growth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of customers whose balance grew by more than 5%."""
    return balances.balance_growth_share(Tables(spark, data_dir).transactions)


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean daily balance per account and month."""
    return balances.average_daily_balance(Tables(spark, data_dir).transactions)


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which an account was overdrawn."""
    return balances.overdraft_spells(Tables(spark, data_dir).transactions)


def deposit_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account's inflows to its outflows in FIFO order."""
    return holdings.deposit_holding_periods(Tables(spark, data_dir).transactions)


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions that deviate from their account's baseline."""
    return anomalies.detect_unusual_transactions(Tables(spark, data_dir).transactions)
