"""Daily and monthly account balances.

Transactions with a null customer or date are ignored, and every account starts at 0. Amounts are
aggregated by day or month before windowing, so window partition size is bounded by the date range,
even for a hot key such as a settlement account.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.bank.transactions import signed_amount
from tallyloom.functions.dates import month_from_index, month_index
from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.numbers import WIDE_INTEGER, percent, total
from tallyloom.operators.joins import GROUP_ROWS, join_group_values
from tallyloom.operators.periods import fill_periods
from tallyloom.operators.skew import find_skewed_keys_from_sizes
from tallyloom.sources.scratch import checkpoint_to_shared_dir


def postings(txns: DataFrame) -> DataFrame:
    """Filter to transactions with a non-null customer and date, and add ``signed_amount``."""
    valid_txns = txns.filter(all_not_null("customer_id", "txn_date"))
    return valid_txns.withColumn("signed_amount", signed_amount())


def _account_window(period_col: str) -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(period_col)


def _balances_by_period(
    txns: DataFrame, period_col: str, period_expr: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute each account's ``net_change`` and closing ``balance`` for periods with activity."""
    return (
        postings(txns)
        .groupBy("customer_id", period_expr.alias(period_col))
        .agg(F.sum("signed_amount").alias("net_change"), *extra_aggs)
        .withColumn("balance", F.sum("net_change").over(_account_window(period_col)))
    )


def daily_balances(txns: DataFrame) -> DataFrame:
    """Compute each account's ``net_change`` and closing ``balance`` for days with activity."""
    return _balances_by_period(txns, "txn_date", F.col("txn_date"))


def _monthly_balances(txns: DataFrame) -> DataFrame:
    return _balances_by_period(txns, "month", month_index("txn_date"))


def fill_missing_months(
    months: DataFrame, txns: DataFrame, fill_values: dict[str, Column]
) -> DataFrame:
    """Forward-fill each account's inactive months, up to the bank's latest transaction."""
    last_month = postings(txns).agg(month_index(F.max("txn_date"))).scalar()
    filled = fill_periods(
        months, ["customer_id"], "month", through=last_month, when_idle=fill_values
    )
    return filled.withColumn("month_start", month_from_index(F.col("month")))


def month_end_balances(txns: DataFrame) -> DataFrame:
    """Return each account's monthly net change and closing balance since its first transaction."""
    return fill_missing_months(
        _monthly_balances(txns), txns, {"net_change": F.lit(0)}
    ).select(
        "customer_id",
        "month_start",
        "net_change",
        F.col("balance").alias("closing_balance"),
    )


def overdraft_exposure(txns: DataFrame) -> DataFrame:
    """Return month-end counts of all and overdrawn accounts, with overdraft and credit totals."""
    balance = F.col("closing_balance")
    return (
        month_end_balances(txns)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(balance < 0).alias("overdrawn_accounts"),
            F.sum(F.greatest(-balance, F.lit(0))).alias("owed"),
            F.sum(F.greatest(balance, F.lit(0))).alias("held"),
        )
    )


def balance_growth_share(txns: DataFrame, growth_percent: int = 5) -> DataFrame:
    """Return the percentage of accounts whose balance grew by more than ``growth_percent``.

    Growth is measured from the first month's closing balance, relative to its absolute value, so
    any increase from 0 counts.
    """
    first_balance = F.col("first").cast(WIDE_INTEGER)
    last_balance = F.col("last").cast(WIDE_INTEGER)
    exceeds_threshold = (last_balance - first_balance) * 100 > F.abs(
        first_balance
    ) * growth_percent
    return (
        _monthly_balances(txns)
        .groupBy("customer_id")
        .agg(
            F.min_by("net_change", "month").alias("first"),
            F.sum("net_change").alias("last"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(exceeds_threshold).alias("grown_customers"),
        )
        .withColumn(
            "percentage", percent(F.col("grown_customers"), F.col("customer_count"), 1)
        )
    )


def average_daily_balance(txns: DataFrame) -> DataFrame:
    """Compute each account's min, max and mean end-of-day balance over all days of each month.

    To avoid generating rows for inactive days, each change is weighted by the number of days from
    its date through the end of the month.
    """
    day = F.day("txn_date")
    days_in_month = F.day(F.last_day("txn_date"))
    change = F.col("net_change")
    balance = F.col("balance")
    opening_balance = F.min_by(balance - change, "txn_date")
    carried_balance = F.when(F.min(day) > 1, opening_balance)
    balance_days = opening_balance * F.max(days_in_month) + F.sum(
        change * (days_in_month - day + 1)
    )
    active_months = (
        daily_balances(txns)
        .groupBy("customer_id", month_index("txn_date").alias("month"))
        .agg(
            F.least(F.min(balance), carried_balance).alias("min_balance"),
            F.greatest(F.max(balance), carried_balance).alias("max_balance"),
            (balance_days / F.max(days_in_month)).alias("avg_balance"),
            F.max_by(balance, "txn_date").alias("closing"),
        )
    )
    metric_cols = ("min_balance", "max_balance", "avg_balance")
    months = fill_missing_months(
        active_months, txns, dict.fromkeys(metric_cols, F.col("closing"))
    )
    return months.select("customer_id", "month_start", *metric_cols)


def overdraft_spells(txns: DataFrame) -> DataFrame:
    """Return each overdraft period's start date, recovery date (if any) and lowest balance."""
    txn_date = F.col("txn_date")
    is_overdrawn = F.col("balance") < 0
    was_overdrawn = F.col("balance") - F.col("net_change") < 0
    latest_start = F.max(F.when(~was_overdrawn, txn_date)).over(
        _account_window("txn_date")
    )
    return (
        daily_balances(txns)
        .filter(is_overdrawn | was_overdrawn)
        .withColumn("start_date", latest_start)
        .groupBy("customer_id", "start_date")
        .agg(
            F.max(F.when(~is_overdrawn, txn_date)).alias("recovered_date"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def account_statements(
    txns: DataFrame, rows_per_partition: int = 20_000_000
) -> DataFrame:
    """Return every posting with its ``signed_amount`` and end-of-day ``balance``.

    The output is sorted by customer and date across partitions of about ``rows_per_partition``
    rows. The sort and the running sums share one shuffle. Balances for skewed accounts are
    precomputed from daily totals, so their rows can be distributed by date and source partition. An
    optional ``place`` column distinguishes duplicate rows from the same source partition.
    """
    row_counts = checkpoint_to_shared_dir(
        postings(txns).groupBy("customer_id").agg(F.count("*").alias("size"))
    )
    min_partitions = math.ceil(
        row_counts.agg(total("size")).first()[0] / rows_per_partition
    )
    num_partitions = max(
        min_partitions, txns.sparkSession.sparkContext.defaultParallelism
    )
    tiebreaker = F.col("place") if "place" in txns.columns else F.lit(0)
    split_key = F.struct(
        "txn_date", F.spark_partition_id().alias("origin"), tiebreaker.alias("place")
    )
    entries = postings(txns).withColumn("part", split_key).drop("txn_amount", "place")
    if (is_skewed := find_skewed_keys_from_sizes(row_counts, "customer_id")) is None:
        entries = entries.withColumn("balance", F.lit(None).cast("long"))
    else:
        group_count = F.count("*").alias(GROUP_ROWS)
        skewed_balances = _balances_by_period(
            txns.filter(is_skewed), "txn_date", F.col("txn_date"), group_count
        )
        entries = join_group_values(
            entries, skewed_balances.drop("net_change"), ["customer_id", "txn_date"]
        )
    running_window = Window.partitionBy("customer_id", "part").orderBy("txn_date")
    return (
        entries.withColumn("part", F.when(F.col("balance").isNotNull(), F.col("part")))
        .repartitionByRange(num_partitions, "customer_id", "part")
        .withColumn(
            "balance",
            F.coalesce("balance", F.sum("signed_amount").over(running_window)),
        )
        .sortWithinPartitions("customer_id", "part", "txn_date")
        .drop("part")
    )
