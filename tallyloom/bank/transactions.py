"""Standard report queries for bank transactions.

Rows are not deduplicated, and rows with a null customer id are grouped as one customer. Monthly
metrics are grouped by month name across years; see ``balances`` for calendar-month results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_name, month_start

# Transaction types that affect the balance, and the sign applied to each type's amount.
DEPOSIT = "deposit"
PURCHASE = "purchase"
WITHDRAWAL = "withdrawal"
TXN_TYPE_SIGNS = {DEPOSIT: 1, PURCHASE: -1, WITHDRAWAL: -1}


def has_known_type() -> Column:
    """Return whether ``txn_type`` is in ``TXN_TYPE_SIGNS``, or null if the type is null."""
    return F.col("txn_type").isin(*TXN_TYPE_SIGNS)


def signed_amount() -> Column:
    """Return the signed transaction amount, or 0 for unknown types and null amounts."""
    signed_amounts = (
        F.when(F.col("txn_type") == txn_type, F.col("txn_amount") * sign)
        for txn_type, sign in TXN_TYPE_SIGNS.items()
    )
    return F.coalesce(*signed_amounts, F.lit(0))


def _count_by_type(txn_type: str) -> Column:
    return F.count_if(F.col("txn_type") == txn_type)


def has_multiple_deposits() -> Column:
    """Return an aggregate check for multiple deposits. Once true, it stays true as rows arrive."""
    return _count_by_type(DEPOSIT) > 1


def is_active() -> Column:
    """Return an aggregate check for an active customer.

    Active means more than one deposit, plus exactly one purchase or exactly one withdrawal.
    """
    return has_multiple_deposits() & (
        (_count_by_type(PURCHASE) == 1) | (_count_by_type(WITHDRAWAL) == 1)
    )


def transaction_summary(txns: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per type, without applying the type's sign."""
    return txns.groupBy("txn_type").agg(
        F.count("*").alias("txn_count"), F.sum("txn_amount").alias("total_amount")
    )


def avg_customer_deposits(txns: DataFrame, txn_type: str = DEPOSIT) -> DataFrame:
    """Return the average deposit count and total across customers with at least one deposit."""
    return (
        txns.filter(F.col("txn_type") == txn_type)
        .groupBy("customer_id")
        .agg(F.count("*").alias("deposits"), F.sum("txn_amount").alias("deposited"))
        .groupBy(F.lit(txn_type).alias("txn_type"))
        .agg(
            F.avg("deposits").alias("avg_deposit_count"),
            F.avg("deposited").alias("avg_deposit_amount"),
        )
    )


def monthly_active_customers(
    txns: DataFrame, calendar_months: bool = False
) -> DataFrame:
    """Count the customers matching ``is_active`` per month name, highest count first.

    With ``calendar_months``, group by year and month; ``month`` is then the month's first day.
    """
    month = month_start("txn_date") if calendar_months else F.month("txn_date")
    label = F.col("month") if calendar_months else month_name(F.col("month"))
    return (
        txns.groupBy("customer_id", month.alias("month"))
        .agg(is_active().alias("is_active"))
        .filter("is_active")
        .groupBy("month")
        .agg(F.count("customer_id").alias("customer_count"))
        .withColumn("month", label)
        .orderBy(F.desc("customer_count"))
    )


def closing_balances(txns: DataFrame) -> DataFrame:
    """Return each customer's running balance, ordered alphabetically by month name.

    This matches the legacy report and is not a true closing balance; see
    ``balances.month_end_balances``. A month's net is null if all its rows have null amounts and
    share one known type. The balance is null until the first month with a non-null net.
    """
    # A null-amount row of a known type sets that type's bit; any other row sets all bits.
    null_amount_bits = [1 << position for position in range(len(TXN_TYPE_SIGNS))]
    is_amount_null = F.col("txn_amount").isNull()
    row_bits = (
        F.when(is_amount_null & (F.col("txn_type") == txn_type), bit)
        for txn_type, bit in zip(TXN_TYPE_SIGNS, null_amount_bits)
    )
    has_net = ~F.bit_or(F.coalesce(*row_bits, F.lit(sum(null_amount_bits)))).isin(
        null_amount_bits
    )
    month_name_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("month")
    )
    return (
        txns.groupBy("customer_id", F.month("txn_date").alias("month"))
        .agg(F.when(has_net, F.sum(signed_amount())).alias("net"))
        .withColumn("month", month_name(F.col("month")))
        .select(
            "customer_id",
            "month",
            F.sum("net").over(month_name_window).alias("closing_balance"),
        )
    )
