"""Deposit holding periods using first-in, first-out (FIFO) matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.bank.balances import postings
from tallyloom.functions.dates import days_between


def deposit_holding_periods(txns: DataFrame) -> DataFrame:
    """Return the ``amount`` credited on ``in_date`` and debited on ``out_date``, per account.

    The n-th unit of inflow is matched to the n-th unit of outflow regardless of which came first,
    so ``days_held`` is negative for a repaid overdraft. Unspent funds have a null ``out_date``, and
    outstanding overdrafts have a null ``in_date``.

    To avoid joining inflow days to outflow days, both cumulative totals are sorted into a single
    sequence of breakpoints (``mark``). The interval ending at each breakpoint is assigned to the
    earliest inflow date and the earliest outflow date whose cumulative totals reach it.
    """
    amount = F.col("signed_amount")
    running_window = Window.partitionBy("customer_id", "is_in").orderBy("txn_date")
    descending_window = Window.partitionBy("customer_id").orderBy(F.desc("mark"))

    def earliest_matching_date(direction_filter: Column) -> Column:
        return F.min(F.when(direction_filter, F.col("txn_date"))).over(
            descending_window
        )

    return (
        postings(txns)
        .filter(amount != 0)
        .groupBy("customer_id", (amount > 0).alias("is_in"), "txn_date")
        .agg(F.sum(F.abs(amount)).alias("units"))
        # Repartition by customer so both windows share one shuffle.
        .repartition("customer_id")
        .withColumn("mark", F.sum("units").over(running_window))
        .select(
            "customer_id",
            earliest_matching_date(F.col("is_in")).alias("in_date"),
            earliest_matching_date(~F.col("is_in")).alias("out_date"),
            (F.col("mark") - F.lead("mark", default=0).over(descending_window)).alias(
                "amount"
            ),
        )
        .filter(F.col("amount") > 0)
        .withColumn("days_held", days_between("in_date", "out_date"))
    )
