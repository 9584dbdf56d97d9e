"""Interest on daily balances and overdrafts, compounded monthly.

Each month's interest depends on all prior interest, and the rate depends on the sign of each day's
balance, so a window function cannot compute it. Instead, each account's months are collected into
an array and folded in order. There is one entry per day with activity, so the array size is bounded
by the date range, even for a hot key such as a settlement account.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.bank.balances import daily_balances, fill_missing_months
from tallyloom.functions.dates import month_index
from tallyloom.functions.numbers import CENT, MONEY, rounded_quotient

CREDIT_RATE = Decimal("0.06")
OVERDRAFT_RATE = Decimal("0.18")
# Actual/365 Fixed day count convention: leap years also use 365.
DAY_COUNT = 365

_POSTINGS_SCHEMA = f"array<struct<month_start: date, interest: {MONEY}, to_date: {MONEY}, booked: bigint>>"


def monthly_interest(
    txns: DataFrame,
    credit_rate: Decimal = CREDIT_RATE,
    overdraft_rate: Decimal = OVERDRAFT_RATE,
) -> DataFrame:
    """Compute each account's monthly ``interest`` and ``closing_balance`` since its first transaction.

    Each daily balance includes prior months' interest and accrues 1/``DAY_COUNT`` of the annual
    credit or overdraft rate, depending on its sign. A month's accruals are summed exactly and
    rounded to cents once.
    """
    rates = [Decimal(str(rate)) for rate in (credit_rate, overdraft_rate)]
    scale = 10 ** max(0, *(-rate.as_tuple().exponent for rate in rates))
    scaled_credit_rate, scaled_overdraft_rate = (int(rate * scale) for rate in rates)

    def post_interest(postings: Column, month: Column) -> Column:
        prior_interest = F.coalesce(
            F.try_element_at(postings, F.lit(-1)).to_date, F.lit(0)
        )

        def accrue_interest(acc: Column, span: Column) -> Column:
            balance = span.balance + prior_interest
            return acc + balance * span.days * F.when(
                balance > 0, scaled_credit_rate
            ).otherwise(scaled_overdraft_rate)

        def build_posting(accrued: Column) -> Column:
            interest = rounded_quotient(accrued * 100, F.lit(DAY_COUNT * scale)) * CENT
            return F.array(
                F.struct(
                    month.month_start,
                    interest,
                    prior_interest + interest,
                    month.closing,
                )
            )

        posting = F.aggregate(
            month.spans, F.lit(0).cast(MONEY), accrue_interest, build_posting
        )
        return F.concat(postings, posting.cast(_POSTINGS_SCHEMA))

    months = F.sort_array(F.collect_list(F.struct("month_start", "closing", "spans")))
    closing_balance = (F.col("booked") + F.col("to_date")).alias("closing_balance")
    return (
        _balance_spans(txns)
        .groupBy("customer_id")
        .agg(months.alias("months"))
        .select(
            "customer_id",
            F.inline(
                F.aggregate("months", F.array().cast(_POSTINGS_SCHEMA), post_interest)
            ),
        )
        .select("customer_id", "month_start", "interest", closing_balance)
    )


def _balance_spans(txns: DataFrame) -> DataFrame:
    """Return pre-interest ``closing`` balances and (balance, days) ``spans`` per account and month."""
    next_txn_date = F.lead("txn_date").over(
        Window.partitionBy("customer_id").orderBy("txn_date")
    )
    span_days = F.datediff(
        F.least(next_txn_date, F.date_add(F.last_day("txn_date"), 1)), "txn_date"
    )
    active_months = (
        daily_balances(txns)
        .withColumn("days", span_days)
        .groupBy("customer_id", month_index("txn_date").alias("month"))
        .agg(
            F.min_by(F.col("balance") - F.col("net_change"), "txn_date").alias(
                "opening"
            ),
            F.max_by("balance", "txn_date").alias("closing"),
            F.sum("days").cast("int").alias("later_days"),
            F.collect_list(F.struct("balance", "days")).alias("later"),
        )
    )
    fill_values = {
        "opening": F.col("closing"),
        "later_days": F.lit(0),
        "later": F.array(),
    }
    opening_days = F.day(F.last_day("month_start")) - F.col("later_days")
    opening_span = F.struct(
        F.col("opening").alias("balance"), opening_days.alias("days")
    )
    months = fill_missing_months(active_months, txns, fill_values)
    return months.withColumn("spans", F.array_append("later", opening_span))
