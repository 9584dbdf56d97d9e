"""Revenue recognition: each payment is prorated daily over its service period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_index, month_start
from tallyloom.functions.numbers import MONEY, money_sum, money_total
from tallyloom.subscriptions.terms import ANNUAL_NAME


def recognition_schedule(payments: DataFrame) -> DataFrame:
    """Allocate each payment in ``payment_schedule_with_counts`` to monthly ``earned`` amounts.

    The service period is one month from the payment date, or twelve on the annual plan, regardless
    of later plan changes. Cumulative revenue is rounded to cents at each month end, so the monthly
    amounts sum exactly to the payment. A null amount is treated as 0, and each row represents
    ``copies`` identical payments.
    """
    payment_date = F.col("start_date")
    period_end = F.col("stop")
    month = F.col("month_start")
    term_months = F.when(F.col("plan_name") == ANNUAL_NAME, 12).otherwise(1)
    max_month_offset = month_index(F.date_sub(period_end, 1)) - month_index(
        payment_date
    )

    def earned_before(day: Column) -> Column:
        elapsed_days = F.greatest(
            F.datediff(F.least(day, period_end), payment_date), F.lit(0)
        )
        return F.round(
            F.col("amount") * elapsed_days / F.datediff(period_end, payment_date), 2
        )

    earned = earned_before(F.add_months(month, 1)) - earned_before(month)
    return (
        payments.fillna(0, ["amount"])
        .withColumn("stop", F.add_months(payment_date, term_months))
        .withColumn("step", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month_start", F.add_months(month_start(payment_date), "step"))
        .select(*payments.columns, month, earned.cast(MONEY).alias("earned"))
    )


def recognised_revenue(schedule: DataFrame) -> DataFrame:
    """Return ``billed``, ``earned`` and ``deferred`` revenue by month and plan.

    ``schedule`` is the output of ``recognition_schedule``.
    """
    payment_count = F.col("copies")
    is_billing_month = month_start("start_date") == F.col("month_start")
    cumulative_window = Window.partitionBy("plan_id").orderBy("month_start")
    return (
        schedule.groupBy("month_start", "plan_id")
        .agg(
            money_total(
                F.when(is_billing_month, F.col("amount") * payment_count)
            ).alias("billed"),
            money_sum(F.col("earned") * payment_count).alias("earned"),
        )
        .withColumn(
            "deferred",
            money_sum(F.col("billed") - F.col("earned")).over(cumulative_window),
        )
    )
