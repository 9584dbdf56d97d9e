"""Payments derived from the plan change log.

``payment_schedule`` reproduces the legacy accounting table, in which churn does not stop billing.
``payments_after_churn`` finds the resulting overcharges, and ``payment_schedule_until_churn``
produces the corrected schedule.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.dates import (
    add_months_stepwise,
    add_years_stepwise,
    cycles_in_range,
    month_start,
    monthly_steps_before,
)
from tallyloom.functions.numbers import MONEY, total
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.operators.skew import find_skewed_keys, repeat_rows
from tallyloom.subscriptions import history
from tallyloom.subscriptions.terms import (
    ANNUAL_NAME,
    BASIC_MONTHLY,
    CHURN_NAME,
    PRO_ANNUAL,
    PRO_PLANS,
    TRIAL_NAME,
    YEAR_END,
    YEAR_START,
)


def payment_schedule(
    subs: DataFrame, plans: DataFrame, start: date = YEAR_START, end: date = YEAR_END
) -> DataFrame:
    """Return one row per payment for plans started between ``start`` and ``end``.

    Every log row for a named plan other than trial or churn is billed on its date, including
    duplicates. Monthly plans renew a month after each payment, strictly before the customer's next
    billable row or ``end``; a short month permanently shifts the billing day. A pro payment that
    follows a basic payment is reduced by the basic amount.

    In the output, ``start_date`` is the payment date. Same-day payments share a ``payment_order``.
    """
    skewed_keys = find_skewed_keys(
        subs.filter(F.col("start_date").between(start, end)), "customer_id"
    )
    return repeat_rows(
        payment_schedule_with_counts(subs, plans, start, end), "copies", skewed_keys
    )


def payment_schedule_with_counts(
    subs: DataFrame, plans: DataFrame, start: date = YEAR_START, end: date = YEAR_END
) -> DataFrame:
    """Return ``payment_schedule`` with payments for duplicate log rows as a ``copies`` count.

    Credits and payment order are computed per plan start, so the much larger set of payments is
    generated last and is never sorted or shuffled.
    """
    billable_plans = plans.filter(~F.col("plan_name").isin(TRIAL_NAME, CHURN_NAME))
    plan_order_window = Window.partitionBy("customer_id").orderBy(
        "start_date", "plan_id"
    )
    cumulative_window = history.customer_date_window()
    same_day_window = cumulative_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    plan_start = F.col("start_date")
    copies = F.col("copies")
    renewal_index = F.col("renewal")

    billing_end = F.coalesce(F.lead("start_date").over(plan_order_window), F.lit(end))
    renewal_count = F.when(F.col("plan_name") == ANNUAL_NAME, 0).otherwise(
        monthly_steps_before(plan_start, F.col("stop"))
    )
    payment_count = F.sum(copies + F.col("renewals"))
    billable_starts = (
        subs.filter(plan_start.between(start, end))
        .join(broadcast_lookup(billable_plans), "plan_id", "semi")
        .groupBy("customer_id", "start_date", "plan_id")
        .agg(F.count("*").alias("copies"))
        .join(broadcast_lookup(billable_plans), "plan_id")
        .withColumns(
            {
                "stop": billing_end,
                "first_amount": _first_payment_amount(plan_order_window),
            }
        )
        .withColumn("renewals", renewal_count)
        # Count payments for plans started on or before this date, and on this date alone.
        # Only the last plan of each day renews.
        .withColumns(
            {
                "through_day": payment_count.over(cumulative_window),
                "same_day": payment_count.over(same_day_window),
            }
        )
    )
    # Renewal 0 is the first payment. Renewal -1 represents its duplicates, which get no credit.
    renewal_indices = F.sequence(F.when(copies > 1, -1).otherwise(0), "renewals")
    return billable_starts.withColumn("renewal", F.explode(renewal_indices)).select(
        "customer_id",
        "plan_id",
        "plan_name",
        add_months_stepwise(plan_start, F.greatest(renewal_index, F.lit(0))).alias(
            "start_date"
        ),
        F.when(renewal_index == 0, F.col("first_amount"))
        .otherwise(F.col("price"))
        .alias("amount"),
        F.when(
            renewal_index > 0, F.col("through_day") - F.col("renewals") + renewal_index
        )
        .otherwise(F.col("through_day") - F.col("same_day") + 1)
        .alias("payment_order"),
        F.when(renewal_index < 0, copies - 1).otherwise(1).alias("copies"),
    )


def _first_payment_amount(window: WindowSpec) -> Column:
    """Return the plan price, minus the basic plan's price when upgrading from basic to pro."""
    plan_id, price = F.col("plan_id"), F.col("price")
    is_upgrade = plan_id.isin(*PRO_PLANS) & (
        F.lag(plan_id).over(window) == BASIC_MONTHLY
    )
    return F.when(is_upgrade, price - F.lag(price).over(window)).otherwise(price)


def monthly_revenue(
    subs: DataFrame, plans: DataFrame, start: date = YEAR_START, end: date = YEAR_END
) -> DataFrame:
    """Aggregate ``payment_schedule`` by month and plan.

    The result includes payment and payer counts, revenue and cumulative revenue.
    """
    cumulative_window = Window.partitionBy("plan_id").orderBy("month_start")
    return (
        payment_schedule_with_counts(subs, plans, start, end)
        .groupBy(month_start("start_date").alias("month_start"), "plan_id", "plan_name")
        .agg(
            F.sum("copies").alias("payment_count"),
            F.count_distinct("customer_id").alias("payer_count"),
            total(F.col("amount") * F.col("copies")).cast(MONEY).alias("revenue"),
        )
        .withColumn("revenue_to_date", F.sum("revenue").over(cumulative_window))
    )


def payments_after_churn(
    subs: DataFrame, plans: DataFrame, start: date = YEAR_START, end: date = YEAR_END
) -> DataFrame:
    """Compute each customer's refund for ``payment_schedule`` payments billed while churned.

    Payments on the churn date are included.
    """
    churn_periods = (
        history.plan_periods(subs, plans)
        .filter(history.is_churn())
        .select("customer_id", "valid_from", "valid_to")
    )
    payment_date = F.col("start_date")
    # Window functions already partition both sides by customer, so a sort-merge join needs no
    # extra shuffle.
    return (
        payment_schedule_with_counts(subs, plans, start, end)
        .join(churn_periods.hint("merge"), "customer_id")
        .filter(
            (payment_date >= F.col("valid_from")) & (payment_date < F.col("valid_to"))
        )
        .groupBy("customer_id")
        .agg(
            F.sum("copies").alias("payment_count"),
            total(F.col("amount") * F.col("copies")).cast(MONEY).alias("refund_amount"),
            F.min(payment_date).alias("first_date"),
            F.max(payment_date).alias("last_date"),
        )
    )


def payment_schedule_until_churn(
    subs: DataFrame, plans: DataFrame, start: date = YEAR_START, end: date = YEAR_END
) -> DataFrame:
    """Return the payments due between ``start`` and ``end``, based on the cleaned change log.

    Any later change, including churn, ends a plan's billing. Renewals keep their day of the month,
    annual plans renew yearly, and plans started before ``start`` are also billed.
    """
    customer_window = history.customer_date_window()
    last_day = F.least(
        F.date_sub(F.lead("start_date").over(customer_window), 1), F.lit(end)
    )
    plan_start = F.col("start_date")
    cycle = F.col("cycle")
    cycle_months = history.cycle_months()
    cycles = cycles_in_range(plan_start, cycle_months, F.lit(start), F.col("last_day"))
    payment_window = Window.partitionBy("customer_id").orderBy("payment_date")
    return (
        history.daily_plans(subs.filter(plan_start <= end))
        .join(broadcast_lookup(plans.select("plan_id", "price")), "plan_id", "left")
        .withColumns(
            {
                "last_day": last_day,
                "first_amount": _first_payment_amount(customer_window),
            }
        )
        .filter(history.is_paid())
        .withColumn("cycle", F.explode(cycles))
        .withColumn("payment_date", F.add_months(plan_start, cycle * cycle_months))
        .filter(F.col("payment_date").between(start, F.col("last_day")))
        .select(
            "customer_id",
            "payment_date",
            "plan_id",
            F.when(cycle == 0, F.col("first_amount"))
            .otherwise(F.col("price"))
            .alias("amount"),
            F.row_number().over(payment_window).cast("long").alias("payment_order"),
        )
    )


def renewal_calendar(
    subs: DataFrame, plans: DataFrame, as_of: date = YEAR_END, months: int = 12
) -> DataFrame:
    """Project renewals and amounts due per day and plan for the ``months`` after ``as_of``.

    Assumes no plan changes. Customers who started a plan on the same day renew together, so they
    are aggregated before renewals are generated.
    """
    plan_start = F.col("start_date")
    cycle = F.col("cycle")
    first_day = F.date_add(F.lit(as_of), 1)
    last_day = F.date_sub(F.add_months(first_day, months), 1)
    cycles = cycles_in_range(plan_start, history.cycle_months(), first_day, last_day)
    renewal_date = F.when(
        F.col("plan_id") == PRO_ANNUAL, add_years_stepwise(plan_start, cycle)
    )
    return (
        history.current_plans(subs.filter(plan_start <= as_of))
        .filter(history.is_paid())
        .groupBy("start_date", "plan_id")
        .count()
        .withColumn("cycle", F.explode(cycles))
        .withColumn(
            "renewal_date",
            renewal_date.otherwise(add_months_stepwise(plan_start, cycle)),
        )
        .filter(F.col("renewal_date").between(first_day, last_day))
        .groupBy("renewal_date", "plan_id")
        .agg(F.sum("count").alias("customer_count"))
        .join(broadcast_lookup(plans), "plan_id", "left")
        .select(
            "renewal_date",
            "plan_id",
            "customer_count",
            (F.col("customer_count") * F.col("price"))
            .cast(MONEY)
            .alias("expected_amount"),
        )
    )
