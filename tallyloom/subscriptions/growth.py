"""Paying subscribers and recurring revenue over time, based on the cleaned change log.

These queries never expand customers into one row per month. They aggregate deltas per period and
then take a cumulative sum, so the cost scales with the size of the log and running totals are
computed over at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import days_between, month_from_index, month_index
from tallyloom.functions.numbers import money_sum, money_total, percent
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.operators.periods import fill_periods
from tallyloom.subscriptions import history

_MONTHS_PER_GRAIN = {"month": 1, "year": 12}


def _paying_customer_delta() -> Column:
    """Return 1 when a customer starts paying, -1 when they stop, and 0 otherwise."""
    paying_flag = history.is_paid().cast("int")
    return paying_flag - F.lag(paying_flag, 1, 0).over(history.customer_date_window())


def subscriber_growth(subs: DataFrame) -> DataFrame:
    """Compute period-end paying customers, gains, losses and percent growth by month and by year.

    Only the opening and closing states of a period are compared, so a customer who churns and
    reactivates within it counts as neither ``gained`` nor ``lost``.
    """
    grains = [
        F.struct(F.lit(grain).alias("grain"), F.lit(months).alias("months"))
        for grain, months in _MONTHS_PER_GRAIN.items()
    ]
    period = F.floor(month_index("start_date") / F.col("months"))
    movements = (
        history.daily_plans(subs)
        .withColumn("change", _paying_customer_delta())
        .select("*", F.inline(F.array(*grains)))
        .groupBy("customer_id", "grain", "months", period.alias("period"))
        .agg(F.sum("change").alias("change"))
        .groupBy("grain", "months", "period")
        .agg(
            F.count_if(F.col("change") > 0).alias("gained"),
            F.count_if(F.col("change") < 0).alias("lost"),
        )
    )
    fill_values = {"gained": F.lit(0), "lost": F.lit(0)}
    net_change = F.col("gained") - F.col("lost")
    cumulative_window = Window.partitionBy("grain").orderBy("period")
    return (
        fill_periods(movements, ["grain"], "period", when_idle=fill_values)
        .withColumn("paying_customers", F.sum(net_change).over(cumulative_window))
        .select(
            "grain",
            month_from_index(F.col("period") * F.col("months")).alias("period_start"),
            "paying_customers",
            "gained",
            "lost",
            percent(net_change, F.col("paying_customers") - net_change, 1).alias(
                "growth_rate"
            ),
        )
    )


def _get_month_end_arr(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return ``month_end_plans`` with the current ARR (``value``) and previous ARR (``before``)."""
    annualized_price = F.col("price") * (12 / history.cycle_months()).cast("int")
    plan_arr = plans.filter(history.is_paid()).select(
        "plan_id", annualized_price.alias("value")
    )
    return (
        history.month_end_plans(subs)
        .join(broadcast_lookup(plan_arr), "plan_id", "left")
        .fillna(0, ["value"])
        .withColumn("before", F.lag("value", 1, 0).over(history.customer_date_window()))
    )


def recurring_revenue_movements(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute monthly movements in annual recurring revenue (ARR).

    Movements are classified as new, expansion, contraction or lost.
    """
    arr = F.col("value")
    previous_arr = F.col("before")
    is_retained = (previous_arr != 0) & (arr != 0)
    movement_types = {
        "new_value": previous_arr == 0,
        "expansion_value": is_retained & (arr > previous_arr),
        "contraction_value": is_retained & (arr < previous_arr),
        "lost_value": arr == 0,
    }
    movements = (
        _get_month_end_arr(subs, plans)
        .groupBy("month")
        .agg(
            *(
                money_total(F.when(movement_types[name], arr - previous_arr)).alias(
                    name
                )
                for name in movement_types
            ),
            money_sum(arr - previous_arr).alias("change"),
        )
        .withColumn("closing_value", F.sum("change").over(Window.orderBy("month")))
    )
    return fill_periods(
        movements, [], "month", when_idle=dict.fromkeys(movement_types, F.lit(0))
    ).select(
        month_from_index(F.col("month")).alias("month_start"),
        *movement_types,
        "closing_value",
    )


def subscription_scorecard(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute month-end subscription KPIs.

    These are paying customers, total ARR, ARR per paying customer, customer churn rate and net
    revenue retention. Churn rate is the percentage of the month's opening paying customers lost.
    Net revenue retention is the percentage of the opening customers' revenue that remains after
    upgrades, downgrades and churn.
    """
    arr = F.col("value")
    previous_arr = F.col("before")
    customer_delta = F.col("change")
    aggregations = {
        "net_customers": F.sum(customer_delta),
        "lost_customers": F.count_if(customer_delta < 0),
        "net_value": money_sum(arr - previous_arr),
        "new_value": money_total(F.when(previous_arr == 0, arr)),
    }
    movements = (
        _get_month_end_arr(subs, plans)
        .withColumn("change", _paying_customer_delta())
        .groupBy("month")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    cumulative_window = Window.orderBy("month")
    customer_count = F.sum("net_customers").over(cumulative_window)
    total_arr = F.sum("net_value").over(cumulative_window)
    churn_rate = percent(
        F.col("lost_customers"), customer_count - F.col("net_customers"), 1
    )
    retained_cents, opening_cents = (
        (total_arr - F.col(name)) * 100 for name in ("new_value", "net_value")
    )
    net_revenue_retention = percent(retained_cents, opening_cents, 1)
    return fill_periods(
        movements, [], "month", when_idle=dict.fromkeys(aggregations, F.lit(0))
    ).select(
        month_from_index(F.col("month")).alias("month_start"),
        customer_count.alias("paying_customers"),
        total_arr.alias("recurring_revenue"),
        F.try_divide(total_arr.cast("double"), customer_count).alias(
            "revenue_per_customer"
        ),
        churn_rate.alias("customer_churn_rate"),
        net_revenue_retention.alias("net_revenue_retention"),
    )


def cohort_retention(subs: DataFrame) -> DataFrame:
    """Compute month-end retention by first-payment cohort, starting with the cohort's own month.

    Customers who churned and reactivated count as retained.
    """
    customer_window = history.customer_date_window()
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    cohort_counts = (
        history.daily_plans(subs)
        .withColumns(
            {"change": _paying_customer_delta(), "month": month_index("start_date")}
        )
        .filter(F.col("change") != 0)
        .withColumns(
            {
                "cohort": F.min("month").over(customer_window),
                "joins": F.row_number().over(customer_window) == 1,
            }
        )
        .groupBy("cohort", "month")
        .agg(F.count_if("joins").alias("joined"), F.sum("change").alias("change"))
        .withColumns(
            {
                "cohort_size": F.sum("joined").over(cumulative_window),
                "retained": F.sum("change").over(cumulative_window),
            }
        )
    )
    last_month = month_index(history.last_logged_date(subs))
    return fill_periods(cohort_counts, ["cohort"], "month", through=last_month).select(
        month_from_index(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("long").alias("months_since"),
        "cohort_size",
        "retained",
        (F.col("retained") * 100 / F.col("cohort_size")).alias("retention_rate"),
    )


def subscriber_survival(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves for days from first payment to first churn, by first paid plan.

    Customers who have not churned are right-censored at the last date in the log.
    """
    plan_start = F.col("start_date")
    entry_date = F.min(F.when(history.is_paid(), plan_start)).over(
        Window.partitionBy("customer_id")
    )
    plans_since_entry = (
        history.daily_plans(subs)
        .withColumn("entry_date", entry_date)
        .filter(plan_start >= F.col("entry_date"))
    )
    is_churn_event = history.is_churn() & (plan_start > F.col("entry_date"))
    tenure = days_between(
        "entry_date", F.coalesce("exit_date", history.last_logged_date(subs))
    )
    plan_window = Window.partitionBy("first_plan_id")
    conditional_survival = 1 - F.col("churned") / F.col("at_risk")
    return (
        history.with_plan_name(plans_since_entry, plans)
        .groupBy("customer_id", "entry_date")
        .agg(
            F.min_by("plan_id", plan_start).alias("first_plan_id"),
            F.min(F.when(is_churn_event, plan_start)).alias("exit_date"),
        )
        .withColumn("tenure_days", tenure)
        .groupBy("first_plan_id", "tenure_days")
        .agg(F.count("*").alias("ending"), F.count("exit_date").alias("churned"))
        .withColumn(
            "at_risk", F.sum("ending").over(plan_window.orderBy(F.desc("tenure_days")))
        )
        .filter(F.col("churned") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(plan_window.orderBy("tenure_days")),
        )
        .select("first_plan_id", "tenure_days", "at_risk", "churned", "survival")
    )
