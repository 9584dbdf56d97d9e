"""Churn of customers who switch between paid plans, compared with matched controls who do not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_from_index, month_index
from tallyloom.operators.periods import fill_periods
from tallyloom.subscriptions import history
from tallyloom.subscriptions.terms import PAID_PLANS


def plan_switch_churn_effect(
    subs: DataFrame, plans: DataFrame, days: int = 90
) -> DataFrame:
    """Return the switch count and percentage churned within ``days`` for each pair of paid plans.

    Plans are compared between consecutive month ends, provided the log covers the following
    ``days``. A switch's controls are customers from the same signup month who were on the same plan
    and stayed on it. ``control_churn_rate`` is the mean of their churn rates, weighted by switch
    count; switches without controls are excluded. Observations are aggregated per stratum rather
    than joined pairwise.
    """
    stratum_cols = ("month", "from_plan_id", "cohort")
    is_control = F.col("from_plan_id") == F.col("to_plan_id")
    case_count = F.col("cases")

    def sum_controls(count_col: str) -> Column:
        return F.sum(F.when(is_control, F.col(count_col))).over(
            Window.partitionBy(*stratum_cols)
        )

    def churn_percentage(churn_count: Column) -> Column:
        return 100 * F.sum(churn_count) / F.sum(case_count)

    return (
        _build_monthly_observations(subs, plans, days)
        .groupBy(*stratum_cols, F.col("plan_id").alias("to_plan_id"))
        .agg(F.count("*").alias("cases"), F.count_if("churns").alias("churned"))
        .withColumn("control_share", sum_controls("churned") / sum_controls("cases"))
        .filter(~is_control & F.col("control_share").isNotNull())
        .groupBy("from_plan_id", "to_plan_id")
        .agg(
            F.sum(case_count).alias("switch_count"),
            churn_percentage(F.col("churned")).alias("churn_rate"),
            churn_percentage(case_count * F.col("control_share")).alias(
                "control_churn_rate"
            ),
        )
    )


def _build_monthly_observations(
    subs: DataFrame, plans: DataFrame, days: int
) -> DataFrame:
    """Return one row per customer-month that both starts and ends on a paid plan."""
    desc_window = Window.partitionBy("customer_id").orderBy(F.desc("month"))
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly_changes = (
        history.with_plan_name(history.daily_plans(subs), plans)
        .repartition("customer_id")
        .groupBy("customer_id", month_index("start_date").alias("month"))
        .agg(
            F.max_by("plan_id", "start_date").alias("plan_id"),
            F.min(F.when(history.is_churn(), F.col("start_date"))).alias("churn_date"),
        )
        .select(
            "*",
            F.lead("plan_id").over(desc_window).alias("from_plan_id"),
            F.min("churn_date").over(lookahead_window).alias("next_churn"),
            F.min("month").over(Window.partitionBy("customer_id")).alias("cohort"),
        )
    )
    first_censored_month = month_index(F.date_sub(F.max("start_date"), days - 1))
    last_month = (
        history.filter_complete_rows(subs).agg(first_censored_month - 1).scalar()
    )
    fill_values = {"from_plan_id": F.col("plan_id")}
    month_end = F.last_day(month_from_index(F.col("month")))
    return (
        fill_periods(
            monthly_changes,
            ["customer_id"],
            "month",
            through=last_month,
            when_idle=fill_values,
        )
        .filter(history.is_paid() & F.col("from_plan_id").isin(*PAID_PLANS))
        .filter(F.col("month") <= last_month)
        .withColumn("churns", F.datediff("next_churn", month_end) <= days)
    )
