"""Customer journey and plan transition analyses over the cleaned subscription log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import days_between, month_start
from tallyloom.subscriptions import history
from tallyloom.subscriptions.terms import PRO_ANNUAL, TRIAL


def trial_funnel(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Count customers who reached a paid plan, the annual plan and churn, by first trial month.

    Every complete row on or after the trial date counts, including multiple changes on one day.
    """
    start_date = F.col("start_date")
    trial_date = F.min(F.when(F.col("plan_id") == TRIAL, start_date))
    changes_since_trial = (
        history.filter_complete_rows(subs)
        .distinct()
        .withColumn("trial_date", trial_date.over(Window.partitionBy("customer_id")))
        .filter(start_date >= F.col("trial_date"))
    )
    return (
        history.with_plan_name(changes_since_trial, plans)
        .groupBy("customer_id", "trial_date")
        .agg(
            F.min(F.when(history.is_paid(), start_date)).alias("paid_date"),
            F.bool_or(F.col("plan_id") == PRO_ANNUAL).alias("went_annual"),
            F.bool_or(history.is_churn()).alias("churned"),
        )
        .groupBy(month_start("trial_date").alias("trial_month"))
        .agg(
            F.count("*").alias("trial_customers"),
            F.count("paid_date").alias("paid_customers"),
            F.count_if("went_annual").alias("annual_customers"),
            F.count_if("churned").alias("churned_customers"),
            F.avg(days_between("trial_date", "paid_date")).alias("avg_days_to_paid"),
        )
    )


def plan_transitions(subs: DataFrame) -> DataFrame:
    """Return transition counts and the mean days between changes, by month and plan pair."""
    customer_window = history.customer_date_window()
    return (
        history.daily_plans(subs)
        .select(
            "customer_id",
            month_start("start_date").alias("month_start"),
            F.lag("plan_id").over(customer_window).alias("from_plan_id"),
            F.col("plan_id").alias("to_plan_id"),
            days_between(F.lag("start_date").over(customer_window), "start_date").alias(
                "days"
            ),
        )
        .filter(F.col("from_plan_id") != F.col("to_plan_id"))
        .groupBy("month_start", "from_plan_id", "to_plan_id")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.avg("days").alias("avg_days"),
        )
    )


def journey_paths(subs: DataFrame) -> DataFrame:
    """Return the customer count and mean span in days per full plan sequence, such as ``0>1>4``.

    A customer has at most one spell per day, so the collected list is bounded by the date range.
    """
    spells = F.sort_array(F.collect_list(F.struct("start_date", "plan_id")))
    return (
        history.plan_spells(subs)
        .groupBy("customer_id")
        .agg(
            F.array_join(spells["plan_id"].cast("array<string>"), ">").alias("path"),
            F.count("*").alias("step_count"),
            days_between(F.min("start_date"), F.max("start_date")).alias("days"),
        )
        .groupBy("path", "step_count")
        .agg(F.count("*").alias("customer_count"), F.avg("days").alias("avg_days"))
    )


def win_backs(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return churns, win-backs and mean days to reactivation, by churn month and previous plan.

    Consecutive churn rows count as one churn. ``left_plan_id`` is null if a customer's history
    starts with churn. Each reactivation is attributed only to the first churn since the customer
    last paid; a second churn after another trial is reported as not won back.
    """
    desc_window = Window.partitionBy("customer_id").orderBy(F.desc("start_date"))
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_paid_date = F.min(F.when(history.is_paid(), F.col("start_date"))).over(
        lookahead_window
    )
    previous_plan = F.lead("plan_id").over(desc_window)
    return (
        history.with_plan_name(history.plan_spells(subs), plans)
        .withColumns({"paid_again": next_paid_date, "left_plan_id": previous_plan})
        .filter(history.is_churn())
        .withColumn("claimed", F.lead("paid_again").over(desc_window))
        .withColumn("paid_again", F.nullif("paid_again", "claimed"))
        .groupBy(month_start("start_date").alias("churn_month"), "left_plan_id")
        .agg(
            F.count("*").alias("churns"),
            F.count("paid_again").alias("won_back"),
            F.avg(days_between("start_date", "paid_again")).alias("avg_days_away"),
        )
    )
