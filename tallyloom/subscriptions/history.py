"""Cleaned subscription history, deduplicated to one plan per customer and day, and derived views.

With one row per day, each customer's history is bounded by the date range, so window partitions
stay small however often an account changes plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.dates import OPEN_END, month_index
from tallyloom.functions.nulls import all_not_null
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.subscriptions.terms import CHURN_NAME, PAID_PLANS, PRO_ANNUAL


def customer_date_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by ``start_date``."""
    return Window.partitionBy("customer_id").orderBy("start_date")


def is_paid() -> Column:
    return F.col("plan_id").isin(*PAID_PLANS)


def is_churn() -> Column:
    return F.col("plan_name") == CHURN_NAME


def cycle_months() -> Column:
    """Return the billing cycle length of the row's plan, in months."""
    return F.when(F.col("plan_id") == PRO_ANNUAL, 12).otherwise(1)


def with_plan_name(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``plan_name``, null where the plan is null or unknown."""
    return df.join(
        broadcast_lookup(plans.select("plan_id", "plan_name")), "plan_id", "left"
    )


def filter_complete_rows(subs: DataFrame) -> DataFrame:
    """Return the plan changes with a non-null customer, plan and date."""
    columns = ("customer_id", "plan_id", "start_date")
    return subs.select(*columns).filter(all_not_null(*columns))


def last_logged_date(subs: DataFrame) -> Column:
    """Return the latest date among complete rows, which is treated as the log's cutoff date."""
    return filter_complete_rows(subs).agg(F.max("start_date")).scalar()


def daily_plans(subs: DataFrame) -> DataFrame:
    """Deduplicate complete rows by customer and day, keeping the highest plan id."""
    return (
        filter_complete_rows(subs)
        .groupBy("customer_id", "start_date")
        .agg(F.max("plan_id").alias("plan_id"))
    )


def current_plans(subs: DataFrame) -> DataFrame:
    """Return each customer's latest plan change, with their earliest date as ``first_date``.

    ``subs`` may be a streaming DataFrame.
    """
    return (
        filter_complete_rows(subs)
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("start_date", "plan_id")).alias("latest"),
            F.min("start_date").alias("first_date"),
        )
        .select("customer_id", "latest.plan_id", "latest.start_date", "first_date")
    )


def plan_spells(subs: DataFrame) -> DataFrame:
    """Return the ``daily_plans`` rows that start a spell (a continuous period on one plan)."""
    return (
        daily_plans(subs)
        .withColumn("previous_plan", F.lag("plan_id").over(customer_date_window()))
        .filter(~F.col("plan_id").eqNullSafe(F.col("previous_plan")))
        .drop("previous_plan")
    )


def month_end_plans(subs: DataFrame) -> DataFrame:
    """Return each customer's last plan in every ``month`` (a month index) that has a change."""
    return (
        daily_plans(subs)
        .withColumn("month", month_index("start_date"))
        .withColumn("next_month", F.lead("month").over(customer_date_window()))
        .filter(~F.col("month").eqNullSafe(F.col("next_month")))
    )


def plan_periods(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per spell, from ``valid_from`` to ``valid_to`` (exclusive)."""
    next_start = F.lead("start_date").over(customer_date_window())
    return with_plan_name(plan_spells(subs), plans).select(
        "customer_id",
        F.col("start_date").alias("valid_from"),
        F.coalesce(next_start, F.lit(OPEN_END)).alias("valid_to"),
        "plan_id",
        "plan_name",
        next_start.isNull().alias("is_current"),
    )
