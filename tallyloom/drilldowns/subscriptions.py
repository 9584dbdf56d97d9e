"""Drill-down queries for the subscription log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import (
    add_months_stepwise,
    days_between,
    monthly_steps_before,
)
from tallyloom.operators.asof import nearest_value
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.sources.tables import Tables
from tallyloom.subscriptions import history
from tallyloom.subscriptions.terms import (
    MONTHLY_PLANS,
    PRO_PLANS,
    TRIAL,
    YEAR_END,
    YEAR_START,
)


def _first_start_dates(subs: DataFrame) -> DataFrame:
    by_plan = history.filter_complete_rows(subs).groupBy("customer_id", "plan_id")
    return by_plan.agg(F.min("start_date").alias("first_date"))


def named_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subscription rows with their plan name, including rows with unknown plans."""
    tables = Tables(spark, data_dir)
    with_names = history.with_plan_name(tables.subscriptions, tables.plans)
    return with_names.select("customer_id", "plan_id", "plan_name", "start_date")


def changes_in_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription rows with a start date in the report year."""
    subs = Tables(spark, data_dir).subscriptions
    return subs.filter(F.col("start_date").between(YEAR_START, YEAR_END))


def pro_plan_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription rows that start either pro plan."""
    return Tables(spark, data_dir).subscriptions.filter(
        F.col("plan_id").isin(*PRO_PLANS)
    )


def charged_plan_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription rows for paid plans, with the plan price."""
    tables = Tables(spark, data_dir)
    with_prices = tables.subscriptions.join(
        broadcast_lookup(tables.plans), "plan_id", "left"
    )
    return with_prices.filter(F.col("price") > 0).select(
        "customer_id", "plan_id", "start_date", "price"
    )


def plan_starts_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription starts per year, month and plan."""
    subs = Tables(spark, data_dir).subscriptions
    year = F.year("start_date").cast("long")
    month = F.month("start_date").cast("long")
    by_month_and_plan = subs.groupBy(
        year.alias("start_year"), month.alias("start_month"), "plan_id"
    )
    return by_month_and_plan.agg(F.count("*").alias("starts"))


def numbered_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned subscription log with each customer's changes numbered from 1."""
    changes = history.daily_plans(Tables(spark, data_dir).subscriptions)
    return changes.withColumn(
        "change_number",
        F.row_number().over(history.customer_date_window()).cast("long"),
    )


def days_between_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between each customer's first starts of ``plan_id`` and ``plan_id + 1``."""
    first_starts = _first_start_dates(Tables(spark, data_dir).subscriptions)
    next_tier = first_starts.select(
        "customer_id",
        (F.col("plan_id") - 1).alias("plan_id"),
        F.col("first_date").alias("moved_up"),
    )
    return first_starts.join(next_tier, ["customer_id", "plan_id"]).select(
        "customer_id", "plan_id", days_between("first_date", "moved_up").alias("days")
    )


def plan_after_first_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first plan each customer started strictly after their first trial start date.

    Ties are broken by lowest plan id.
    """
    subs = history.filter_complete_rows(Tables(spark, data_dir).subscriptions)
    return nearest_value(
        _first_start_dates(subs.filter(F.col("plan_id") == TRIAL)).drop("plan_id"),
        subs,
        key="customer_id",
        anchor_day="first_date",
        event_day="start_date",
        value="plan_id",
        after=True,
    )


def first_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly plan start with its first scheduled renewal date."""
    monthly_subs = Tables(spark, data_dir).subscriptions.filter(
        F.col("plan_id").isin(*MONTHLY_PLANS)
    )
    return monthly_subs.withColumn("first_renewal", F.add_months("start_date", 1))


def past_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly plan renewals dated before the end of the plan or the subscription log.

    Each renewal falls one month after the previous one.
    """
    subs = Tables(spark, data_dir).subscriptions
    start_date = F.col("start_date")
    end_date = F.coalesce(
        F.lead(start_date).over(history.customer_date_window()),
        history.last_logged_date(subs),
    )
    renewal_date = add_months_stepwise(start_date, F.col("renewal"))
    return (
        history.daily_plans(subs)
        .withColumn("stop", end_date)
        .withColumn("renewals", monthly_steps_before(start_date, F.col("stop")))
        .filter(F.col("plan_id").isin(*MONTHLY_PLANS) & (F.col("renewals") > 0))
        .withColumn("renewal", F.explode(F.sequence(F.lit(1), "renewals")))
        .select("customer_id", "plan_id", renewal_date.alias("renewal_date"))
    )
