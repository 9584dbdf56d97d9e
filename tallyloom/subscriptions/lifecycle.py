"""The standard report on trials, plan changes and churn.

These analyses read the raw log: they count events rather than customers, include duplicate rows,
and treat all rows with a null customer id as one customer. ``journeys`` and ``growth`` answer
similar questions from the cleaned log. Duplicates are pre-aggregated before any window, so a
customer's partition holds at most one row per day and plan. Unpartitioned windows only compute
totals over results with one row per plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_name, month_start
from tallyloom.functions.numbers import percent, total
from tallyloom.operators.skew import sort_with_salt
from tallyloom.subscriptions.history import is_churn, with_plan_name
from tallyloom.subscriptions.terms import (
    BASIC_MONTHLY,
    PRO_ANNUAL,
    PRO_MONTHLY,
    REPORT_YEAR,
    TRIAL,
    YEAR_END,
    YEAR_START,
)

# Default customer ids for the standard report's journey lookup.
FEATURED_CUSTOMERS = (1, 2, 11, 13, 15, 16, 18, 19)


def customer_journeys(
    subs: DataFrame, plans: DataFrame, customer_ids: Sequence[int] = FEATURED_CUSTOMERS
) -> DataFrame:
    """Return the full plan history for ``customer_ids``, sorted by customer and date."""
    changes = with_plan_name(
        subs.filter(F.col("customer_id").isin(*customer_ids)), plans
    )
    changes = changes.select("customer_id", "plan_id", "plan_name", "start_date")
    return sort_with_salt(changes, "customer_id", F.asc_nulls_last("start_date"))


def subscriber_count(subs: DataFrame) -> DataFrame:
    """Count distinct customers across the entire log."""
    return subs.agg(F.count_distinct("customer_id").alias("unique_customer"))


def trial_starts_by_month(
    subs: DataFrame, plan_id: int = TRIAL, calendar_months: bool = False
) -> DataFrame:
    """Count trial starts by month of year, or by ``month_start`` if ``calendar_months`` is set."""
    trials = subs.filter(F.col("plan_id") == plan_id)
    trial_count = F.count("customer_id").alias("trial_count")
    if calendar_months:
        return trials.groupBy(month_start("start_date").alias("month_start")).agg(
            trial_count
        )
    return (
        trials.groupBy(F.month("start_date").alias("start_month"))
        .agg(trial_count)
        .select(
            F.col("start_month").cast("long"),
            F.upper(month_name(F.col("start_month"))).alias("month_name"),
            "trial_count",
        )
    )


def plan_events_after_year(
    subs: DataFrame, plans: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the starts of each plan after ``year``, sorted by ascending count."""
    event_counts = (
        subs.filter(F.col("start_date") > date(year, 12, 31))
        .groupBy("plan_id")
        .agg(F.count("customer_id").alias("count_of_events"))
    )
    return (
        with_plan_name(event_counts, plans)
        .select("plan_id", "plan_name", "count_of_events")
        .orderBy("count_of_events")
    )


def churn_rate(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return churn events as a percentage of all customers.

    The count and rate are null if there are no churn events.
    """
    return (
        with_plan_name(subs, plans)
        .agg(
            F.sum(F.when(is_churn(), 1)).alias("customer_churn"),
            F.count_distinct("customer_id").alias("total_customers"),
        )
        .withColumn(
            "churn_rate", percent(F.col("customer_churn"), F.col("total_customers"), 1)
        )
    )


def post_trial_churn(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return second events that are churn, as a whole-number percentage of all customers.

    The count and rate are null if there are no such events.
    """
    return (
        with_plan_name(_second_rows_per_plan(subs), plans)
        .agg(
            F.sum(F.when(is_churn(), F.col("second_rows"))).alias("churn_customer"),
            total("opening_customers").alias("total_customer"),
        )
        .withColumn(
            "churn_rate", percent(F.col("churn_customer"), F.col("total_customer"), 0)
        )
    )


def post_trial_conversion(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return second events per plan as a percentage of all customers. A null plan counts as 0."""
    conversions = F.when(F.col("plan_id").isNotNull(), F.col("second_rows")).otherwise(
        0
    )
    return (
        with_plan_name(_second_rows_per_plan(subs), plans)
        .withColumn("customers", F.sum("opening_customers").over(Window.partitionBy()))
        .filter(F.col("second_rows").isNotNull())
        .select(
            "plan_id",
            "plan_name",
            conversions.alias("convert_customer"),
            percent(conversions, F.col("customers"), 1).alias("conversion_rate"),
        )
    )


def _second_rows_per_plan(subs: DataFrame) -> DataFrame:
    """Count each plan's ``second_rows``: rows with exactly one earlier row for the same customer.

    The first row need not be a trial, and a customer with two rows on their first day has no second
    row. Each customer is also counted in ``opening_customers`` for their first plan, which avoids
    an extra scan to compute the customer total.
    """
    window = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("start_date"))
    same_day_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    prior_count = F.sum("count").over(window) - F.sum("count").over(same_day_window)
    is_first = (prior_count == 0) & F.col("plan_id").eqNullSafe(
        F.min("plan_id").over(window)
    )
    return (
        subs.groupBy("customer_id", "start_date", "plan_id")
        .count()
        .withColumns({"opens": is_first, "is_second": prior_count == 1})
        .groupBy("plan_id")
        .agg(
            F.sum(F.when(F.col("is_second"), F.col("count"))).alias("second_rows"),
            F.count(F.when(F.col("opens"), F.col("customer_id"))).alias(
                "opening_customers"
            ),
        )
    )


def plan_mix_as_of(
    subs: DataFrame, plans: DataFrame, as_of: date = YEAR_END
) -> DataFrame:
    """Count customers per plan name on ``as_of``, sorted by descending count.

    All rows tied for a customer's latest date are counted.
    """
    latest_date = F.max("start_date").over(Window.partitionBy("customer_id"))
    latest_records = (
        subs.filter(F.col("start_date") <= as_of)
        .groupBy("customer_id", "start_date", "plan_id")
        .agg(F.count("customer_id").alias("rows"))
        .withColumn("latest_day", latest_date)
        .filter(F.col("start_date") == F.col("latest_day"))
    )
    return (
        with_plan_name(latest_records, plans)
        .groupBy("plan_name")
        .agg(F.sum("rows").alias("customer_num"))
        .withColumn("customers", F.sum("customer_num").over(Window.partitionBy()))
        .withColumn("percentage", percent(F.col("customer_num"), F.col("customers"), 1))
        .drop("customers")
        .orderBy(F.desc("customer_num"))
    )


def annual_upgrades(
    subs: DataFrame,
    start: date = YEAR_START,
    end: date = YEAR_END,
    plan_id: int = PRO_ANNUAL,
) -> DataFrame:
    """Count annual plan starts between ``start`` and ``end``, inclusive."""
    upgrades = subs.filter(
        (F.col("plan_id") == plan_id) & F.col("start_date").between(start, end)
    )
    return upgrades.agg(F.count("*").alias("upgrade_count"))


def plan_downgrades(
    subs: DataFrame,
    start: date = YEAR_START,
    end: date = YEAR_END,
    from_plan: int = PRO_MONTHLY,
    to_plan: int = BASIC_MONTHLY,
    by_transition_date: bool = False,
) -> DataFrame:
    """Count ``from_plan`` rows immediately followed by ``to_plan`` when ordered by date and plan.

    The date filter applies to the start of ``from_plan``, or to the downgrade date if
    ``by_transition_date`` is set.
    """
    window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("start_date"), F.asc_nulls_last("plan_id")
    )
    event_date = (
        F.lead("start_date").over(window) if by_transition_date else F.col("start_date")
    )
    return (
        subs.select("customer_id", "start_date", "plan_id")
        .distinct()
        .withColumns(
            {"next_plan": F.lead("plan_id").over(window), "counted_on": event_date}
        )
        .filter((F.col("plan_id") == from_plan) & (F.col("next_plan") == to_plan))
        .filter(F.col("counted_on").between(start, end))
        .agg(F.count("*").alias("downgrade_count"))
    )
