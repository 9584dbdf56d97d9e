"""Entry points that run the subscription analyses on a data directory with standard parameters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import Tables
from tallyloom.subscriptions import (
    billing,
    churn_risk,
    forecast,
    growth,
    journeys,
    lifecycle,
    lifetime_value,
    switches,
    upgrades,
)
from tallyloom.subscriptions.terms import REPORT_YEAR, YEAR_END, get_year_bounds


def customer_journeys(
    spark: SparkSession,
    data_dir: str,
    customers: Sequence[int] = lifecycle.FEATURED_CUSTOMERS,
) -> DataFrame:
    """Return the plan history of the given ``customers``."""
    tables = Tables(spark, data_dir)
    return lifecycle.customer_journeys(tables.subscriptions, tables.plans, customers)


def subscriber_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers across the entire log."""
    return lifecycle.subscriber_count(Tables(spark, data_dir).subscriptions)


def trial_starts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trial starts by month of year."""
    return lifecycle.trial_starts_by_month(Tables(spark, data_dir).subscriptions)


def plan_events_after_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the starts of each plan after the report year."""
    tables = Tables(spark, data_dir)
    return lifecycle.plan_events_after_year(tables.subscriptions, tables.plans, year)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn events as a percentage of all customers."""
    tables = Tables(spark, data_dir)
    return lifecycle.churn_rate(tables.subscriptions, tables.plans)


def post_trial_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who churned immediately after their first plan."""
    tables = Tables(spark, data_dir)
    return lifecycle.post_trial_churn(tables.subscriptions, tables.plans)


def post_trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion counts and rates by the plan that follows a customer's first plan."""
    tables = Tables(spark, data_dir)
    return lifecycle.post_trial_conversion(tables.subscriptions, tables.plans)


def plan_mix_as_of(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Count customers per plan on the ``as_of`` date."""
    tables = Tables(spark, data_dir)
    return lifecycle.plan_mix_as_of(tables.subscriptions, tables.plans, as_of)


def annual_upgrades(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count annual plan starts in the report year."""
    return lifecycle.annual_upgrades(
        Tables(spark, data_dir).subscriptions, *get_year_bounds(year)
    )


def avg_days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of days from a trial to the annual plan."""
    return upgrades.avg_days_to_annual(Tables(spark, data_dir).subscriptions)


def days_to_annual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of days from a trial to the annual plan, in 30-day buckets."""
    return upgrades.days_to_annual_histogram(Tables(spark, data_dir).subscriptions)


def plan_downgrades(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """The pro monthly plans of the report year that were followed by basic monthly."""
    return lifecycle.plan_downgrades(
        Tables(spark, data_dir).subscriptions, *get_year_bounds(year)
    )


def payment_schedule_until_churn(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the report year's payment schedule, with billing stopped at churn."""
    tables = Tables(spark, data_dir)
    period = get_year_bounds(year)
    return billing.payment_schedule_until_churn(
        tables.subscriptions, tables.plans, *period
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return billed revenue by month and plan."""
    tables = Tables(spark, data_dir)
    period = get_year_bounds(year)
    return billing.monthly_revenue(tables.subscriptions, tables.plans, *period)


def payments_after_churn(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the customers who were billed while churned, and their refunds."""
    tables = Tables(spark, data_dir)
    period = get_year_bounds(year)
    return billing.payments_after_churn(tables.subscriptions, tables.plans, *period)


def renewal_calendar(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return expected daily renewals and cash inflow for the year after ``as_of``."""
    tables = Tables(spark, data_dir)
    return billing.renewal_calendar(tables.subscriptions, tables.plans, as_of)


def recurring_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly changes in annual recurring revenue (ARR)."""
    tables = Tables(spark, data_dir)
    return growth.recurring_revenue_movements(tables.subscriptions, tables.plans)


def subscriber_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and yearly growth in paying customers."""
    return growth.subscriber_growth(Tables(spark, data_dir).subscriptions)


def subscription_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs: customers, recurring revenue, churn and revenue retention."""
    tables = Tables(spark, data_dir)
    return growth.subscription_scorecard(tables.subscriptions, tables.plans)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by month for each monthly cohort of new paying customers."""
    return growth.cohort_retention(Tables(spark, data_dir).subscriptions)


def subscriber_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival of paying customers, by first paid plan."""
    tables = Tables(spark, data_dir)
    return growth.subscriber_survival(tables.subscriptions, tables.plans)


def trial_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who reached a paid plan, the annual plan and churn, by first trial month."""
    tables = Tables(spark, data_dir)
    return journeys.trial_funnel(tables.subscriptions, tables.plans)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between plans, by month."""
    return journeys.plan_transitions(Tables(spark, data_dir).subscriptions)


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per plan sequence."""
    return journeys.journey_paths(Tables(spark, data_dir).subscriptions)


def win_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned customers who returned to a paid plan, by churn month and previous plan."""
    tables = Tables(spark, data_dir)
    return journeys.win_backs(tables.subscriptions, tables.plans)


def plan_switch_churn_effect(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Compare churn after a switch between paid plans with matched controls who did not switch."""
    tables = Tables(spark, data_dir)
    return switches.plan_switch_churn_effect(tables.subscriptions, tables.plans, days)


def plan_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the plan mix of current customers over the next twelve months."""
    return forecast.plan_mix_forecast(Tables(spark, data_dir).subscriptions)


def churn_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Estimate each paying customer's probability of churning in the 90 days after ``as_of``."""
    tables = Tables(spark, data_dir)
    return churn_risk.churn_risk_scores(tables.subscriptions, tables.plans, as_of)


def subscriber_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's remaining lifetime value and the value at risk from churn."""
    tables = Tables(spark, data_dir)
    return lifetime_value.subscriber_lifetime_value(tables.subscriptions, tables.plans)
