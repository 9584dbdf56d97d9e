"""Expected remaining lifetime value per subscriber, modelled as an absorbing Markov chain.

A customer's state is their plan and their tenure on it in months. For each state, the monthly
probabilities of staying and of moving to each other plan are estimated from the log. Churn is also
a state, from which customers can reactivate for up to two years. State values are the solution of a
small linear system, so they cover the whole remaining lifetime and not just the observed period.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_index
from tallyloom.operators.joins import broadcast_lookup
from tallyloom.sources.scratch import checkpoint_to_shared_dir
from tallyloom.subscriptions import history
from tallyloom.subscriptions.terms import (
    BASIC_MONTHLY,
    PAID_PLANS,
    PRO_ANNUAL,
    PRO_PLANS,
    TRIAL,
)

# Plan types in the model: the four known plans, churn, and a catch-all for other plans.
_PLAN_INDEX = {plan: index for index, plan in enumerate((TRIAL, *PAID_PLANS))}
_CHURNED, _OTHER, _KINDS = 4, 5, 6
# Tenure beyond two years reuses the second year's monthly buckets.
_TENURE_BUCKETS = 24
# Zero-value terminal state for customers who have been churned for _TENURE_BUCKETS months.
_ABSORBING_STATE = _KINDS * _TENURE_BUCKETS
# Weight of the prior used to smooth each state's exit rates, in customer-months.
_PRIOR_MONTHS = 10


def subscriber_lifetime_value(
    subs: DataFrame,
    plans: DataFrame,
    as_of: date | None = None,
    yearly_discount: float = 0.1,
    horizon_months: int = 12,
) -> DataFrame:
    """Estimate lifetime value for each customer known on ``as_of`` (default: the last logged date).

    Each row has ``plan_id``, ``months_on_plan``, the expected remaining ``paying_months``, the
    ``horizon_revenue`` over the next ``horizon_months``, the discounted ``lifetime_value`` of all
    future payments, and ``value_at_risk``: the value lost if the customer churned on ``as_of``,
    which is the upper bound on worthwhile retention spend.
    """
    observed_subs = subs if as_of is None else subs.filter(F.col("start_date") <= as_of)
    cutoff_date = history.last_logged_date(subs) if as_of is None else F.lit(as_of)
    spells = checkpoint_to_shared_dir(_build_spells(observed_subs, plans, cutoff_date))
    state_values = _compute_state_values(
        _estimate_exit_rates(spells),
        _collect_plan_prices(plans),
        yearly_discount,
        horizon_months,
    )
    months = F.col("months_on_plan")
    tenure_bucket = F.when(months < _TENURE_BUCKETS, months).otherwise(
        F.pmod(months, 12) + _TENURE_BUCKETS - 12
    )
    is_absorbed = (F.col("kind") == _CHURNED) & (months >= _TENURE_BUCKETS)
    return (
        spells.filter("is_current")
        .withColumn(
            "state",
            F.when(is_absorbed, _ABSORBING_STATE).otherwise(
                F.col("kind") * _TENURE_BUCKETS + tenure_bucket
            ),
        )
        .join(
            broadcast_lookup(subs.sparkSession.createDataFrame(state_values)), "state"
        )
        .select(
            "customer_id", "plan_id", "months_on_plan", *state_values.column_names[1:]
        )
    )


def _build_spells(subs: DataFrame, plans: DataFrame, cutoff_date: Column) -> DataFrame:
    """Return each spell with its tenure in whole months and the next plan type.

    The next plan type is null unless the spell's last month is fully observed.
    """

    def tenure_months_at(day: Column) -> Column:
        months = month_index(day) - month_index("start_date")
        return (months - (F.add_months("start_date", months) > day).cast("int")).cast(
            "long"
        )

    plan_type = F.when(history.is_churn(), _CHURNED)
    for plan, index in _PLAN_INDEX.items():
        plan_type = plan_type.when(F.col("plan_id") == plan, index)
    last_day = F.date_sub(F.lead("start_date").over(history.customer_date_window()), 1)
    # Only count exits in complete months, since retained customers are not counted until then.
    is_month_complete = F.col("months_on_plan") < tenure_months_at(F.col("today"))
    return (
        history.with_plan_name(history.plan_spells(subs), plans)
        .withColumns(
            {
                "kind": plan_type.otherwise(_OTHER),
                "today": cutoff_date,
                "last_day": last_day,
            }
        )
        .withColumn("months_on_plan", tenure_months_at(F.coalesce("last_day", "today")))
        .select(
            "customer_id",
            "plan_id",
            "kind",
            "months_on_plan",
            F.when(
                is_month_complete, F.lead("kind").over(history.customer_date_window())
            ).alias("next_kind"),
            F.col("last_day").isNull().alias("is_current"),
        )
    )


def _to_tenure_bucket(months: np.ndarray | int) -> np.ndarray:
    return np.where(
        months < _TENURE_BUCKETS, months, months % 12 + _TENURE_BUCKETS - 12
    )


def _estimate_exit_rates(spells: DataFrame) -> np.ndarray:
    """Estimate monthly exit probabilities by plan type, tenure bucket and next plan type."""
    exposure = np.zeros((_KINDS, _TENURE_BUCKETS, 1))
    exits = np.zeros((_KINDS, _TENURE_BUCKETS, _KINDS))
    # Safe to collect: at most one row per pair of plan types and month of tenure.
    for plan_type, months, next_plan_type, count in (
        spells.groupBy("kind", "months_on_plan", "next_kind").count().collect()
    ):
        if plan_type == _CHURNED and months >= _TENURE_BUCKETS:
            # Customers who reactivate after this limit are treated as new customers.
            months, next_plan_type = _TENURE_BUCKETS, None
        observed_buckets = _to_tenure_bucket(
            np.arange(months + (next_plan_type is not None))
        )
        exposure[plan_type, :, 0] += count * np.bincount(
            observed_buckets, minlength=_TENURE_BUCKETS
        )
        if next_plan_type is not None:
            exits[plan_type, _to_tenure_bucket(months), next_plan_type] += count
    # Add a pseudocount of one churn in 12 months to every plan to keep expected lifetimes finite.
    pooled_rates = exits.sum(axis=1, keepdims=True)
    pooled_rates[np.arange(_KINDS) != _CHURNED, 0, _CHURNED] += 1
    pooled_rates /= exposure.sum(axis=1, keepdims=True) + 12
    # Shrink sparse first-year buckets towards the pooled rate, and second-year buckets towards the
    # same month of the first year, which preserves the churn at an annual plan's renewal.
    first_year = (exits[:, :12] + _PRIOR_MONTHS * pooled_rates) / (
        exposure[:, :12] + _PRIOR_MONTHS
    )
    second_year = (exits[:, 12:] + _PRIOR_MONTHS * first_year) / (
        exposure[:, 12:] + _PRIOR_MONTHS
    )
    return np.concatenate([first_year, second_year], axis=1)


def _collect_plan_prices(plans: DataFrame) -> np.ndarray:
    prices = np.zeros(_KINDS)
    for plan, price in (
        plans.filter(history.is_paid()).select("plan_id", "price").collect()
    ):
        prices[_PLAN_INDEX[plan]] = price or 0
    return prices


def _build_transition_matrix(exit_rates: np.ndarray) -> np.ndarray:
    """Build the monthly transition matrix. One minus a row's sum is its absorption probability."""
    transitions = np.zeros((_KINDS, _TENURE_BUCKETS, _KINDS, _TENURE_BUCKETS))
    transitions[..., 0] = exit_rates
    plan_type, tenure = np.indices((_KINDS, _TENURE_BUCKETS))
    transitions[plan_type, tenure, plan_type, _to_tenure_bucket(tenure + 1)] = (
        1 - exit_rates.sum(axis=2)
    )
    transitions[_CHURNED, -1, _CHURNED] = 0
    return transitions.reshape(_KINDS * _TENURE_BUCKETS, _KINDS * _TENURE_BUCKETS)


def _payments(prices: np.ndarray) -> np.ndarray:
    """Build the matrix of amounts billed on each state transition."""
    amounts = (
        np.zeros((_KINDS, _TENURE_BUCKETS, _KINDS, _TENURE_BUCKETS)) + prices[:, None]
    )
    amounts[:, :, _PLAN_INDEX[PRO_ANNUAL], np.arange(_TENURE_BUCKETS) % 12 != 0] = 0
    basic_index = _PLAN_INDEX[BASIC_MONTHLY]
    for plan in PRO_PLANS:
        amounts[basic_index, :, _PLAN_INDEX[plan], 0] -= prices[basic_index]
    return amounts.reshape(_KINDS * _TENURE_BUCKETS, _KINDS * _TENURE_BUCKETS)


def _compute_state_values(
    exit_rates: np.ndarray,
    prices: np.ndarray,
    yearly_discount: float,
    horizon_months: int,
) -> pa.Table:
    transitions = _build_transition_matrix(exit_rates)
    expected_payment = (transitions * _payments(prices)).sum(axis=1)
    states = np.arange(len(transitions))
    identity = np.eye(len(transitions))
    is_paying = np.isin(
        states // _TENURE_BUCKETS, [_PLAN_INDEX[plan] for plan in PAID_PLANS]
    )
    horizon_revenue = np.zeros(len(transitions))
    for _ in range(horizon_months):
        horizon_revenue = expected_payment + transitions @ horizon_revenue
    discount_factor = (1 + yearly_discount) ** (-1 / 12)
    ltv = np.linalg.solve(
        identity - discount_factor * transitions, discount_factor * expected_payment
    )
    value_at_risk = np.where(
        states // _TENURE_BUCKETS == _CHURNED, 0, ltv - ltv[_CHURNED * _TENURE_BUCKETS]
    )
    metrics = {
        "paying_months": np.linalg.solve(
            identity - transitions, transitions @ is_paying
        ),
        "horizon_revenue": horizon_revenue,
        "lifetime_value": ltv,
        "value_at_risk": value_at_risk.clip(min=0),
    }
    metrics_with_absorbing = {
        name: np.append(values, 0) for name, values in metrics.items()
    }
    return pa.table(
        {"state": np.append(states, _ABSORBING_STATE), **metrics_with_absorbing}
    )
