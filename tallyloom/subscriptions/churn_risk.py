"""Churn risk scoring for paying subscribers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.sources.scratch import checkpoint_to_shared_dir
from tallyloom.subscriptions import history
from tallyloom.subscriptions.terms import PAID_PLANS, PRO_ANNUAL, PRO_PLANS, YEAR_END

_FEATURE_COLUMNS = (
    "plan_id",
    "months_on_plan",
    "renewal_due",
    "churned_before",
    "earlier_plans",
)
# Prior churn probability (the fallback without training data) and its pseudo-count in customers.
_PRIOR_RATE, _PRIOR_WEIGHT = 0.1, 0.05


def churn_risk_scores(
    subs: DataFrame,
    plans: DataFrame,
    as_of: date = YEAR_END,
    horizon_days: int = 90,
    lookbacks: int = 4,
) -> DataFrame:
    """Predict ``churn_probability`` within ``horizon_days`` for each customer paying on ``as_of``.

    A logistic regression is trained on ``lookbacks`` earlier snapshots of paying customers, spaced
    ``horizon_days`` apart so that all labels are known by ``as_of``. Later rows never leak into the
    model; they only populate ``churned``, the ground truth for evaluating the scores.
    """
    plan_start = F.col("start_date")
    snapshot_dates = [
        as_of - timedelta(horizon_days * offset) for offset in range(lookbacks + 1)
    ]
    snapshots = checkpoint_to_shared_dir(
        _snapshots(
            subs.filter(plan_start <= as_of), plans, snapshot_dates, horizon_days
        )
    )
    log_odds = _fit_log_odds(snapshots.filter(F.col("snapshot") < as_of))
    future_plans = history.daily_plans(
        subs.filter(
            (plan_start > as_of) & (plan_start <= as_of + timedelta(horizon_days))
        )
    )
    outcomes = (
        history.with_plan_name(future_plans, plans)
        .filter(history.is_churn())
        .select("customer_id", F.lit(True).alias("churned"))
        .distinct()
    )
    return (
        snapshots.filter(F.col("snapshot") == as_of)
        .join(outcomes, "customer_id", "left")
        .select(
            "customer_id",
            "plan_id",
            (1 / (1 + F.exp(-log_odds))).alias("churn_probability"),
            F.col("churned").isNotNull().alias("churned"),
        )
    )


def _snapshots(
    subs: DataFrame, plans: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Compute ``_FEATURE_COLUMNS`` for the customers paying on each snapshot date.

    The label column ``left`` indicates whether the customer churned within ``horizon_days``.
    """
    customer_window = history.customer_date_window()
    reverse_window = Window.partitionBy("customer_id").orderBy(F.desc("start_date"))
    plan_start = F.col("start_date")
    snapshot = F.col("snapshot")
    days_on_plan = F.datediff(snapshot, plan_start)
    reaches_anniversary = F.floor((days_on_plan + horizon_days) / 365.25) > F.floor(
        days_on_plan / 365.25
    )
    return (
        history.with_plan_name(history.plan_spells(subs), plans)
        .withColumns(
            {
                "ended": F.lead(plan_start).over(customer_window),
                "churned_before": F.count_if(history.is_churn()).over(customer_window)
                > 0,
                "earlier_plans": F.least(
                    F.row_number().over(customer_window) - 1, F.lit(5)
                ),
                "next_churn": F.min(F.when(history.is_churn(), plan_start)).over(
                    reverse_window
                ),
            }
        )
        .filter(history.is_paid())
        .withColumn("snapshot", F.explode(F.lit(snapshot_dates)))
        .filter(
            (plan_start <= snapshot)
            & (F.col("ended").isNull() | (F.col("ended") > snapshot))
        )
        .withColumns(
            {
                "months_on_plan": F.least(F.floor(days_on_plan / 30), F.lit(24)),
                "renewal_due": (F.col("plan_id") == PRO_ANNUAL) & reaches_anniversary,
                "left": F.coalesce(
                    F.datediff("next_churn", snapshot) <= horizon_days, F.lit(False)
                ),
            }
        )
        .select("customer_id", "snapshot", *_FEATURE_COLUMNS, "left")
    )


def _build_features() -> list[Column]:
    def plan_indicator(plan_id: int) -> Column:
        return (F.col("plan_id") == plan_id).cast("double")

    return [
        *(plan_indicator(plan_id) for plan_id in PRO_PLANS),
        *(
            plan_indicator(plan_id) * F.log1p("months_on_plan")
            for plan_id in PAID_PLANS
        ),
        F.col("renewal_due").cast("double"),
        F.col("churned_before").cast("double"),
        F.log1p("earlier_plans"),
    ]


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression.

    Training uses one weighted row per feature combination, regardless of the number of examples.
    """
    weight = F.count("*") + _PRIOR_WEIGHT
    smoothed_rate = (F.count_if("left") + _PRIOR_RATE * _PRIOR_WEIGHT) / weight
    weighted_df = checkpoint_to_shared_dir(
        training_df.groupBy(*_FEATURE_COLUMNS)
        .agg(smoothed_rate.alias("label"), weight.alias("weight"))
        .select(
            "label",
            "weight",
            array_to_vector(F.array(*_build_features())).alias("features"),
        )
    )
    if weighted_df.isEmpty():
        return F.log(F.lit(_PRIOR_RATE / (1 - _PRIOR_RATE)))
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-4, tol=1e-3
    )
    model = regression.fit(weighted_df)
    terms = (
        feature * coef
        for feature, coef in zip(_build_features(), model.coefficients.tolist())
    )
    return sum(terms, F.lit(model.intercept))
