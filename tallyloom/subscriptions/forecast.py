"""Plan mix forecast for existing subscribers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_index
from tallyloom.operators.markov import flow_struct, project_population
from tallyloom.subscriptions import history
from tallyloom.subscriptions.terms import YEAR_END


def plan_mix_forecast(
    subs: DataFrame, as_of: date = YEAR_END, months: int = 12
) -> DataFrame:
    """Forecast customers per plan for each of the ``months`` after the month-end date ``as_of``.

    Plan changes, including churn, are modeled as a Markov chain using historical transition rates
    between month ends. Months spent on the same plan are counted rather than expanded into rows.
    """
    plan_id = F.col("plan_id")
    last_month = F.coalesce(F.col("next_month") - 1, month_index(F.lit(as_of)))
    self_transitions = flow_struct(plan_id, plan_id, last_month - F.col("month"))
    transition_or_current_state = flow_struct(plan_id, F.col("next_plan"), F.lit(1))
    transitions = (
        history.month_end_plans(subs.filter(F.col("start_date") <= as_of))
        .withColumn("next_plan", F.lead(plan_id).over(history.customer_date_window()))
        .select(F.inline(F.array(self_transitions, transition_or_current_state)))
    )
    forecast = project_population(transitions, range(1, months + 1))
    return forecast.toDF("months_ahead", "plan_id", "expected_customers")
