"""Standard report jobs for each business domain. Each result is written to its own folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.bank import queries as bank
from tallyloom.plans.outputs import reserve_output_dir
from tallyloom.plans.payments import payment_schedule
from tallyloom.retail import queries as retail
from tallyloom.retail import report as retail_report
from tallyloom.retail.loyalty import PROMO_CUTOFF
from tallyloom.sources import schemas
from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import Query, Tables
from tallyloom.subscriptions import queries as subscriptions
from tallyloom.subscriptions.lifecycle import FEATURED_CUSTOMERS
from tallyloom.subscriptions.terms import REPORT_YEAR

SUBSCRIPTION_RESULTS = (
    subscriptions.customer_journeys,
    subscriptions.subscriber_count,
    subscriptions.trial_starts_by_month,
    subscriptions.plan_events_after_year,
    subscriptions.churn_rate,
    subscriptions.post_trial_churn,
    subscriptions.post_trial_conversion,
    subscriptions.plan_mix_as_of,
    subscriptions.annual_upgrades,
    subscriptions.avg_days_to_annual,
    subscriptions.days_to_annual_histogram,
    subscriptions.plan_downgrades,
)
BANK_RESULTS = (
    bank.unique_nodes,
    bank.nodes_per_region,
    bank.customers_per_region,
    bank.avg_reallocation_days,
    bank.reallocation_percentiles,
    bank.transaction_summary,
    bank.avg_customer_deposits,
    bank.monthly_active_customers,
    bank.closing_balances,
)

# Write results concurrently so that one job's small final stage does not leave the cluster idle.
_MAX_CONCURRENT_STEPS = 4

# A step writes its results, unless a previous run already did, and returns them keyed by name.
Step = Callable[[], dict[str, DataFrame]]


def retail_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = PROMO_CUTOFF,
) -> DataFrame:
    """Write the ten restaurant results and return their row counts.

    Promotion points accrue through ``cutoff``. The job also registers the temporary views
    ``ordered_sales``, ``popular_dish`` and ``points``.
    """
    tables = Tables(spark, data_dir)
    inputs = (schemas.SALES, schemas.MENU, schemas.MEMBERS)
    output = reserve_output_dir(
        tables, output_dir, "retail_report", *inputs, cutoff=cutoff
    )

    def register_views() -> dict[str, DataFrame]:
        retail.ranked_sales_view(spark, data_dir)
        retail.ranked_products_view(spark, data_dir)
        retail.product_points_view(spark, data_dir)
        return {}

    sections = retail_report.build_report_sections(
        tables.sales, tables.menu, tables.members, cutoff=cutoff
    )
    return _run_steps(
        spark,
        [
            *(partial(_store, output, *section) for section in sections.items()),
            register_views,
        ],
    )


def subscription_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    customers: Sequence[int] = FEATURED_CUSTOMERS,
) -> DataFrame:
    """Write the twelve subscription results and the year's payments, and return their row counts.

    The plan mix is computed as of the end of ``year``, and journeys are limited to ``customers``.
    """
    tables = Tables(spark, data_dir)
    inputs = (schemas.SUBSCRIPTIONS, schemas.PLANS)
    params = {"year": year, "as_of": date(year, 12, 31), "customers": tuple(customers)}
    output = reserve_output_dir(
        tables, output_dir, "subscription_report", *inputs, **params
    )

    def write_payments() -> dict[str, DataFrame]:
        return {
            "payment_schedule": payment_schedule(spark, data_dir, output.path, year)
        }

    query_steps = (
        _build_query_step(query, data_dir, output, **params)
        for query in SUBSCRIPTION_RESULTS
    )
    return _run_steps(spark, [write_payments, *query_steps])


def bank_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine bank results and return their row counts."""
    inputs = (schemas.REGIONS, schemas.NODES, schemas.TRANSACTIONS)
    output = reserve_output_dir(
        Tables(spark, data_dir), output_dir, "bank_report", *inputs
    )
    return _run_steps(
        spark, (_build_query_step(query, data_dir, output) for query in BANK_RESULTS)
    )


def _build_query_step(
    query: Query, data_dir: str, output: Folder, **params: object
) -> Step:
    """Build a step that runs ``query`` with the ``params`` it accepts and writes the result."""
    accepted_params = inspect.signature(query).parameters
    query_kwargs = {
        name: value for name, value in params.items() if name in accepted_params
    }
    run_query = partial(query, output.spark, data_dir, **query_kwargs)
    return partial(_store, output, [query.__name__], lambda: [run_query()])


def _store(
    output: Folder, names: Sequence[str], compute: Callable[[], Sequence[DataFrame]]
) -> dict[str, DataFrame]:
    if all((output / name).is_published() for name in names):
        return {name: output.spark.read.parquet((output / name).path) for name in names}
    return {
        name: (output / name).store(df)
        for name, df in zip(names, compute(), strict=True)
    }


def _run_steps(spark: SparkSession, steps: Iterable[Step]) -> DataFrame:
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    counts = (
        df.agg(F.lit(name).alias("result_name"), F.count("*").alias("row_count"))
        for future in futures
        for name, df in future.result().items()
    )
    return reduce(DataFrame.union, counts)
