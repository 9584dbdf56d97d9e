"""Jobs that update the live tables from all available input files and then stop.

When rerun with the same ``output_dir``, a job reads only new files. Without an ``output_dir``, it
starts from scratch in a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.folders import Folder
from tallyloom.sources.schemas import (
    MEMBERS,
    MENU,
    PLANS,
    SALES,
    SUBSCRIPTIONS,
    TRANSACTIONS,
)
from tallyloom.sources.scratch import new_run_dir
from tallyloom.sources.tables import Tables
from tallyloom.streaming import bank, retail, subscriptions


def _prepare_stream_io(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str, *lookups: str
) -> tuple[Tables, Folder]:
    tables = Tables(spark, data_dir)
    for table in lookups:
        tables.check_every_file(table)
    return tables, Folder(spark, output_dir or new_run_dir(spark, "stream")) / name


def stream_member_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the member points table."""
    tables, folder = _prepare_stream_io(
        spark, data_dir, output_dir, "member_points", MENU, MEMBERS
    )
    table = retail.member_points(
        tables.stream(SALES), tables.menu, tables.members, folder
    )
    return table.guarded(partial(tables.check_arrivals, SALES)).catch_up()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the table of daily item counts, visitor counts and revenue."""
    tables, folder = _prepare_stream_io(
        spark, data_dir, output_dir, "daily_sales", MENU
    )
    table = retail.daily_sales(tables.stream(SALES), tables.menu, folder)
    return table.guarded(partial(tables.check_arrivals, SALES)).catch_up()


def stream_current_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the table of each customer's current plan."""
    tables, folder = _prepare_stream_io(
        spark, data_dir, output_dir, "current_plan", PLANS
    )
    table = subscriptions.current_plan(
        tables.stream(SUBSCRIPTIONS), tables.plans, folder
    )
    return table.guarded(partial(tables.check_arrivals, SUBSCRIPTIONS)).catch_up()


def stream_trial_to_annual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the table of trial-to-annual conversions."""
    tables, folder = _prepare_stream_io(spark, data_dir, output_dir, "trial_to_annual")
    table = subscriptions.trial_to_annual(tables.stream(SUBSCRIPTIONS), folder)
    return table.guarded(partial(tables.check_arrivals, SUBSCRIPTIONS)).catch_up()


def stream_plan_downgrades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bring the table of downgrades from pro monthly to basic monthly up to date."""
    tables, folder = _prepare_stream_io(spark, data_dir, output_dir, "plan_downgrades")
    table = subscriptions.plan_downgrades(tables.stream(SUBSCRIPTIONS), folder)
    return table.guarded(partial(tables.check_arrivals, SUBSCRIPTIONS)).catch_up()


def stream_account_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the account balances table."""
    tables, folder = _prepare_stream_io(spark, data_dir, output_dir, "account_balances")
    table = bank.account_balances(tables.stream(TRANSACTIONS), folder)
    return table.guarded(partial(tables.check_arrivals, TRANSACTIONS)).catch_up()


def stream_monthly_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the table of monthly active bank customers."""
    tables, folder = _prepare_stream_io(
        spark, data_dir, output_dir, "monthly_active_customers"
    )
    table = bank.monthly_active_customers(tables.stream(TRANSACTIONS), folder)
    return table.guarded(partial(tables.check_arrivals, TRANSACTIONS)).catch_up()
