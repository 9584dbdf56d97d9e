"""Output tables for the subscription service: payments, recognised revenue and plan periods."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import money_total
from tallyloom.operators.joins import broadcast_if_small, join_null_safe
from tallyloom.plans.outputs import reserve_output_dir, create_table
from tallyloom.sources import schemas
from tallyloom.sources.folders import Folder
from tallyloom.sources.sinks import AppendTable, UpsertTable
from tallyloom.sources.tables import Tables
from tallyloom.subscriptions import billing, history, recognition
from tallyloom.subscriptions.terms import REPORT_YEAR, get_year_bounds

_INPUTS = (schemas.SUBSCRIPTIONS, schemas.PLANS)
_LOG_SCHEMA = "customer_id bigint, plan_id bigint, start_date date"
_PAYMENT_SCHEMA = (
    "customer_id bigint, plan_id bigint, plan_name string, start_date date, "
    "amount decimal(13,2), payment_order bigint"
)


def payment_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Create the table ``payments_<year>`` from the plan change log and read it back."""
    tables = Tables(spark, data_dir)
    table_name = f"payments_{year}"
    output = reserve_output_dir(tables, output_dir, table_name, *_INPUTS)
    payments = billing.payment_schedule(
        tables.subscriptions, tables.plans, *get_year_bounds(year)
    )
    return create_table(output, table_name, payments)


def revenue_recognition_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write the monthly revenue recognition schedule and report recognised and deferred revenue.

    The schedule covers the year's payments and is written to ``revenue_schedule_<year>``. The
    report is computed from that table.
    """
    tables = Tables(spark, data_dir)
    table_name = f"revenue_schedule_{year}"
    output = reserve_output_dir(tables, output_dir, table_name, *_INPUTS)
    payments = billing.payment_schedule_with_counts(
        tables.subscriptions, tables.plans, *get_year_bounds(year)
    )
    schedule = create_table(
        output, table_name, recognition.recognition_schedule(payments)
    )
    return recognition.recognised_revenue(schedule)


def plan_periods_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the history table ``plan_periods``, one row per plan period, and read it back."""
    tables = Tables(spark, data_dir)
    table_name = "plan_periods"
    output = reserve_output_dir(tables, output_dir, table_name, *_INPUTS)
    return create_table(
        output, table_name, history.plan_periods(tables.subscriptions, tables.plans)
    )


class PaymentTable:
    """A year's payments, updated incrementally from batches of plan changes numbered from 0."""

    def __init__(
        self, folder: Folder, plans: DataFrame, year: int = REPORT_YEAR
    ) -> None:
        self._plans = plans
        self._period = get_year_bounds(year)
        self._log = AppendTable(folder / "plan_log", _LOG_SCHEMA)
        self._payments = UpsertTable(
            folder / "payments", _PAYMENT_SCHEMA, ["customer_id"]
        )

    def merge(self, delivery: int, changes: DataFrame) -> None:
        """Recompute and upsert payments for the customers in ``changes`` from their full history.

        Only changes dated within the year are applied. Other customers' payments are neither read
        nor rewritten, and replaying a batch is idempotent.
        """
        self._payments.check_order(delivery)
        self._log.append(
            delivery, changes.filter(F.col("start_date").between(*self._period))
        )
        plan_log = self._log.read(last=delivery)
        if self._log.batches(last=delivery - 1):
            changed_keys = (
                self._log.read(delivery, delivery).select("customer_id").distinct()
            )
            plan_log = join_null_safe(
                plan_log, broadcast_if_small(changed_keys), ["customer_id"], "semi"
            )
            # Include every changed key so the upsert also deletes customers left with no payments.
            updates = self._bill(plan_log).unionByName(
                changed_keys, allowMissingColumns=True
            )
        else:
            updates = self._bill(plan_log)
        self._payments.upsert(
            delivery, updates, keep=F.col("payment_order").isNotNull()
        )

    def _bill(self, plan_log: DataFrame) -> DataFrame:
        return billing.payment_schedule(plan_log, self._plans, *self._period)

    def read(self, delivery: float = math.inf) -> DataFrame:
        """Return the payments snapshot as of batch ``delivery``, defaulting to the latest."""
        return self._payments.read(delivery)

    def changes(self, delivery: int) -> DataFrame:
        """Return each customer's kept, removed and added payment counts and new total for a batch.

        Payments are diffed only for customers in batch ``delivery``. The rest are just aggregated.
        """
        join_keys = ["customer_id"]
        old_count = F.col("old")
        new_count = F.col("new")
        changed_keys = broadcast_if_small(
            self._payments.changed_keys(delivery).distinct()
        )
        previous = self.read(delivery - 1)
        upserted = self._payments.added_rows(delivery)
        diff = (
            join_null_safe(previous, changed_keys, join_keys, "semi")
            .withColumn("is_new", F.lit(False))
            .unionByName(upserted.withColumn("is_new", F.lit(True)))
            .groupBy(*upserted.columns)
            .agg(
                F.count_if(~F.col("is_new")).alias("old"),
                F.count_if("is_new").alias("new"),
            )
        )
        unchanged = join_null_safe(previous, changed_keys, join_keys, "anti")
        kept_count = F.least(old_count, new_count)
        return (
            diff.unionByName(unchanged.withColumns({"old": F.lit(1), "new": F.lit(1)}))
            .groupBy("customer_id")
            .agg(
                F.sum(kept_count).alias("rows_kept"),
                F.sum(old_count - kept_count).alias("rows_removed"),
                F.sum(new_count - kept_count).alias("rows_added"),
                money_total(F.col("amount") * new_count).alias("total_amount"),
            )
        )


def payment_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(REPORT_YEAR, 12, 1),
) -> DataFrame:
    """Build payments from changes dated before ``since``, merge the rest and return the diff."""
    tables = Tables(spark, data_dir)
    run_name = f"payment_refresh_{since}"
    output = reserve_output_dir(tables, output_dir, run_name, *_INPUTS)
    table = PaymentTable(output / run_name, tables.plans, since.year)
    start_date = F.col("start_date")
    table.merge(0, tables.subscriptions.filter(start_date < since))
    table.merge(
        1, tables.subscriptions.filter((start_date >= since) | start_date.isNull())
    )
    return table.changes(1)
