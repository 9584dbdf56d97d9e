"""Live tables over the transaction stream. Rows with a null customer or date are ignored."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.bank.balances import postings
from tallyloom.bank.transactions import has_multiple_deposits, is_active
from tallyloom.functions.dates import month_start
from tallyloom.sources.folders import Folder
from tallyloom.sources.sinks import UpsertTable
from tallyloom.streaming.live_table import LiveTable, store_updates


def account_balances(txns: DataFrame, folder: Folder) -> LiveTable:
    """Maintain each account's balance, transaction count and latest transaction date."""
    schema = "customer_id bigint, balance bigint, txn_count bigint, last_txn_date date"
    table = UpsertTable(folder / "balances", schema, ["customer_id"])
    balances = (
        postings(txns)
        .groupBy("customer_id")
        .agg(
            F.sum("signed_amount").alias("balance"),
            F.count("*").alias("txn_count"),
            F.max("txn_date").alias("last_txn_date"),
        )
    )
    return LiveTable(folder, balances, partial(store_updates, table), table.read)


def monthly_active_customers(txns: DataFrame, folder: Folder) -> LiveTable:
    """Maintain the number of customers that satisfy ``is_active`` in each calendar month.

    A new transaction can make an active customer inactive. When a batch updates a potentially
    active customer, that month is recounted from the stored active customers, reading only the
    affected months. A month with no remaining active customers is deleted.
    """
    key_cols = ["month_start", "customer_id"]
    active_table = UpsertTable(
        folder / "active_customers",
        "month_start date, customer_id bigint",
        key_cols,
        ["month_start"],
    )
    schema = "month_start date, customer_count bigint"
    table = UpsertTable(folder / "months", schema, ["month_start"])
    statuses = (
        postings(txns)
        .groupBy(month_start("txn_date").alias("month_start"), "customer_id")
        .agg(
            is_active().alias("is_active"),
            has_multiple_deposits().alias("may_be_active"),
        )
        .filter("may_be_active")
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        store_updates(active_table, batch_id, batch_df, keep=F.col("is_active"))
        changed_months = (
            active_table.changed_keys(batch_id).select("month_start").distinct()
        )
        epoch_days = [
            day
            for (day,) in changed_months.select(F.unix_date("month_start")).collect()
        ]
        counts = (
            active_table.read(
                batch_id, only=F.unix_date("month_start").isin(epoch_days)
            )
            .groupBy("month_start")
            .agg(F.count("*").alias("customer_count"))
        )
        updated_counts = changed_months.join(counts, "month_start", "left")
        table.upsert(batch_id, updated_counts, keep=F.col("customer_count").isNotNull())

    return LiveTable(folder, statuses, process_batch, table.read)
