"""Jobs that write the bank's ledger, quarantine, statement and interest tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.bank import balances, interest
from tallyloom.bank.transactions import has_known_type
from tallyloom.functions.dates import month_start
from tallyloom.plans.outputs import reserve_output_dir, create_table
from tallyloom.sources import schemas
from tallyloom.sources.sinks import AppendTable
from tallyloom.sources.tables import Tables

ACCEPTED = "accepted"

_TRANSACTION_SCHEMA = (
    "customer_id bigint, txn_date date, txn_type string, txn_amount bigint"
)


def get_load_status() -> Column:
    """Return a transaction's first validation failure, or ``ACCEPTED`` if it is valid."""
    return (
        F.when(F.col("customer_id").isNull(), "missing_customer")
        .when(F.col("txn_date").isNull(), "missing_date")
        .when(F.col("txn_amount").isNull(), "missing_amount")
        .when(has_known_type(), ACCEPTED)
        .otherwise("unknown_type")
    )


def ledger_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, delivery: int = 0
) -> DataFrame:
    """Append valid transactions to ``ledger``, partitioned by month, and others to ``quarantine``.

    The load is idempotent per ``delivery`` number. Returns the row count and total amount of all
    stored data by status and month. Transactions arrive roughly in date order, so each task covers
    only a few months and writes them without a shuffle.
    """
    tables = Tables(spark, data_dir)
    output = reserve_output_dir(
        tables, output_dir, f"ledger_load_{delivery}", schemas.TRANSACTIONS
    )
    ledger = AppendTable(
        output / "ledger",
        f"{_TRANSACTION_SCHEMA}, month_start date",
        partition_by=["month_start"],
    )
    quarantine = AppendTable(
        output / "quarantine", f"{_TRANSACTION_SCHEMA}, status string"
    )

    txns_df = tables.transactions.withColumn("status", get_load_status())
    is_accepted = F.col("status") == ACCEPTED
    month = month_start("txn_date")
    ledger.append(
        delivery,
        txns_df.filter(is_accepted).drop("status").withColumn("month_start", month),
    )
    quarantine.append(delivery, txns_df.filter(~is_accepted))
    return (
        ledger.read()
        .withColumn("status", F.lit(ACCEPTED))
        .unionByName(quarantine.read().withColumn("month_start", month))
        .groupBy("status", "month_start")
        .agg(F.count("*").alias("row_count"), F.sum("txn_amount").alias("total_amount"))
    )


def account_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = 20_000_000,
) -> DataFrame:
    """Export all statement lines to ``statements``, sorted by customer and date across files."""
    tables = Tables(spark, data_dir)
    export_dir = (
        reserve_output_dir(tables, output_dir, "statements", schemas.TRANSACTIONS)
        / "statements"
    )
    if not export_dir.is_published():
        # Duplicate rows compress so well that one input split can hold them all. Salting by row
        # position in the file still lets several tasks sort and write them.
        txns_df = tables.transactions.withColumn(
            "place", F.shiftright("_metadata.row_index", 14)
        )
        export_dir.publish(balances.account_statements(txns_df, rows_per_file))
    return spark.read.parquet(export_dir.path)


def interest_posting_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    credit_rate: Decimal = interest.CREDIT_RATE,
    overdraft_rate: Decimal = interest.OVERDRAFT_RATE,
) -> DataFrame:
    """Write each account's month-end interest to ``interest_postings``, partitioned by month."""
    tables = Tables(spark, data_dir)
    table_name = "interest_postings"
    rates = {"credit_rate": credit_rate, "overdraft_rate": overdraft_rate}
    output = reserve_output_dir(
        tables, output_dir, table_name, schemas.TRANSACTIONS, **rates
    )
    postings_df = interest.monthly_interest(tables.transactions, **rates)
    return create_table(output, table_name, postings_df, partition_by=["month_start"])
