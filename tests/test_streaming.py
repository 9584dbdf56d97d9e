"""Tests for streaming tables across micro-batch boundaries, restarts and mid-batch failures."""

import os
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.catalog import JOBS
from tallyloom.sources import schemas
from tallyloom.sources.folders import Folder
from tallyloom.sources.sinks import AppendTable
from tallyloom.sources.tables import Tables
from tallyloom.streaming import bank, partials, queries
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    append_input_file,
    corrupt_column,
    write_tables,
)

# Job name -> (source table, first sink written in each micro-batch).
STREAMS = {
    "stream_member_points": (schemas.SALES, "points/changes"),
    "stream_daily_sales": (schemas.SALES, "days/changes"),
    "stream_current_plan": (schemas.SUBSCRIPTIONS, "current_plan/changes"),
    "stream_trial_to_annual": (schemas.SUBSCRIPTIONS, "conversions"),
    "stream_plan_downgrades": (schemas.SUBSCRIPTIONS, "downgrades/changes"),
    "stream_account_balances": (schemas.TRANSACTIONS, "balances/changes"),
    "stream_monthly_active_customers": (
        schemas.TRANSACTIONS,
        "active_customers/changes",
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_result_after_out_of_order_input_and_mid_batch_failure(
    spark, tmp_path, stop_at, name
):
    source, first_sink = STREAMS[name]
    tables = make_edge_case_tables(seed=7)
    data_dir = tmp_path / "in"
    rows = tables[source]

    def run_job():
        return JOBS[name](spark, str(data_dir), str(tmp_path / "out"))

    write_tables(data_dir, tables | {source: rows[0::3]})
    run_job()
    append_input_file(data_dir, source, rows[1::3])
    stop_at(f"{first_sink}/batch=1", after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job()
    append_input_file(data_dir, source, rows[2::3])
    assert_matches_reference_sql(run_job(), name, data_dir)


def test_late_rows_retract_downgrades(spark, tmp_path):
    changes = [(2, "2020-01-01"), (1, "2020-03-01")]
    rows = [(customer, *change) for customer in (1, 2, 3) for change in changes]
    data_dir = write_tables(tmp_path / "in", {"subscriptions": rows})
    output_dir = str(tmp_path / "out")
    assert queries.stream_plan_downgrades(spark, data_dir, output_dir).count() == 3
    append_input_file(
        tmp_path / "in", "subscriptions", [(1, 4, "2020-02-01"), (2, 9, "2020-03-01")]
    )
    result = queries.stream_plan_downgrades(spark, data_dir, output_dir)
    assert_rows(result, [(3, "2020-03-01", "2020-01-01", 60)])


def test_running_stream_deletes_month_when_no_active_customers_remain(spark, tmp_path):
    txns = [
        (1, "2020-05-01", txn_type, 1)
        for txn_type in ("deposit", "deposit", "purchase")
    ]
    tables = Tables(spark, write_tables(tmp_path / "in", {schemas.TRANSACTIONS: txns}))
    stream = tables.stream(schemas.TRANSACTIONS)
    table = bank.monthly_active_customers(stream, Folder(spark, tmp_path / "out"))
    query = table.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(table.read(), [("2020-05-01", 1)])
        append_input_file(tmp_path / "in", schemas.TRANSACTIONS, txns[-1:])
        query.processAllAvailable()
        assert_rows(table.read(), [])
    finally:
        query.stop()


def test_processes_file_with_old_modification_time(spark, tmp_path):
    deposit = [(1, "2020-05-01", "deposit", 5)]
    data_dir = write_tables(tmp_path / "in", {schemas.TRANSACTIONS: deposit})
    queries.stream_account_balances(spark, data_dir, str(tmp_path / "out"))
    os.utime(append_input_file(tmp_path / "in", schemas.TRANSACTIONS, deposit), (0, 0))
    result = queries.stream_account_balances(spark, data_dir, str(tmp_path / "out"))
    assert_rows(result, [(1, 10, 2, "2020-05-01")])


def test_backlog_is_split_into_batches_and_not_reprocessed(spark, odd_dir, tmp_path):
    stream = Tables(spark, odd_dir).stream(schemas.TRANSACTIONS, batch_bytes=1)
    table = bank.account_balances(stream, Folder(spark, tmp_path))
    table.catch_up()
    assert_matches_reference_sql(table.catch_up(), "stream_account_balances", odd_dir)
    assert len(list((tmp_path / "balances" / "changes").iterdir())) == 3


def test_invalid_file_fails_stream_and_is_processed_once_after_repair(spark, tmp_path):
    deposit = [(1, "2020-05-01", "deposit", 100)]
    source = schemas.TRANSACTIONS
    tables = Tables(spark, write_tables(tmp_path / "in", {source: deposit}))
    table = bank.account_balances(
        tables.stream(source), Folder(spark, tmp_path / "out")
    )
    table = table.guarded(partial(tables.check_arrivals, source))
    table.catch_up()
    new_file = append_input_file(tmp_path / "in", source, deposit)
    original_bytes = new_file.read_bytes()
    corrupt_column(new_file, "txn_amount")
    with pytest.raises(StreamingQueryException, match="txn_amount is missing"):
        table.catch_up()
    assert table.read().first().balance == 100
    new_file.write_bytes(original_bytes)
    assert table.catch_up().first().balance == 200


@pytest.mark.parametrize(
    "name", ["stream_member_points", "stream_daily_sales", "stream_trial_to_annual"]
)
def test_micro_batch_does_not_read_existing_sink_files(
    spark, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables(seed=3)
    source = STREAMS[name][0]
    run_job = partial(
        JOBS[name], spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
    )
    run_job()
    append_input_file(tmp_path / "in", source, tables[source][:40])
    original_read = AppendTable.read_numbered
    active_streams_on_read = []

    def read_spy(*args):
        active_streams_on_read.extend(spark.streams.active)
        return original_read(*args)

    monkeypatch.setattr(AppendTable, "read_numbered", read_spy)
    assert_matches_reference_sql(run_job(), name, tmp_path / "in")
    assert active_streams_on_read == []


def test_late_rows_reprocess_only_affected_month_partitions(spark, tmp_path):
    def make_txns(customer, month):
        txn_types = ("deposit", "deposit", "purchase")
        return [
            (customer, f"2020-{month:02}-09", txn_type, 1) for txn_type in txn_types
        ]

    txns = make_txns(1, 1) + make_txns(1, 2) + make_txns(1, 3)
    data_dir = write_tables(tmp_path / "in", {schemas.TRANSACTIONS: txns})
    queries.stream_monthly_active_customers(spark, data_dir, str(tmp_path / "out"))
    # Deliberately corrupt the February partition so that any read of it fails.
    (february_file,) = (tmp_path / "out").glob("**/month_start=2020-02-01/*.parquet")
    february_file.write_bytes(b"unreadable")
    append_input_file(
        tmp_path / "in", schemas.TRANSACTIONS, make_txns(2, 1) + make_txns(2, 3)
    )
    result = queries.stream_monthly_active_customers(
        spark, data_dir, str(tmp_path / "out")
    )
    assert_rows(result, [("2020-01-01", 2), ("2020-02-01", 1), ("2020-03-01", 2)])


def test_partial_sums_emits_one_row_per_task_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(partials, "_ROWS_HELD", 10_000)
    monkeypatch.setattr(partials, "_GROUPS_KEPT", 10)
    skewed_df = spark.range(0, 90_000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "2L AS v"
    )
    result = partials.partial_sums(skewed_df, ["k"], ["v"]).collect()
    assert Counter(row[1:] for row in result) == {(15_000, 30_000): 2, (1, 2): 60_000}
