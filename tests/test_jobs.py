"""Tests for batch job outputs, recovery after interruption, and idempotent reruns."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom import cli
from tallyloom.catalog import JOBS, QUERIES
from tallyloom.definitions import load_definition
from tallyloom.operators import joins
from tallyloom.operators.skew import ROWS_PER_KEY_SETTING, ROWS_PER_TASK_SETTING
from tallyloom.plans import ledger, payments, reports
from tallyloom.sources.folders import Folder, OutputConflictError
from tallyloom.sources.schemas import SchemaError
from tallyloom.sources.tables import Tables
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    assert_rows,
    configured,
    append_input_file,
    corrupt_column,
    run_sql,
    get_parquet_mtimes,
    write_tables,
)

# These share the declared types' physical Parquet types, so without schema validation Spark
# would read them as 10000 and the year 57276.
DECIMAL_AMOUNT = pa.array([Decimal("100.00")], pa.decimal128(12, 2))
INTEGER_DATE = pa.array([20200205], pa.int32())


def test_interrupted_report_resumes_and_keeps_completed_outputs(
    spark, odd_dir, tmp_path, stop_at
):
    stop_at("closing_balances")
    with pytest.raises(InterruptedError):
        reports.bank_report_job(spark, odd_dir, str(tmp_path))
    completed_mtimes = get_parquet_mtimes(tmp_path)
    assert completed_mtimes and not (tmp_path / "closing_balances").exists()

    counts = reports.bank_report_job(spark, odd_dir, str(tmp_path))
    assert_matches_reference_sql(counts, "bank_report_job", odd_dir)
    assert completed_mtimes.items() < get_parquet_mtimes(tmp_path).items()
    for name in (query.__name__ for query in reports.BANK_RESULTS):
        assert_matches_reference_sql(
            spark.read.parquet(str(tmp_path / name)), name, odd_dir
        )


def test_rerun_skips_writes_but_registers_views(spark, odd_dir, tmp_path):
    first_run = reports.retail_report_job(spark, odd_dir, str(tmp_path)).collect()
    mtimes = get_parquet_mtimes(tmp_path)
    session = spark.newSession()
    assert_rows(reports.retail_report_job(session, odd_dir, str(tmp_path)), first_run)
    assert get_parquet_mtimes(tmp_path) == mtimes
    assert_matches_reference_sql(
        session.table("ordered_sales"), "ranked_sales_view", odd_dir
    )
    assert_matches_reference_sql(
        session.table("popular_dish"), "ranked_products_view", odd_dir
    )
    assert_matches_reference_sql(
        session.table("points"), "product_points_view", odd_dir
    )


def test_rerun_does_not_append_to_payments_table(spark, odd_dir, tmp_path):
    for _ in range(2):
        payments.payment_schedule(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "payments_2020").is_dir()
    assert_matches_reference_sql(
        spark.sql("SELECT * FROM payments_2020"), "payment_schedule", odd_dir
    )


def test_changed_inputs_raise_output_conflict(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {})
    output_dir = str(tmp_path / "out")
    payments.plan_periods_table(spark, data_dir, output_dir)
    append_input_file(tmp_path / "in", "subscriptions", [(1, 1, "2020-01-01")])
    with pytest.raises(OutputConflictError, match="other inputs"):
        payments.plan_periods_table(spark, data_dir, output_dir)


def test_invalid_schema_fails_report_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {})
    regions = make_arrow_table("regions", []).drop_columns("region_name")
    pq.write_table(regions, tmp_path / "in" / "regions.parquet" / "part-000.parquet")
    with pytest.raises(SchemaError):
        reports.bank_report_job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("name", "table", "column", "values"),
    [
        ("ledger_load", "customer_transactions", "txn_amount", DECIMAL_AMOUNT),
        ("bank_report_job", "customer_transactions", "txn_amount", DECIMAL_AMOUNT),
        (
            "stream_account_balances",
            "customer_transactions",
            "txn_amount",
            DECIMAL_AMOUNT,
        ),
        ("retail_report_job", "menu_sales", "order_date", INTEGER_DATE),
        ("subscription_report_job", "subscriptions", "start_date", INTEGER_DATE),
        ("input_quality_report", "menu", "product_id", None),
    ],
)
def test_schema_drift_in_later_file_fails_job_before_writing(
    spark, tmp_path, name, table, column, values
):
    data_dir = write_tables(tmp_path / "in", {})
    corrupt_column(
        append_input_file(
            tmp_path / "in", table, make_edge_case_tables(seed=1)[table][:1]
        ),
        column,
        values,
    )
    with pytest.raises(SchemaError, match=f"{column} is .*part-001"):
        QUERIES[name](
            spark, data_dir, *([str(tmp_path / "out")] if name in JOBS else [])
        )
    assert not (tmp_path / "out").exists()


def test_merging_batches_with_out_of_order_dates_matches_full_schedule(
    spark, odd_dir, tmp_path, stop_at
):
    tables = Tables(spark, odd_dir)
    batches = [
        spark.read.parquet(path) for path in sorted(tables.subscriptions.inputFiles())
    ]
    table = payments.PaymentTable(Folder(spark, tmp_path), tables.plans)
    table.merge(0, batches[0])
    stop_at("payments/changes/batch=1")
    with pytest.raises(InterruptedError):
        table.merge(1, batches[1])
    for batch_id in (1, 2, 1):
        table.merge(batch_id, batches[batch_id])
    assert_matches_reference_sql(table.read(), "payment_schedule", odd_dir)


def test_ledger_load_partitions_by_month_and_is_idempotent(
    spark, odd_dir, tmp_path, stop_at
):
    stop_at("quarantine/batch=0")
    with pytest.raises(InterruptedError):
        ledger.ledger_load(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        summary = ledger.ledger_load(spark, odd_dir, str(tmp_path))
        assert_matches_reference_sql(summary, "ledger_load", odd_dir)
    assert (tmp_path / "ledger" / "batch=0" / "month_start=2020-02-01").is_dir()

    columns, input_rows = run_sql(odd_dir, "FROM customer_transactions")
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows(
        ledger_df.select(*columns).union(quarantine_df.select(*columns)), input_rows
    )

    next_batch = {
        "customer_transactions": make_edge_case_tables(seed=2)["customer_transactions"][
            :50
        ]
    }
    second_dir = write_tables(tmp_path / "in", next_batch)
    summary = ledger.ledger_load(spark, second_dir, str(tmp_path), delivery=1)
    assert summary.agg(F.sum("row_count")).first()[0] == len(input_rows) + 50


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_statements_are_sorted_across_exported_files(
    spark, odd_dir, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "LARGEST_GROUPS", 20)
    with configured(spark, {ROWS_PER_KEY_SETTING: 25}):
        ledger.account_statements(spark, odd_dir, str(tmp_path), rows_per_file=100)
    files = sorted(get_parquet_mtimes(tmp_path))
    rows = [
        tuple(row.values()) for path in files for row in pq.read_table(path).to_pylist()
    ]
    assert len(files) > 10
    assert [row[:2] for row in rows] == sorted(row[:2] for row in rows)
    assert_rows(rows, run_sql(odd_dir, load_definition("account_statements"))[1])


def test_cli_writes_output_and_refuses_to_overwrite(spark, odd_dir, tmp_path, capsys):
    args = [
        "transaction_summary",
        "--input",
        odd_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(args)
    assert "withdrawal" in capsys.readouterr().out
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_reference_sql(output_df, "transaction_summary", odd_dir)
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(args)


def test_cli_passes_typed_parameters(spark, odd_dir, tmp_path):
    args = ["payment_schedule", "--input", odd_dir, "--output", str(tmp_path), "--set"]
    cli.main([*args, "year=2019"])
    output_df = spark.read.parquet(str(tmp_path / "payments_2019"))
    assert {row.start_date.year for row in output_df.collect()} == {2019}
    for invalid_param in ("year=last", "month=3"):
        with pytest.raises(SystemExit):
            cli.main([*args, invalid_param])


def test_reports_accept_year_customers_and_cutoff_overrides(spark, odd_dir, tmp_path):
    io_args = ["--input", odd_dir, "--output", str(tmp_path)]
    cli.main(
        [
            "subscription_report_job",
            *io_args,
            "--set",
            "year=2021",
            "--set",
            "customers=5,6",
        ]
    )
    cli.main(["retail_report_job", *io_args, "--set", "cutoff=2020-06-30"])
    for name in (
        "plan_events_after_year",
        "plan_mix_as_of",
        "annual_upgrades",
        "plan_downgrades",
    ):
        next_year_sql = (
            load_definition(name).replace("2021", "2022").replace("2020", "2021")
        )
        expected = run_sql(odd_dir, next_year_sql)[1]
        assert expected != run_sql(odd_dir, load_definition(name))[1]
        assert_rows(spark.read.parquet(str(tmp_path / name)), expected)
    expected = run_sql(
        odd_dir, load_definition("promo_points").replace("2021-01-31", "2020-06-30")
    )[1]
    assert_rows(spark.read.parquet(str(tmp_path / "promo_points")), expected)
    journeys = spark.read.parquet(str(tmp_path / "customer_journeys")).collect()
    assert {row.customer_id for row in journeys} == {5, 6} and (
        tmp_path / "payments_2021"
    ).is_dir()
    with pytest.raises(SystemExit, match="other inputs"):
        cli.main(["subscription_report_job", *io_args])


def test_cli_help_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "grew by more than 5%." in capsys.readouterr().out
