"""Tests for input table reads and exactly-once writes."""

from contextlib import suppress
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.operators import joins
from tallyloom.retail import queries as retail
from tallyloom.sources import footers, scratch
from tallyloom.sources.folders import Folder, OutputConflictError
from tallyloom.sources.schemas import SchemaError
from tallyloom.sources.sinks import AppendTable, CompactedTable, UpsertTable
from tallyloom.sources.tables import Tables
from tallyloom.streaming import queries as streaming
from tallyloom.subscriptions import queries as subscriptions
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    configured,
    append_input_file,
    corrupt_column,
    get_physical_plan,
    get_sample_dir,
)


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"product_id": ["1"], "price": [1.5]}), tmp_path / "menu.parquet"
    )
    message = (
        "product_id is string, not bigint; product_name is missing; price is double"
    )
    with pytest.raises(SchemaError, match=message):
        Tables(spark, tmp_path).read("menu")


def test_ignores_extra_columns_and_revalidates_rewritten_file(spark, tmp_path):
    path = tmp_path / "regions.parquet"
    pq.write_table(
        pa.table({"note": ["x"], "region_name": ["north"], "region_id": [1]}), path
    )
    assert Tables(spark, tmp_path).regions.collect() == [(1, "north")]
    pq.write_table(pa.table({"region_id": [1]}), path)
    with pytest.raises(SchemaError, match="region_name is missing"):
        Tables(spark, tmp_path).stream("regions")


def test_file_validation_accepts_all_null_column_but_rejects_missing_column(
    spark, tmp_path
):
    data_dir = tmp_path / "with space"
    append_input_file(data_dir, "members", [(1, "2020-01-01")])
    second_file = append_input_file(data_dir, "members", [(2, None)])
    Tables(spark, data_dir).check_every_file("members")
    pq.write_table(pa.table({"customer_id": [2]}), second_file)
    with pytest.raises(SchemaError, match="join_date is missing in .*part-001"):
        Tables(spark, data_dir).check_every_file("members")


def test_file_validation_reads_only_parquet_footers(spark, tmp_path):
    files = [
        append_input_file(tmp_path, "members", [(n, "2020-01-01")]) for n in range(5)
    ]
    pq.write_table(pq.read_table(files[1]).append_column("note", [["x"]]), files[1])
    corrupt_column(files[3], "join_date", pa.array([20200101], pa.int32()))
    for path in files:
        # Deliberately corrupt the first data page, leaving the footer intact.
        content = path.read_bytes()
        path.write_bytes(content[:4] + bytes(40) + content[44:])
    uris = [path.as_uri() for path in files]
    assert (
        footers.sample_file_per_schema(spark, uris, ["customer_id", "join_date"])
        == uris[::3]
    )
    with pytest.raises(SchemaError, match="join_date is int, not date in .*part-003"):
        Tables(spark, tmp_path).check_every_file("members")


def test_file_validation_supports_spark_only_filesystems(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.footers.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    files = [
        append_input_file(tmp_path, "members", [(n, "2020-01-01")]) for n in range(3)
    ]
    Tables(spark, "viewfs://footers/in").check_every_file("members")
    corrupt_column(files[2], "join_date")
    with pytest.raises(SchemaError, match="join_date is missing in .*part-002"):
        Tables(spark, "viewfs://footers/in").check_every_file("members")


def test_stream_accepts_empty_source_directory(spark, tmp_path):
    (tmp_path / "menu_sales.parquet").mkdir()
    assert Tables(spark, tmp_path).stream("menu_sales").isStreaming


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table members"):
        Tables(spark, tmp_path).read("members")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            subscriptions.annual_upgrades(spark, get_sample_dir("sf0.001"))
        )
    assert (
        "EqualTo(plan_id,3)" in plan
        and "LessThanOrEqual(start_date,2020-12-31)" in plan
    )
    top_products_plan = get_physical_plan(
        retail.top_products(spark, get_sample_dir("sf0.001"))
    )
    assert "ReadSchema: struct<product_id:bigint>" in top_products_plan


def test_date_partitioned_table_supports_partition_pruning_and_streaming(
    spark, odd_dir, tmp_path
):
    subs = Tables(spark, odd_dir).subscriptions
    subs.coalesce(1).write.partitionBy("start_date").parquet(
        f"{tmp_path}/subscriptions.parquet"
    )
    Tables(spark, tmp_path).check_every_file("subscriptions")
    upgrades = subscriptions.annual_upgrades(spark, str(tmp_path))
    assert "PartitionFilters: [isnotnull(start_date" in get_physical_plan(upgrades)
    assert_matches_reference_sql(upgrades, "annual_upgrades", odd_dir)
    downgrades = streaming.stream_plan_downgrades(spark, str(tmp_path))
    assert_matches_reference_sql(downgrades, "stream_plan_downgrades", odd_dir)


def test_menu_is_broadcast_only_within_size_threshold(spark, odd_dir, monkeypatch):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in get_physical_plan(
            retail.customer_spend(spark, odd_dir)
        )
        monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 100)
        shuffle_join_df = retail.customer_spend(spark, odd_dir)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert_matches_reference_sql(shuffle_join_df, "customer_spend", odd_dir)


def test_store_does_not_overwrite_published_folder(spark, tmp_path):
    folder = Folder(spark, tmp_path) / "result"
    assert folder.store(spark.range(3)).count() == 3
    assert folder.store(spark.range(5)).count() == 3


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        (Folder(spark, tmp_path) / "result").publish(failing_df)
    assert not list(tmp_path.glob("result*"))


def test_publish_raises_on_conflict_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(OutputConflictError):
        Folder(spark, tmp_path).publish(spark.range(3))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_append_table_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path), "id bigint")
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 10):
        table.append(batch_id, spark.range(batch_id, batch_id + 2))
    assert_rows(table.read(), [(0,), (1,), (1,), (2,), (10,), (11,)])
    assert_rows(table.read(1, 9), [(1,), (2,)])
    assert spark.read.parquet(str(tmp_path)).count() == 6


def test_compacted_table_reads_from_largest_compacted_runs(spark, tmp_path, stop_at):
    table = CompactedTable(Folder(spark, tmp_path), "id bigint", fan_in=2)
    stop_at("_runs_2/batch=3")
    for batch_id in range(7):
        with suppress(InterruptedError):
            table.append(batch_id, spark.range(batch_id, batch_id + 1))
        assert_rows(table.read(), [(n,) for n in range(batch_id + 1)])
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    batch_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert batch_dirs == {"batch=3", "batch=5", "batch=6"}
    assert spark.read.parquet(str(tmp_path)).count() == 7


def test_temporary_table_preserves_order_and_is_deleted_on_exit(spark):
    with scratch.temporary_table(spark.range(0, 50, 1, 12), "numbers") as files:
        batches = [
            batch["id"].to_pylist() for batch in scratch.read_record_batches(files, 3)
        ]
    assert sum(batches, []) == list(range(50)) and max(map(len, batches)) == 3
    assert not Folder(spark, files[0].rpartition("/")[0]).exists()


def test_upsert_table_matches_reference_dict_across_deletes_and_snapshots(
    spark, tmp_path
):
    table = UpsertTable(
        Folder(spark, tmp_path), "k bigint, v bigint", ["k"], snapshot_every=3
    )
    rng, state, expected_by_batch = Random(3), {}, []
    for batch_id in range(7):
        keys = rng.sample([None, 1, 2, 3, 4], 3)
        changes = {
            key: rng.choices(range(1, 4), k=rng.choice([0, 1, 2])) for key in keys
        }
        rows = [
            {"k": key, "v": v} for key, values in changes.items() for v in values or [0]
        ]
        table.upsert(
            batch_id, spark.createDataFrame(pa.Table.from_pylist(rows)), F.col("v") > 0
        )
        state |= changes
        expected_by_batch.append(
            [(key, v) for key, values in state.items() for v in values]
        )
    for batch_id, expected in enumerate(expected_by_batch):
        assert_rows(table.read(batch_id), expected)
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=5",
        "batch=6",
    }


def test_upsert_table_rejects_out_of_order_batch(spark, tmp_path):
    table = UpsertTable(Folder(spark, tmp_path), "id bigint", ["id"])
    table.upsert(2, spark.range(1))
    with pytest.raises(ValueError, match="a later one"):
        table.upsert(1, spark.range(1))


def test_run_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    conf = {"spark.checkpoint.dir": f"{tmp_path}/"}
    session = SimpleNamespace(conf=conf, sparkContext=spark.sparkContext)
    assert scratch.new_run_dir(session, "job").startswith(f"{tmp_path}/job-")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
