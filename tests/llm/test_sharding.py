"""Tests for shard balance, slot map versioning and data movement during rebalancing."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest

from tallyloom.llm import queries, sharding
from tallyloom.llm.corpus import read_documents
from tallyloom.sources.folders import Folder, OutputConflictError
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
)
from tests.support import assert_rows, get_sample_dir


@pytest.fixture
def store(spark, tmp_path):
    return sharding.SlotMapStore(Folder(spark, tmp_path / "maps"))


def compute_shard_loads(weights, owners):
    loads = Counter()
    for weight, owner in zip(weights, owners):
        loads[owner] += weight
    return loads


def assert_contiguous_positions(shards_and_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shards_and_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("shards", [8, 11, 20])
def test_resharding_keeps_data_movement_near_minimum(shards):
    weights = Random(0).choices(range(50, 150), k=4096)
    old_owners = sharding.balance_slot_owners(weights, [-1] * 4096, 10, 0.01)
    new_owners = sharding.balance_slot_owners(weights, old_owners, shards, 0.01)
    loads = compute_shard_loads(weights, new_owners)
    assert sorted(loads) == list(range(shards))
    assert max(loads.values()) - min(loads.values()) <= 0.01 * sum(weights) / shards
    moved_weight = sum(
        weight
        for weight, old, new in zip(weights, old_owners, new_owners)
        if old != new
    )
    assert moved_weight / sum(weights) <= 1.05 * abs(shards - 10) / max(shards, 10)


def test_store_adds_versions_only_on_change_and_preserves_history(spark, store):
    df = make_documents_df(spark, [(n, f"{n} " * (n % 50)) for n in range(2000)], 3)
    first_map = sharding.rebalance(df, store, shards=4, slots=512)
    assert sharding.rebalance(df, store, shards=4) == first_map
    second_map = sharding.rebalance(df, store, shards=5)
    assert store.versions() == [1, 2] and (store.load(1), store.latest()) == (
        first_map,
        second_map,
    )
    assert {
        new for old, new in zip(first_map.owners, second_map.owners) if old != new
    } == {4}
    with pytest.raises(OutputConflictError):
        store.save(replace(second_map, version=1))


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, store):
    texts = ["the hot text" if n % 3 == 0 else f"text {n // 6:07}" for n in range(6000)]
    df = make_documents_df(spark, enumerate(texts), 3)
    assigned_rows = sharding.assign_shards(
        df, sharding.rebalance(df, store, shards=10)
    ).collect()
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assigned_rows}
    )
    assert shards_per_text.pop("the hot text") == 10 and set(
        shards_per_text.values()
    ) == {1}
    assert max(Counter(row.shard for row in assigned_rows).values()) <= 606


def test_all_edge_case_rows_are_assigned_numbered_and_written(spark, store, tmp_path):
    df = make_edge_case_documents_df(spark)
    slot_map = sharding.rebalance(df, store, shards=3)
    numbered_rows = sharding.add_shard_positions(
        sharding.assign_shards(df, slot_map), 3
    ).collect()
    assert_contiguous_positions((row.shard, row.position) for row in numbered_rows)
    assert_rows([row[:2] for row in numbered_rows], make_edge_case_rows())
    sharding.write_shards(df, slot_map, Folder(spark, tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard", "size"
    )
    assert_rows(
        written_df, [(row.doc_id, row.text, row.shard, "mine") for row in numbered_rows]
    )


def test_empty_corpus_distributes_slots_evenly(spark, store):
    empty_df = make_documents_df(spark, [])
    slot_map = sharding.rebalance(empty_df, store, shards=4, slots=64)
    assert set(Counter(slot_map.owners).values()) == {16}
    assert (
        sharding.add_shard_positions(
            sharding.assign_shards(empty_df, slot_map), 4
        ).collect()
        == []
    )


def test_sample_manifest_is_complete_and_balanced(spark):
    manifest = queries.shard_manifest(spark, get_sample_dir("sf0.01")).collect()
    documents = (
        read_documents(spark, get_sample_dir("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert_rows([row[:3] for row in manifest], expected)
    assert_contiguous_positions((row.shard, row.slot) for row in manifest)
    loads = compute_shard_loads(
        [row.size for row in manifest], [row.shard for row in manifest]
    )
    assert sorted(loads) == list(range(40)) and max(loads.values()) < 1.02 * min(
        loads.values()
    )
