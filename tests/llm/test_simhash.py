"""Tests for SimHash clustering and connected components against brute-force references."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyloom.llm import queries, simhash
from tallyloom.llm.components import connected_components
from tallyloom.llm.corpus import read_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_sample_dir

MASK = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius=3):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & MASK).bit_count() <= radius]


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        find_pairs_within_radius(fp for _, fp in fingerprints)
    )
    for doc_id, fp in fingerprints:
        member_ids = [
            n
            for n, other_fp in fingerprints
            if other_fp in components.get(fp, {fp}) and n is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def generate_fingerprint_chains(rng):
    """Generate fingerprint chains, flipping up to five bits per step so only some steps form edges."""
    fingerprints = {0, MASK}
    for fp in [0, MASK, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(12):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(fp)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "settings",
    [
        simhash.SimHashConfig(tile_size=7),
        simhash.SimHashConfig(tile_size=3, lane_size=20),
        simhash.SimHashConfig(radius=5, lane_size=1),
    ],
    ids=["one lane", "several lanes", "wide radius"],
)
def test_tiling_preserves_connected_components(spark, settings):
    fingerprints = generate_fingerprint_chains(Random(0))
    edges_df = simhash.find_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), settings
    )
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        find_pairs_within_radius(fingerprints.tolist(), settings.radius)
    )


def test_tile_pairs_are_pruned_when_popcount_difference_exceeds_radius(spark):
    fingerprints = [2**popcount - 1 for popcount in (1, 4, 5, 9)]
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    pairs_df = simhash.build_tile_pairs(
        fingerprints_df, simhash.SimHashConfig()
    ).select("left_ones", "ones")
    assert_rows(pairs_df, [(1, 1), (1, 4), (4, 4), (4, 5), (5, 5), (9, 9)])


def test_dense_cluster_yields_one_edge_per_non_root_fingerprint():
    fingerprints = np.array([1 << a | 1 << b for a, b in combinations(range(50), 2)])
    roots, members = simhash.find_spanning_edges(fingerprints, fingerprints, 3)
    assert set(roots) == {3} and sorted(members) == sorted(fingerprints)[1:]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(900, n) for n in range(100, 400)]
    edges = [*chain, *star, (-1, -2), (-2, -1)]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, (7000, 7000))), names=["a", "b"])
    )
    components = defaultdict(set)
    for node, root in connected_components(edges_df).collect():
        components[root].add(node)
    assert {
        node: members for members in components.values() for node in members
    } == find_connected_components(edges)
    assert all(root in members for root, members in components.items())


def test_edge_case_and_near_duplicate_clusters_match_brute_force(spark):
    words = generate_text(Random(1), 1500).split()
    near_duplicates = [
        (100 + n, " ".join([*words[:n], "EDIT", *words[n + 1 :]])) for n in range(25)
    ]
    rows = [
        row for row in make_edge_case_rows() if len(row[1] or "") < 99_999
    ] + near_duplicates
    result = simhash.find_near_duplicates(make_documents_df(spark, rows, 3)).collect()
    assert_rows(
        [(doc_id, fp & MASK, cluster_id) for doc_id, fp, cluster_id in result],
        reference_clusters(rows),
    )
    assert len({fp for _, fp, cluster_id in result if cluster_id == 100}) > 5


def test_deduplicate_keeps_one_unmodified_row_per_cluster(spark):
    df = make_edge_case_documents_df(spark)
    deduplicated_df = simhash.deduplicate(df)
    assert deduplicated_df.columns == df.columns
    expected = {
        row
        for row in make_edge_case_rows()
        if row[0] not in (2, 3, 6) and row != (None, None)
    }
    assert_rows(
        deduplicated_df.select("doc_id", "text", "member"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_clusters(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark):
    rows = (
        read_documents(spark, get_sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for doc_id, fp, cluster_id in reference_clusters(rows)
    ]
    assert_rows(
        queries.near_duplicate_groups(spark, get_sample_dir("sf0.001")), expected
    )
