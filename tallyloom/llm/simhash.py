"""SimHash near-duplicate detection with exact, tiled fingerprint comparison.

Distinct fingerprints are grouped into tiles by population count (popcount). Fingerprints whose
popcounts differ by more than the Hamming radius cannot match, so those tile pairs are never
generated. The remaining pairs are compared exhaustively using XOR and popcount.

That alone is quadratic in the corpus size, so a large corpus is first split into LSH buckets
("lanes") that are tiled independently. Two matching fingerprints must agree on at least one of
``radius + 1`` disjoint bit bands. Each value of each band defines a lane, and the bands widen as the
corpus grows to keep lane sizes stable. Banding introduces no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.llm.components import connected_components
from tallyloom.llm.corpus import doc_id, utf8_text
from tallyloom.llm.hot_keys import join_skewed
from tallyloom.sources.scratch import checkpoint_to_shared_dir

BITS = 64
SEED = 42
# Tile rows compared per block, small enough for the XOR results to fit in the CPU cache.
_BLOCK_SIZE = 32


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per ``shingle``, and the maximum Hamming distance ``radius``.

    ``tile_size`` and ``lane_size`` are fingerprint counts. They affect performance, not results.
    """

    shingle: int = 3
    radius: int = 3
    tile_size: int = 2048
    lane_size: int = 32_768

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"shingle must be positive and radius between 0 and {BITS - 1}"
            )


def compute_fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    ``shingle_size`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id in the row's connected component. Texts with no words are
    matched like any other. Rows with a null id are matched too, but never supply the component id:
    a component containing only such rows has a null ``component_id``. Rows that share an id are
    matched independently on their own text.
    """
    members, components = _group_by_component(documents, config)
    component_id = F.col("first.doc_id").alias("component_id")
    labelled_members = join_skewed(members, components.drop("member"), "fingerprint")
    return labelled_members.select("member.doc_id", "fingerprint", component_id)


def deduplicate(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate cluster, choosing the smallest id."""
    _, components = _group_by_component(documents, config)
    representatives = components.filter(F.col("member") == F.col("first")).select(
        "member"
    )
    rows = documents.select(_member_key(), F.struct("*").alias("row")).dropDuplicates(
        ["member"]
    )
    return rows.join(representatives, "member", "semi").select("row.*")


def _member_key() -> Column:
    """Return a composite key that identifies a document and sorts by id with nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        doc_id(),
        F.xxhash64("text").alias("digest"),
    ).alias("member")


def _group_by_component(
    documents: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a per-fingerprint component lookup.

    In the lookup, ``member`` is the smallest member key with that fingerprint and ``first`` is the
    smallest member key in its connected component.
    """
    shingle_size = config.shingle

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_size) for text in texts],
            pa.int64(),
        )

    members = checkpoint_to_shared_dir(
        documents.select(_member_key(), simhash(utf8_text()).alias("fingerprint"))
    )
    nodes = checkpoint_to_shared_dir(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = connected_components(find_edges(nodes.select("fingerprint"), config))
    nodes_with_roots = checkpoint_to_shared_dir(
        nodes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    )
    connected_nodes = nodes_with_roots.filter(F.col("root").isNotNull())
    representatives = connected_nodes.groupBy("root").agg(
        F.min("member").alias("first")
    )
    singletons = nodes_with_roots.filter(F.col("root").isNull()).withColumn(
        "first", F.col("member")
    )
    return members, join_skewed(connected_nodes, representatives, "root").unionByName(
        singletons
    ).drop("root")


def find_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) that preserve connectivity among the distinct ``fingerprints``.

    Each tile pair emits a spanning forest of its matches, so the output for a dense cluster of
    near duplicates grows with the number of fingerprints rather than the number of pairs.
    """
    radius = config.radius

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                src, dst = find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                yield pa.record_batch({"a": src, "b": dst})

    tile_pairs = build_tile_pairs(fingerprints, config).select("left", "right")
    return tile_pairs.mapInArrow(compare_tiles, "a long, b long")


def build_tile_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Pair tiles (``left``, ``right``) in each lane whose popcounts differ by at most the radius."""
    band_keys = _band_keys(fingerprints.count(), config)
    banded_fingerprints = fingerprints.select(
        "fingerprint",
        F.explode(band_keys).alias("lane"),
        F.bit_count("fingerprint").alias("ones"),
    )
    num_tiles = F.ceil(F.count("*") / config.tile_size).alias("tiles")
    tile_counts = checkpoint_to_shared_dir(
        banded_fingerprints.groupBy("lane", "ones").agg(num_tiles)
    )
    tiles = checkpoint_to_shared_dir(
        banded_fingerprints.join(tile_counts, ["lane", "ones"])
        .groupBy(
            "lane", "ones", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("right"))
    )
    popcount_range = F.sequence("left_ones", F.col("left_ones") + config.radius)
    return (
        tiles.toDF("lane", "left_ones", "left_tile", "left")
        .withColumn("ones", F.explode(popcount_range))
        .join(tile_counts, ["lane", "ones"])
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .filter(
            (F.col("left_ones") < F.col("ones")) | (F.col("left_tile") <= F.col("tile"))
        )
        .join(tiles, ["lane", "ones", "tile"])
    )


def _band_keys(num_fingerprints: int, config: SimHashConfig) -> Column:
    num_bands = config.radius + 1
    target_width = math.ceil(math.log2(max(num_fingerprints / config.lane_size, 1)))
    band_width = min(target_width, BITS // num_bands)
    if 1 << band_width <= num_bands:
        # Bands this narrow would need more comparisons per fingerprint than a single lane.
        return F.array(F.lit(0))
    shifted = (
        F.shiftrightunsigned("fingerprint", band * band_width)
        for band in range(num_bands)
    )
    band_values = (bits.bitwiseAND((1 << band_width) - 1) for bits in shifted)
    return F.array(
        *(value * num_bands + band for band, value in enumerate(band_values))
    )


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles and return edges from each component's smallest fingerprint to the rest."""
    nodes = np.union1d(left, right)
    left_nodes = np.searchsorted(nodes, left)
    right_nodes = np.searchsorted(nodes, right)
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    parents = np.arange(len(nodes))
    for offset in range(0, len(left), _BLOCK_SIZE):
        distances = np.bitwise_count(left[offset : offset + _BLOCK_SIZE, None] ^ right)
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        _union_sets(parents, left_nodes[offset + rows], right_nodes[columns])
    is_non_root = parents != np.arange(len(nodes))
    return nodes[parents[is_non_root]], nodes[is_non_root]


def _union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each (``a``, ``b``) pair in place, compressing paths to the smallest node in each set."""
    while not np.array_equal(a := parents[a], b := parents[b]):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents[:] = grandparents
