"""Shard documents through a fixed set of virtual slots, using only built-in Spark functions.

Each document's text hashes to a stable slot. A small persisted map assigns slots to shards so that
the shards are roughly equal in size. When the corpus or the shard count changes, the next version
of the map reassigns a few slots, and all other documents keep their shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.corpus import collection_literal, get_shuffle_partitions, text
from tallyloom.sources.folders import Folder, OutputConflictError
from tallyloom.sources.scratch import checkpoint_to_shared_dir

# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD = 16
_SLOT_MAP_SCHEMA = (
    "struct<version: int, shards: int, owners: array<int>, spread_texts: array<long>>"
)


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``owners[slot]`` is the slot's shard.

    Duplicate texts share a slot unless their total size exceeds the target shard size.
    ``spread_texts`` holds the hashes of these hot keys, which are salted with the document id.
    """

    version: int
    shards: int
    owners: Sequence[int]
    spread_texts: Sequence[int]


class SlotMapStore:
    """Stores each version of a slot map as a write-once table in ``folder``."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def versions(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self._folder.names() if name.startswith("v")
        )

    def load(self, version: int) -> SlotMap:
        slot_map_df = self._folder.spark.read.parquet(
            (self._folder / f"v{version}").path
        )
        return SlotMap(**slot_map_df.first().asDict())

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.load(versions[-1]) if versions else None

    def save(self, slot_map: SlotMap) -> None:
        """Save the map. Raises ``OutputConflictError`` if a different map has the same version."""
        slot_map_df = self._folder.spark.range(1, numPartitions=1)
        slot_map_df = slot_map_df.select(
            collection_literal(asdict(slot_map), _SLOT_MAP_SCHEMA).alias("map")
        ).select("map.*")
        (self._folder / f"v{slot_map.version}").publish(slot_map_df)
        if self.load(slot_map.version) != slot_map:
            raise OutputConflictError(
                f"version {slot_map.version} of the slot map already exists"
            )


def record_size() -> Column:
    """Return the text size in UTF-8 bytes (0 if null) plus ``RECORD_OVERHEAD``."""
    return F.octet_length(text()).cast("long") + RECORD_OVERHEAD


def _hash_to_slot(digest: Column, slots: int, salted_hashes: Sequence[int]) -> Column:
    needs_salt = F.array_contains(
        collection_literal(salted_hashes, "array<long>"), digest
    )
    key = F.when(needs_salt, F.xxhash64(digest, "doc_id")).otherwise(digest)
    return F.pmod(key, F.lit(slots)).cast("int")


def rebalance(
    documents: DataFrame,
    store: SlotMapStore,
    shards: int,
    slots: int = 8192,
    tolerance: float = 0.01,
) -> SlotMap:
    """Compute slot sizes, rebalance the latest map across ``shards`` shards, and save the result.

    ``slots`` applies only to a store's first map. Slots are reassigned until shard sizes differ by
    at most ``tolerance`` times their mean, or no move improves the balance. An unchanged map creates
    no new version. The driver collects only one total per slot and fewer than ``shards`` hashes.
    """
    previous_map = store.latest() or SlotMap(0, 0, [-1] * slots, [])
    slots = len(previous_map.owners)
    if not 1 <= shards <= slots:
        raise ValueError(f"shards must lie between 1 and the number of slots, {slots}")
    records = checkpoint_to_shared_dir(
        documents.select(
            "doc_id", F.xxhash64(text()).alias("digest"), record_size().alias("size")
        )
    )
    total_size = F.sum("size").alias("weight")
    target_shard_size = (records.agg(total_size).first()[0] or 0) / shards
    text_stats = records.groupBy("digest").agg(total_size, F.count("*").alias("copies"))
    hot_keys = text_stats.filter(
        (F.col("weight") > target_shard_size) & (F.col("copies") > 1)
    ).collect()
    salted_hashes = sorted(
        {*previous_map.spread_texts, *(row.digest for row in hot_keys)}
    )
    slot_sizes = records.groupBy(
        _hash_to_slot(F.col("digest"), slots, salted_hashes)
    ).agg(total_size)
    weights = dict.fromkeys(range(slots), 0) | dict(slot_sizes.collect())
    owners = balance_slot_owners(
        list(weights.values()), previous_map.owners, shards, tolerance
    )
    if SlotMap(previous_map.version, shards, owners, salted_hashes) == previous_map:
        return previous_map
    updated_map = SlotMap(previous_map.version + 1, shards, owners, salted_hashes)
    store.save(updated_map)
    return updated_map


def balance_slot_owners(
    weights: Sequence[int], owners: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Assign slots with no valid owner to the least-loaded shards, then move slots to reduce skew."""
    slots_by_shard = [set() for _ in range(shards)]
    loads = [0] * shards

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        loads[shard] += weights[slot]

    unassigned_slots = []
    for slot, owner in enumerate(owners):
        if 0 <= owner < shards:
            assign_slot(slot, owner)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=lambda slot: -weights[slot]):
        # Balance empty slots by slot count so that future documents are distributed evenly.
        shard_costs = loads if weights[slot] else list(map(len, slots_by_shard))
        assign_slot(slot, shard_costs.index(min(shard_costs)))
    while move := _find_best_move(weights, slots_by_shard, loads, tolerance):
        slot, source, target = move
        slots_by_shard[source].remove(slot)
        loads[source] -= weights[slot]
        assign_slot(slot, target)
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [shard_by_slot[slot] for slot in range(len(weights))]


def _find_best_move(
    weights: Sequence[int],
    slots_by_shard: list[set[int]],
    loads: list[int],
    tolerance: float,
) -> tuple[int, int, int] | None:
    """Pick a slot to move to the smallest shard from the largest one where a move reduces skew."""
    mean_load = sum(loads) / len(loads)
    target = loads.index(min(loads))
    for source in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        imbalance = loads[source] - loads[target]
        if imbalance <= tolerance * mean_load:
            break
        if candidates := [
            slot for slot in slots_by_shard[source] if 0 < weights[slot] < imbalance
        ]:
            ideal_weight = min(abs(loads[source] - mean_load), imbalance / 2)
            return (
                min(
                    candidates,
                    key=lambda slot: (abs(weights[slot] - ideal_weight), slot),
                ),
                source,
                target,
            )
    return None


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle.

    Every row is assigned a shard. Null text is treated as empty, and duplicate rows share a shard.
    """
    slot = _hash_to_slot(
        F.xxhash64(text()), len(slot_map.owners), slot_map.spread_texts
    )
    shard = collection_literal(slot_map.owners, "array<int>")[F.col("virtual_slot")]
    return documents.withColumn("virtual_slot", slot).withColumn("shard", shard)


def add_shard_positions(
    sharded_df: DataFrame, shards: int, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Add ``position``, a zero-based row index per shard in a deterministic pseudorandom order.

    To avoid sorting a whole shard in one task, each shard is hash-partitioned on ``doc_id`` into
    stripes, which are numbered independently and offset by the row count of the preceding stripes.
    Rows with the same id get consecutive positions. ``sharded_df`` is checkpointed once, so drop the
    text column first if possible.
    """
    sort_key = F.xxhash64("doc_id").alias("order")
    rows = checkpoint_to_shared_dir(
        sharded_df.select("shard", sort_key, F.struct("*").alias("row"))
    )
    num_tasks = max(rows.count() / rows_per_task, 4 * get_shuffle_partitions(rows))
    rows = rows.withColumn(
        "stripe", F.pmod("order", F.lit(math.ceil(num_tasks / shards)))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    )
    stripes = rows.groupBy("shard", "stripe").count()
    stripes = stripes.select(
        "shard", "stripe", (cumulative_count - F.col("count")).alias("before")
    )
    stripe_window = Window.partitionBy("shard", "stripe").orderBy(
        "order", F.col("row").cast("string")
    )
    position = F.col("before") + F.row_number().over(stripe_window) - 1
    row_with_position = F.col("row").withField("position", position).alias("row")
    return (
        rows.join(stripes, ["shard", "stripe"])
        .select(row_with_position)
        .select("row.*")
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, folder: Folder) -> None:
    """Publish the documents as Parquet, partitioned into one ``shard=N`` directory per shard.

    Large shards are split across multiple tasks and output files.
    """
    folder.publish(
        assign_shards(documents, slot_map).hint("rebalance", "shard"), ["shard"]
    )
