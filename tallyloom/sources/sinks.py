"""Parquet sinks with exactly-once writes keyed by batch ID.

Each batch is a write-once directory, so replaying it after a restart is idempotent, and write cost
scales with the batch size rather than the table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.joins import join_null_safe
from tallyloom.sources.folders import Folder

BATCH = "batch"


class AppendTable:
    """An append-only table stored as a plain Parquet directory, partitioned by batch ID."""

    def __init__(
        self, folder: Folder, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._folder = folder
        self._schema = f"{schema}, {BATCH} bigint"
        self._partition_by = partition_by

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as a batch, unless ``batch_id`` is already committed."""
        (self._folder / f"{BATCH}={batch_id}").publish(df, self._partition_by)

    def batches(self, first: int = 0, last: float = math.inf) -> list[int]:
        """Return the sorted IDs of the committed batches from ``first`` to ``last``, inclusive."""
        prefix = f"{BATCH}="
        names = [name for name in self._folder.names() if name.startswith(prefix)]
        batch_ids = [int(name.removeprefix(prefix)) for name in names]
        return sorted(batch_id for batch_id in batch_ids if first <= batch_id <= last)

    def read_numbered(self, first: int = 0, last: float = math.inf) -> DataFrame:
        """Read batches ``first`` through ``last``, with the batch ID in the ``batch`` column."""
        spark = self._folder.spark
        base_path = self._folder.path
        paths = [
            f"{base_path}/{BATCH}={batch_id}" for batch_id in self.batches(first, last)
        ]
        if not paths:
            return spark.createDataFrame([], self._schema).filter(F.lit(False))
        return (
            spark.read.schema(self._schema)
            .option("basePath", base_path)
            .parquet(*paths)
        )

    def read(self, first: int = 0, last: float = math.inf) -> DataFrame:
        """Read batches ``first`` through ``last``, without the ``batch`` column."""
        return self.read_numbered(first, last).drop(BATCH)


class CompactedTable:
    """An append-only table that uses tiered compaction to limit the number of directories read.

    Every ``fan_in`` batches are compacted into one run, every ``fan_in`` runs into a run at the
    next level, and so on. Reads skip directories covered by a higher level. Batches must be
    appended in order.
    """

    def __init__(
        self, folder: Folder, schema: str, fan_in: int = 16, num_levels: int = 5
    ) -> None:
        self._fan_in = fan_in
        # A run takes the ID of its last batch. The "_" prefix hides runs from other Parquet readers.
        run_dirs = (folder / f"_runs_{level}" for level in range(1, num_levels))
        self._levels = [AppendTable(level, schema) for level in (folder, *run_dirs)]

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` unless ``batch_id`` is already committed, then compact any full levels."""
        self._levels[0].append(batch_id, df)
        for source_level, target_level in pairwise(self._levels):
            first = self._first_uncovered(source_level)
            if len(source_level.batches(first, batch_id)) >= self._fan_in:
                target_level.append(batch_id, source_level.read(first, batch_id))

    def read(self) -> DataFrame:
        level_dfs, first = [], 0
        for level in reversed(self._levels):
            # Pin the upper bound to exclude runs committed concurrently by an active stream.
            last = max(level.batches(first), default=first - 1)
            level_dfs.append(level.read(first, last))
            first = last + 1
        return reduce(DataFrame.union, level_dfs)

    def _first_uncovered(self, level: AppendTable) -> int:
        higher_levels = self._levels[self._levels.index(level) + 1 :]
        return (
            max(
                (batch_id for table in higher_levels for batch_id in table.batches()),
                default=-1,
            )
            + 1
        )


class UpsertTable:
    """A merge-on-read table in which each batch replaces all earlier rows for the keys it contains.

    A snapshot is written every ``snapshot_every`` batches to limit the merge cost. Directories older
    than the latest snapshot are needed only for time travel reads. ``partition_by`` optionally
    partitions the files by a subset of the key columns.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 16,
    ) -> None:
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        storage_schema = f"{schema}, is_live boolean"
        self._changes = AppendTable(folder / "changes", storage_schema, partition_by)
        self._snapshots = AppendTable(
            folder / "snapshots", storage_schema, partition_by
        )

    def has_batch(self, batch_id: int) -> bool:
        return bool(self._changes.batches(batch_id, batch_id))

    def check_order(self, batch_id: int) -> None:
        """Raise ``ValueError`` unless ``batch_id`` is a replay or follows all committed batches."""
        if self._changes.batches(first=batch_id + 1) and not self.has_batch(batch_id):
            raise ValueError(
                f"batch {batch_id} is new, but a later one is already stored"
            )

    def changed_keys(self, batch_id: int) -> DataFrame:
        """Return the keys upserted or deleted by a committed batch."""
        return self._changes.read(batch_id, batch_id).select(*self._keys)

    def added_rows(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a committed batch, excluding tombstones."""
        return (
            self._changes.read(batch_id, batch_id)
            .filter("is_live")
            .select(*self._columns)
        )

    def upsert(self, batch_id: int, df: DataFrame, keep: Column | bool = True) -> None:
        """Replace each key in ``df`` with its rows matching ``keep``, or delete it if none match."""
        self.check_order(batch_id)
        self._changes.append(
            batch_id, df.select(*self._columns, F.lit(keep).alias("is_live"))
        )
        snapshot_id = max(self._snapshots.batches(), default=-1)
        if (
            len(self._changes.batches(snapshot_id + 1, batch_id))
            >= self._snapshot_every
        ):
            self._snapshots.append(
                batch_id, self.read(batch_id).withColumn("is_live", F.lit(True))
            )

    def read(self, last: float = math.inf, only: Column | bool = True) -> DataFrame:
        """Read the table as of batch ``last``, filtered by ``only``, a predicate on key columns."""
        snapshot_id = max(self._snapshots.batches(last=last), default=-1)
        batch_ids = self._changes.batches(snapshot_id + 1, last)
        # Pin the upper bound to exclude batches committed concurrently by an active stream.
        df = self._changes.read_numbered(snapshot_id + 1, max(batch_ids, default=-1))
        if snapshot_id >= 0:
            df = df.unionByName(self._snapshots.read_numbered(snapshot_id, snapshot_id))
            batch_ids.insert(0, snapshot_id)
        if len(batch_ids) > 1:
            # The large base (snapshot or first batch) replaces no rows, so skip aggregating it.
            # Unlike a window, this join lets adaptive query execution split skewed keys.
            latest_batch_per_key = (
                self._changes.read_numbered(batch_ids[1], batch_ids[-1])
                .filter(F.lit(only))
                .groupBy(*self._keys)
                .agg(F.max(BATCH).alias("newest_batch"))
            )
            df = (
                join_null_safe(df, latest_batch_per_key, self._keys, "left")
                .filter(F.col(BATCH) == F.coalesce("newest_batch", F.lit(batch_ids[0])))
                .drop("newest_batch")
            )
        return df.filter(F.col("is_live") & only).select(*self._columns)
