"""Map-side pre-aggregation of a stream before a join or deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_HELD = 200_000
_GROUPS_KEPT = 20_000


def partial_sums(
    rows: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate by ``keys``, summing ``sum_cols`` and adding a count column named ``rows``.

    Spark only does a map-side combine for aggregations, and a stream cannot join or deduplicate
    after one. Each task buffers its largest groups until it finishes, so it emits one row per hot
    key. A group may still span several output rows. The types of ``sum_cols`` must be wide enough
    to hold their totals.
    """
    counted_df = rows.select(*keys, F.lit(1).cast("long").alias("rows"), *sum_cols)
    aggregations = [(column, "sum") for column in ("rows", *sum_cols)]

    def aggregate_batches(batches: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(batches)
        groups = table.group_by(keys, use_threads=False).aggregate(aggregations)
        return groups.rename_columns(table.column_names).cast(table.schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _ROWS_HELD:
                groups = aggregate_batches(buffer).sort_by([("rows", "descending")])
                buffer = groups[:_GROUPS_KEPT].to_batches()
                yield from groups[_GROUPS_KEPT:].to_batches()
        if buffer:
            yield from aggregate_batches(buffer).to_batches()

    return counted_df.mapInArrow(aggregate_partition, counted_df.schema)
