"""Write a stream to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources.folders import Folder
from tallyloom.sources.sinks import UpsertTable


@dataclass(frozen=True)
class LiveTable:
    """A materialized table and the stream that updates it.

    ``apply`` receives the ID and rows of each micro-batch of ``changes``. On restart, Spark replays
    an unfinished batch with the same ID, and the sinks are idempotent per batch ID. The checkpoint
    is stored in ``folder`` with the tables, so the two cannot be separated by accident.
    """

    folder: Folder
    changes: DataFrame
    apply: Callable[[int, DataFrame], None]
    read: Callable[[], DataFrame]
    output_mode: str = "update"

    def guarded(self, validate: Callable[[], None]) -> LiveTable:
        """Return a copy that runs ``validate`` (e.g. ``Tables.check_arrivals``) before each batch.

        If it raises, the stream stops before the batch updates the table or the state store.
        """

        def validate_and_apply(batch_id: int, batch_df: DataFrame) -> None:
            validate()
            self.apply(batch_id, batch_df)

        return replace(self, apply=validate_and_apply)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoint").path)
            .foreachBatch(lambda batch_df, batch_id: self.apply(batch_id, batch_df))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream and return the table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def store_updates(
    table: UpsertTable, batch: int, rows: DataFrame, keep: Column | bool = True
) -> None:
    """Upsert a micro-batch of a stateful stream, evaluating it only once.

    The state store is only updated when the batch is consumed. The table skips a replayed batch,
    so a replay is consumed by writing it to the noop sink.
    """
    if table.has_batch(batch):
        rows.write.format("noop").mode("append").save()
    table.upsert(batch, rows, keep)
