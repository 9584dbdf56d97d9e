"""Substring deduplication: keep the first occurrence of each passage and remove the rest.

Each window of consecutive words gets a Rabin-Karp hash, and Spark groups the hashes into buckets
that are processed independently. There are about as many windows as words, so they are shuffled in
serialised batches ("packets") rather than as individual rows. If there are too many buckets to keep
packets large, the shuffle runs in multiple stages. Each stage deduplicates map-side and forwards
only the earliest window per hash. This limits skew: even a passage shared by a third of the corpus
adds only one copy per sender to its bucket. Duplicate windows are then shuffled by document in the
same way and merged into intervals.

Two windows are considered equal if both their 64-bit hash and their independent bucket hash match.
Bucket size stays constant as the corpus grows, so the collision probability per window remains
near 1e-13.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.llm.corpus import (
    doc_id,
    get_shuffle_partitions,
    iter_text_batches,
    iter_text_slices,
    utf8_text,
)
from tallyloom.llm.hot_keys import join_skewed
from tallyloom.llm.windows import (
    WINDOW_DTYPE,
    partition_by_route,
    route_by_document,
    serialise_windows,
    split_repeats,
    deserialise_windows,
    extract_windows,
)
from tallyloom.sources.scratch import checkpoint_to_shared_dir

_BATCH_BYTES = 4 << 20
# A word and its separator take at least two bytes, so a bucket is at worst 3x its target size.
_BYTES_PER_WORD = 6
# ``settled`` marks packets of confirmed duplicate windows, which only need to be forwarded.
_PACKET_SCHEMA = "bucket long, settled boolean, size long, windows binary"
_PACKET_COLUMNS = ["bucket", "settled", "size", "windows"]
_INTERVALS_SCHEMA = "array<struct<start: int, end: int>>"
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def find_repeated_intervals(
    documents: DataFrame,
    window: int = 20,
    bucket_size: int = 2_000_000,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Return ``doc_id`` and ``removed``, the maximal word intervals that repeat an earlier passage.

    Words are split on ASCII whitespace and compared without normalisation. A window of ``window``
    words is a duplicate if the same sequence occurs in a document with a smaller id, or earlier in
    the same document. Intervals are zero-based word offsets, ``start`` inclusive, ``end`` exclusive.

    Each bucket holds about ``bucket_size`` windows, and each shuffle stage fans out to at most
    ``max_fan_out`` buckets. Neither affects the result. Documents without duplicates are omitted.
    """
    if window < 1 or not 2 <= max_fan_out <= 1 << 16:
        raise ValueError("window must be positive and max_fan_out between 2 and 65536")
    texts = documents.select(doc_id(), utf8_text()).filter(F.col("doc_id").isNotNull())
    digest = F.xxhash64("text")
    size = F.length("text")
    doc_stats = texts.groupBy("doc_id").agg(
        F.sum(size).alias("bytes"),
        (F.min(digest) != F.max(digest)).alias("is_ambiguous"),
    )
    doc_stats = checkpoint_to_shared_dir(doc_stats)
    estimated_words = (doc_stats.agg(F.sum("bytes")).first()[0] or 0) / _BYTES_PER_WORD
    num_buckets = max(
        math.ceil(estimated_words / bucket_size),
        min(get_shuffle_partitions(texts), max_fan_out),
    )
    intervals = _compute_intervals(texts, window, num_buckets, max_fan_out)
    return intervals.join(doc_stats.filter("is_ambiguous"), "doc_id", "anti")


def _compute_intervals(
    texts: DataFrame, window: int, num_buckets: int, max_fan_out: int
) -> DataFrame:
    """Shuffle windows by hash to find duplicates, then merge those into intervals per document."""
    num_shuffles = next(
        stages for stages in count(1) if max_fan_out**stages >= num_buckets
    )
    fan_out = min(math.ceil(num_buckets ** (1 / num_shuffles)), max_fan_out)
    num_buckets = fan_out**num_shuffles

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, content in iter_text_batches(batches, _BATCH_BYTES):
            windows = extract_windows(
                batch["doc_id"].to_numpy(), content, window, num_buckets
            )
            yield from _deduplicate_and_partition(windows, 0, fan_out)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = list(batches)
        new_duplicates = split_repeats(_deserialise_packets(packets))[1]
        duplicates = np.concatenate(
            [new_duplicates, _deserialise_packets(packets, settled=True)]
        )
        yield from _partition_into_packets(
            route_by_document(duplicates, num_buckets), 0, fan_out
        )

    def build_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_into_intervals(_deserialise_packets(batches), window)

    # Sort for determinism, so that a retried task sends the same packets to the same partitions.
    packets = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_packets, _PACKET_SCHEMA
    )
    by_hash = _shuffle_to_buckets(
        packets, _deduplicate_and_partition, fan_out, num_shuffles
    )
    by_document = _shuffle_to_buckets(
        by_hash.applyInArrow(find_duplicates, _PACKET_SCHEMA),
        _partition_into_packets,
        fan_out,
        num_shuffles,
    )
    return by_document.applyInArrow(
        build_intervals, f"doc_id long, removed {_INTERVALS_SCHEMA}"
    )


def _shuffle_to_buckets(
    packets: DataFrame, partitioner: Callable, fan_out: int, num_shuffles: int
) -> GroupedData:
    """Group packets by final bucket, splitting each bucket with ``partitioner`` between shuffles."""

    def repartition_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packets = list(batches)
        yield from (
            batch.select(_PACKET_COLUMNS).filter(batch["settled"]) for batch in packets
        )
        yield from partitioner(_deserialise_packets(packets), key[0].as_py(), fan_out)

    for remaining_shuffles in range(num_shuffles - 1, 0, -1):
        # Salt each intermediate bucket into as many groups as it has final buckets.
        salted_packets = packets.withColumn(
            "lane", F.pmod(F.xxhash64("windows"), F.lit(fan_out**remaining_shuffles))
        )
        packets = salted_packets.groupBy("bucket", "lane").applyInArrow(
            repartition_bucket, _PACKET_SCHEMA
        )
    return packets.groupBy("bucket")


def _partition_into_packets(
    windows: np.ndarray, bucket: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Partition the windows into one packet per non-empty sub-bucket of ``bucket``."""
    partitions = partition_by_route(windows, fan_out)
    if rows := [
        (bucket * fan_out + index, False, len(partition), serialise_windows(partition))
        for index, partition in partitions
    ]:
        yield pa.record_batch(list(map(list, zip(*rows))), _PACKET_COLUMNS)


def _deduplicate_and_partition(
    windows: np.ndarray, bucket: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Partition the earliest window of each hash, and emit the duplicates as a ``settled`` packet."""
    earliest, duplicates = split_repeats(windows)
    yield from _partition_into_packets(earliest, bucket, fan_out)
    if len(duplicates):
        target_bucket = bucket * fan_out + int(duplicates["doc_id"].sum()) % fan_out
        packet = (
            [target_bucket],
            [True],
            [len(duplicates)],
            [serialise_windows(route_by_document(duplicates, 1))],
        )
        yield pa.record_batch(list(packet), _PACKET_COLUMNS)


def _deserialise_packets(
    batches: Iterable[pa.RecordBatch], settled: bool = False
) -> np.ndarray:
    """Return the windows from packets matching ``settled``, in an order independent of arrival."""
    rows = (
        row
        for batch in batches
        for row in batch.to_pylist()
        if row["settled"] == settled
    )
    packets = sorted((row["windows"], row["size"]) for row in rows)
    windows = np.empty(sum(size for _, size in packets), WINDOW_DTYPE)
    offset = 0
    for payload, size in packets:
        windows[offset : offset + size] = deserialise_windows(payload, size)
        offset += size
    return windows


def _merge_into_intervals(duplicates: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge overlapping or adjacent windows into intervals for each document."""
    order = np.lexsort([duplicates["start"], duplicates["doc_id"]])
    doc_ids = duplicates["doc_id"][order]
    starts = duplicates["start"][order]
    is_gap = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > window)
    is_start = np.append(True, is_gap)
    is_end = np.append(is_gap, True)
    bounds = starts[is_start], starts[is_end] + window
    intervals = pa.StructArray.from_arrays(bounds, ["start", "end"])
    doc_ids, offsets = np.unique(doc_ids[is_start], return_index=True)
    removed = pa.ListArray.from_arrays(np.append(offsets, len(intervals)), intervals)
    return pa.record_batch({"doc_id": doc_ids, "removed": removed})


def remove_repeats(
    documents: DataFrame, window: int = 20, **bucket_options: int
) -> DataFrame:
    """Remove repeated passages from ``text``, keeping all rows; see ``find_repeated_intervals``.

    Adds or replaces ``removed`` (the intervals), ``n_words`` (before removal) and ``n_removed``.
    Whitespace around the remaining words is preserved, and null text stays null. Duplicate rows are
    treated as one document and get the same result. Rows with a null id are excluded from matching.
    Different texts that share an id have no defined order: they count as earlier occurrences for
    larger ids, but are themselves left unchanged.
    """
    intervals = find_repeated_intervals(documents, window, **bucket_options).hint(
        "shuffle_hash"
    )
    rows = join_skewed(documents.drop("removed"), intervals, "doc_id", "left")
    rows = rows.withColumn(
        "removed", F.coalesce("removed", F.array().cast(_INTERVALS_SCHEMA))
    )
    result = F.arrow_udf(_remove_intervals_batch, "text binary, n_words long")(
        utf8_text(), "removed"
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, interval: acc + interval.end - interval.start,
    )
    text = F.coalesce(result.text.cast("string"), "text")
    return rows.withColumns(
        {"text": text, "n_words": result.n_words, "n_removed": n_removed}
    )


def _remove_intervals_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return each text with its intervals removed (null if unchanged) and its original word count."""
    results = []
    for batch_slice in iter_text_slices(texts):
        for text, intervals in zip(
            texts[batch_slice].to_pylist(), removed[batch_slice].to_pylist()
        ):
            in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text + b" ", np.uint8))
            word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
            results.append(
                (
                    (
                        _remove_intervals(text, word_bounds, intervals)
                        if intervals
                        else None
                    ),
                    len(word_bounds) // 2,
                )
            )
    return pa.array(
        results, pa.struct([("text", pa.binary()), ("n_words", pa.int64())])
    )


def _remove_intervals(
    text: bytes, word_bounds: np.ndarray, intervals: list[dict[str, int]]
) -> bytes:
    """Remove each interval and its trailing whitespace.

    ``word_bounds`` holds the alternating start and end byte offsets of the words.
    """
    word_starts = np.append(word_bounds[::2], len(text))
    offsets = [
        0,
        *(
            word_starts[interval[field]]
            for interval in intervals
            for field in ("start", "end")
        ),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
