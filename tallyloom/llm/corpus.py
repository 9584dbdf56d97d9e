"""Helpers for reading a corpus and processing its text in size-bounded batches."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which has a ``quality`` of 0 or 1 for a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def utf8_text() -> Column:
    """Return the text as UTF-8 bytes for processing in tasks."""
    return text().cast("binary").alias("text")


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or mapping; ``lit`` creates one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split binary ``texts`` into slices that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    batch_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield a task's rows as ``(batch, texts)`` pairs with about ``max_bytes`` of text each."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice], batch["text"][row_slice].to_pylist()


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows from a narrow DataFrame, with a broadcast hint.

    Sampling is hash-based, so it is deterministic across runs and file layouts.
    """
    df = df.distinct()
    row_count = max(df.count(), 1)
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(row_count))
    # Pre-filter so the final merge stays close to the sample size, regardless of the task count.
    return F.broadcast(
        df.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )
