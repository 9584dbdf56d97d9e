"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition, so no text or posting is shuffled. Spark aggregates the shard
statistics and uses them to weight the query terms. Each shard then finds its local top ``k`` with
block-max WAND. Scores are comparable across shards, so merging the hits gives the global top ``k``.

Shards are searched in waves of increasing size. The k-th best score from earlier waves is the
initial pruning threshold for the next, so a wave returns only a small multiple of ``k`` hits per
query regardless of its shard count.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.functions.numbers import total
from tallyloom.llm.corpus import doc_id, iter_text_batches, utf8_text
from tallyloom.llm.hot_keys import join_skewed
from tallyloom.llm.wand import (
    MAX_DOCUMENTS,
    QueryBlock,
    Searcher,
    Shard,
    bag_of,
    build_inverted_index,
)
from tallyloom.llm.words import sizes_to_segment_ids
from tallyloom.sources.scratch import (
    checkpoint_to_shared_dir,
    read_record_batches,
    temporary_table,
)

_LIST_COLUMNS = ("doc_ids", "lengths", "terms", "list_sizes")
_PACKED_DTYPES = {"postings": np.dtype("<u2"), "counts": np.dtype("<i4")}
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(_LIST_COLUMNS, pa.list_(pa.int64()))
    | dict.fromkeys(_PACKED_DTYPES, pa.binary())
)
_QUERY_LIST_COLUMNS = ("terms", "counts", "idfs")
_HITS_SCHEMA = "query long, doc_id long, score double"
_QUERIES_PER_BLOCK = 512
_FIRST_WAVE, _WAVE_GROWTH = 2, 4


def build_index(documents: DataFrame, shard_size: int = 3_000_000) -> DataFrame:
    """Build an inverted index with one row per shard of about ``shard_size`` postings.

    Save or checkpoint the result before passing it to ``search``. Terms are lowercased alphanumeric
    runs, identified by a 64-bit hash. Every row with a non-null id is indexed, including duplicates
    and rows without text. The union of two indexes is a valid index of the combined corpora.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, offsets = [], [0]
        for batch, texts in iter_text_batches(batches):
            for document_id, bag in zip(
                batch["doc_id"].to_pylist(), map(bag_of, texts)
            ):
                pending.append((document_id, bag))
                offsets.append(offsets[-1] + len(bag.terms))
                # Flush only once half of the next shard is buffered, to avoid a tiny final shard.
                if (
                    offsets[-1] - offsets[0] >= 1.5 * shard_size
                    or len(pending) == MAX_DOCUMENTS
                ):
                    num_docs = min(
                        bisect_left(offsets, offsets[0] + shard_size), len(pending)
                    )
                    yield _serialise_shard(build_inverted_index(pending[:num_docs]))
                    del pending[:num_docs], offsets[:num_docs]
        if pending:
            yield _serialise_shard(build_inverted_index(pending))

    texts = documents.select(doc_id(), utf8_text()).where(F.col("doc_id").isNotNull())
    return texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))


def _serialise_shard(shard: Shard) -> pa.RecordBatch:
    fields = shard._asdict()
    list_arrays = [
        pa.ListArray.from_arrays([0, len(fields[name])], fields[name])
        for name in _LIST_COLUMNS
    ]
    compressed = [
        [pa.compress(fields[name], "zstd", asbytes=True)] for name in _PACKED_DTYPES
    ]
    return pa.record_batch([*list_arrays, *compressed], _INDEX_SCHEMA)


def _deserialise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for row in range(len(batch)):
            fields = {
                name: batch[name][row].values.to_numpy() for name in _LIST_COLUMNS
            }
            for name, dtype in _PACKED_DTYPES.items():
                num_bytes = int(fields["list_sizes"].sum()) * dtype.itemsize
                decompressed = pa.decompress(
                    batch[name][row].as_buffer(), num_bytes, "zstd"
                )
                fields[name] = np.frombuffer(decompressed, dtype)
            yield Shard(**fields)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block: int = 2,
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``queries`` must have ``query_id`` and ``text``. Each occurrence of a term in a query adds
    ``ln(1 + (N - n + 0.5) / (n + 0.5)) * f * (k1 + 1) / (f + k1 * (1 - b + b * length / mean))``
    to the score, accurate to about seven digits, where ``N`` is the document count, ``n`` the
    document frequency and ``f`` the term frequency. Ties are broken by lowest id. Documents with no
    matching term are excluded, so an empty query has no hits. For duplicate query ids, the text
    that sorts first is used. Identical query texts are searched only once.

    ``block`` is the number of documents that share one maximum per posting list. Whole-document
    queries have so many terms that only very small blocks give useful bounds; 16 works well for
    queries of a few words.

    The weighted queries are written once to the shared directory, and each shard streams them in
    blocks through PyArrow. This avoids collecting them to the driver or copying them per shard.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1 or not 1 <= block <= MAX_DOCUMENTS:
        raise ValueError("k, k1, b or block is out of range")
    total_length = F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, x: acc + x)
    shard_stats = index.select(
        F.size("lengths").alias("rows"),
        total_length.alias("words"),
        _shard_search_order(),
    )
    shard_stats = checkpoint_to_shared_dir(shard_stats)
    num_shards, num_docs, num_words = shard_stats.agg(
        F.count("*"), total("rows"), total("words")
    ).first()
    mean_length = num_words / num_docs if num_words else 1
    query_texts = queries.select(F.col("query_id").cast("long"), utf8_text()).groupBy(
        "query_id"
    )
    query_texts = checkpoint_to_shared_dir(query_texts.agg(F.min("text").alias("text")))
    query_texts = query_texts.withColumn("query", F.xxhash64("text"))
    top_hits = _search_in_waves(
        index,
        _wave_boundaries(shard_stats, num_shards),
        checkpoint_to_shared_dir(
            _weight_query_terms(query_texts.dropDuplicates(["query"]), index, num_docs)
        ),
        partial(Searcher, mean_length=mean_length, k1=k1, b=b, block=block),
        k,
    )
    results = join_skewed(query_texts.drop("text"), top_hits, "query")
    return results.select("query_id", "rank", "doc_id", "score")


def _search_in_waves(
    index: DataFrame,
    wave_boundaries: Sequence[float],
    weighted_queries: DataFrame,
    make_searcher: Callable[[Shard], Searcher],
    k: int,
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    top_hits = index.sparkSession.createDataFrame(
        [], f"{_HITS_SCHEMA}, rank int"
    ).limit(0)
    for lower, upper in pairwise([-math.inf, *wave_boundaries, math.inf]):
        thresholds = (
            top_hits.where(F.col("rank") == k)
            .drop("rank")
            .toDF("query", "floor_id", "floor")
        )
        wave_queries = weighted_queries.join(thresholds, "query", "left").fillna(
            0, ["floor_id", "floor"]
        )
        with temporary_table(wave_queries, "queries") as files:
            shards = index.where(
                (_shard_search_order() > lower) & (_shard_search_order() <= upper)
            )
            hits = shards.mapInArrow(
                partial(_search_shards, make_searcher, files, k), _HITS_SCHEMA
            )
            ranked = hits.union(top_hits.drop("rank")).withColumn("rank", rank)
            top_hits = checkpoint_to_shared_dir(ranked.where(F.col("rank") <= k))
    return top_hits


def _shard_search_order() -> Column:
    """Return the sort key for searching shards: largest first, with ties broken by hash."""
    return (F.xxhash64("doc_ids") / 2.0**64 - F.size("doc_ids")).alias("turn")


def _wave_boundaries(shard_stats: DataFrame, num_shards: int) -> list[float]:
    """Return the inclusive upper bound on the ``turn`` sort key for each wave except the last."""
    cumulative_counts = takewhile(
        num_shards.__gt__, (_FIRST_WAVE * _WAVE_GROWTH**wave for wave in count())
    )
    quantiles = [(shard_count - 0.5) / num_shards for shard_count in cumulative_counts]
    return (
        sorted(set(shard_stats.approxQuantile("turn", quantiles, 1e-6)))
        if quantiles
        else []
    )


def _weight_query_terms(
    queries: DataFrame, index: DataFrame, num_docs: int
) -> DataFrame:
    """Return each ``query`` with its in-vocabulary ``terms`` and their ``counts`` and ``idfs``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            terms, counts = zip(*map(bag_of, texts))
            yield pa.record_batch(
                {"query": batch["query"], "term": terms, "count": counts}
            )

    texts = queries.select("query", "text")
    query_terms = texts.mapInArrow(
        count_terms, "query long, term array<long>, count array<int>"
    )
    query_terms = checkpoint_to_shared_dir(query_terms).select(
        "query", F.inline(F.arrays_zip("term", "count"))
    )
    posting_counts = index.select(F.inline(F.arrays_zip("terms", "list_sizes")))
    doc_frequencies = posting_counts.groupBy(F.col("terms").alias("term")).agg(
        F.sum("list_sizes").alias("users")
    )
    idf = F.log1p((num_docs - F.col("users") + 0.5) / (F.col("users") + 0.5))
    entries = F.sort_array(
        F.collect_list(F.struct("count", "term", idf.alias("idf"))), asc=False
    )
    return (
        join_skewed(query_terms, doc_frequencies, "term")
        .groupBy("query")
        .agg(entries.alias("entries"))
        .select("query", "entries.term", "entries.count", "entries.idf")
        .toDF("query", *_QUERY_LIST_COLUMNS)
    )


def _search_shards(
    prepare: Callable[[Shard], Searcher],
    files: Sequence[str],
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for searcher in map(prepare, _deserialise_shards(batches)):
        for block in read_record_batches(files, _QUERIES_PER_BLOCK):
            yield _search_query_block(searcher, block, k)


def _search_query_block(
    searcher: Searcher, block: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return the shard's hits that outrank their query's k-th best hit from earlier waves."""
    thresholds = block["floor"].to_numpy()
    threshold_ids = block["floor_id"].to_numpy()
    term_arrays = (block[name].flatten().to_numpy() for name in _QUERY_LIST_COLUMNS)
    queries = QueryBlock(
        block["terms"].value_lengths().to_numpy(), *term_arrays, thresholds
    )
    doc_ids, scores = zip(*searcher.search(queries, k))
    query_indices = sizes_to_segment_ids(np.fromiter(map(len, doc_ids), np.int64))
    doc_ids = np.concatenate(doc_ids)
    scores = np.concatenate(scores)
    hits = {
        "query": block["query"].take(query_indices),
        "doc_id": doc_ids,
        "score": scores,
    }
    return pa.record_batch(hits).filter(
        (scores > thresholds[query_indices]) | (doc_ids < threshold_ids[query_indices])
    )
