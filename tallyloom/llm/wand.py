"""A single inverted index shard, with block-max WAND search.

WAND scores a document only if the upper bounds of the posting lists that may contain it sum to at
least the current k-th best score. Block-max WAND takes those bounds from the document's block. This
implementation vectorises the check over all documents in a shard instead of advancing cursors.
Short posting lists are scanned in full, so their bounds are exact. Long lists contribute only their
block maxima and are probed just for the candidates that pass. Candidates with the highest bounds
are scored first, so the threshold rises early and the rest are pruned.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from tallyloom.llm.words import (
    hash_words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    terms,
)

# Keeps document positions within 16 bits, with room to pad the last block.
MAX_DOCUMENTS = 1 << 15
# A posting list is long if it has at least N documents and at least 1/N of the shard's documents.
_LONG_LIST_THRESHOLD = 20
# Each posting's gain (score contribution) is rounded to a multiple of this, so scores below two
# million are exact sums. Duplicate texts then tie exactly, regardless of shard or summation order.
_GAIN_UNIT = 2.0**-32
_FLOAT32_EPSILON = 2.0**-23
_SCORING_BATCH_SIZE = 256
_RECORD_DTYPE = np.dtype([("place", np.uint16), ("gain", np.float32)])


class BagOfWords(NamedTuple):
    """The hashes and frequencies of a text's distinct terms."""

    terms: np.ndarray
    counts: np.ndarray


def bag_of(text: bytes) -> BagOfWords:
    counts = Counter(terms(text))
    hashes = hash_words([counts])[0].view(np.int64)
    return BagOfWords(hashes, np.fromiter(counts.values(), np.int32, len(counts)))


class Shard(NamedTuple):
    """An index shard, with documents sorted by length and posting lists sorted by term.

    ``postings`` holds indices into ``doc_ids``, and ``counts`` holds the matching term frequencies.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    postings: np.ndarray
    counts: np.ndarray


def build_inverted_index(documents: Sequence[tuple[int, BagOfWords]]) -> Shard:
    """Index up to ``MAX_DOCUMENTS`` documents, sorted by length to keep block maxima tight."""
    lengths = np.array([bag.counts.sum() for _, bag in documents], np.int64)
    by_length = np.argsort(lengths, kind="stable")
    ids, bags = zip(*(documents[index] for index in by_length))
    hashes = np.concatenate([bag.terms for bag in bags])
    order = np.argsort(hashes, kind="stable")
    vocabulary, sizes = np.unique(hashes, return_counts=True)
    postings = np.repeat(
        np.arange(len(bags), dtype=np.uint16), [len(bag.terms) for bag in bags]
    )
    counts = np.concatenate([bag.counts for bag in bags])[order]
    return Shard(
        np.array(ids), lengths[by_length], vocabulary, sizes, postings[order], counts
    )


class QueryBlock(NamedTuple):
    """A batch of queries, where ``sizes`` splits ``terms``, ``counts`` and ``idfs`` by query.

    ``floors`` holds each query's initial threshold: a score that k documents in other shards are
    already known to reach, or 0.
    """

    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    idfs: np.ndarray
    floors: np.ndarray


class Searcher:
    """BM25 search over one shard, using the corpus-wide mean document length.

    Gains are computed lazily, when a query first uses a posting list. Documents are interleaved so
    that the n-th documents of all blocks are contiguous and can share one row of block bounds.
    """

    def __init__(
        self, shard: Shard, mean_length: float, k1: float, b: float, block: int
    ) -> None:
        self.scored = 0
        self._shard = shard
        self._k1 = k1
        self._block = block
        self._starts = sizes_to_offsets(shard.list_sizes)
        self._damping = k1 * (1 - b + b * shard.lengths / mean_length)
        doc_indices = np.arange(len(shard.doc_ids))
        num_blocks = math.ceil(len(shard.doc_ids) / block)
        self._places = doc_indices % block * num_blocks + doc_indices // block
        self._doc_ids = np.zeros(block * num_blocks, np.int64)
        self._doc_ids[self._places] = shard.doc_ids
        self._is_ready = np.zeros(len(shard.terms), bool)
        # Storing lists as byte strings lets them be copied in bulk rather than posting by posting.
        self._records = np.empty(len(shard.terms), object)
        is_long = shard.list_sizes >= max(
            len(doc_indices) / _LONG_LIST_THRESHOLD, _LONG_LIST_THRESHOLD
        )
        self._columns = np.where(is_long, np.cumsum(is_long) - 1, -1)
        self._long_lists = np.zeros((block * num_blocks, is_long.sum()), np.float32)
        self._block_maxima = np.zeros((num_blocks, is_long.sum()), np.float32)

    def search(
        self, queries: QueryBlock, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of each query's top ``k`` hits, breaking ties by lowest id."""
        list_ids = self._lists_of(queries.terms, queries.idfs)
        entries = (sizes_to_segment_ids(queries.sizes), queries.counts, list_ids)
        query_ids, counts, list_ids = (values[list_ids >= 0] for values in entries)
        columns = self._columns[list_ids]
        is_long, is_short = columns >= 0, columns < 0
        long_counts = np.zeros((len(queries.sizes), self._long_lists.shape[1]))
        long_counts[query_ids[is_long], columns[is_long]] = counts[is_long]
        block_bounds = _pad_for_rounding(long_counts) @ self._block_maxima.T
        list_ids, counts = list_ids[is_short], counts[is_short].astype(np.float64)
        records = self._records[list_ids].tolist()
        sizes = self._shard.list_sizes[list_ids]
        offsets = sizes_to_offsets(
            np.bincount(query_ids[is_short], minlength=len(long_counts))
        ).tolist()
        for query_id, span in enumerate(starmap(slice, pairwise(offsets))):
            partial_scores = self._walk(records[span], sizes[span], counts[span])
            bounds = (
                partial_scores.reshape(self._block, -1) + block_bounds[query_id]
            ).ravel()
            yield self._top(
                partial_scores,
                bounds,
                long_counts[query_id],
                queries.floors[query_id],
                k,
            )

    def _lists_of(self, terms: np.ndarray, idfs: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if absent, preparing lists on first use."""
        order = np.argsort(terms)
        list_ids = np.full(len(terms), -1)
        if len(self._shard.terms):
            indices = self._shard.terms.searchsorted(terms[order])
            is_found = self._shard.terms.take(indices, mode="clip") == terms[order]
            order = order[is_found]
            indices = indices[is_found]
            list_ids[order] = indices
            is_new = ~self._is_ready[indices] & (np.diff(indices, prepend=-1) > 0)
            self._prepare(indices[is_new], idfs[order[is_new]])
        return list_ids

    def _prepare(self, list_ids: np.ndarray, idfs: np.ndarray) -> None:
        sizes = self._shard.list_sizes[list_ids]
        entries = concat_ranges(self._starts[list_ids], sizes)
        doc_indices = self._shard.postings[entries]
        counts = self._shard.counts[entries]
        saturation = counts * (self._k1 + 1) / (counts + self._damping[doc_indices])
        gains = np.repeat(idfs, sizes) * saturation
        gains = (np.ceil(gains / _GAIN_UNIT) * _GAIN_UNIT).astype(np.float32)
        positions, columns = self._places[doc_indices], np.repeat(
            self._columns[list_ids], sizes
        )
        buffer = np.rec.fromarrays([positions, gains], _RECORD_DTYPE).tobytes()
        byte_ranges = pairwise(
            (sizes_to_offsets(sizes) * _RECORD_DTYPE.itemsize).tolist()
        )
        self._records[list_ids] = np.fromiter(
            (buffer[a:b] for a, b in byte_ranges), object, len(list_ids)
        )
        positions, columns, gains = (
            values[columns >= 0] for values in (positions, columns, gains)
        )
        self._long_lists[positions, columns] = gains
        np.maximum.at(
            self._block_maxima, (positions % len(self._block_maxima), columns), gains
        )
        self._is_ready[list_ids] = True

    def _walk(
        self, posting_lists: list[bytes], sizes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Score every document using only these lists. Fastest if repeated terms come first."""
        records = np.frombuffer(b"".join(posting_lists), _RECORD_DTYPE)
        gains = records["gain"].astype(np.float64)
        if len(repeated := (counts > 1).nonzero()[0]):
            factors = counts[: repeated[-1] + 1].repeat(sizes[: repeated[-1] + 1])
            gains[: len(factors)] *= factors
        return np.bincount(records["place"], gains, len(self._doc_ids))

    def _top(
        self,
        partial_scores: np.ndarray,
        bounds: np.ndarray,
        counts: np.ndarray,
        min_score: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        threshold = max(min_score, math.ulp(0))
        padded_counts = _pad_for_rounding(counts)
        ids, scores = self._doc_ids[:0], counts[:0]
        candidates = (bounds >= threshold).nonzero()[0]
        batch_size = 4 * k
        while len(candidates):
            if len(candidates) > batch_size:
                candidates = candidates[bounds[candidates].argpartition(-batch_size)]
            batch = candidates[-batch_size:]
            candidates = candidates[:-batch_size]
            batch_size = max(batch_size, _SCORING_BATCH_SIZE)
            self.scored += len(batch)
            gains = self._long_lists.take(batch, axis=0)
            competitive = (
                partial_scores[batch] + gains @ padded_counts >= threshold
            ).nonzero()[0]
            if not len(competitive):
                continue
            ids = np.concatenate([ids, self._doc_ids[batch[competitive]]])
            scores = np.concatenate(
                [
                    scores,
                    partial_scores[batch[competitive]] + gains[competitive] @ counts,
                ]
            )
            top_k = np.lexsort([ids, -scores])[
                : min(k, np.count_nonzero(scores >= threshold))
            ]
            ids, scores = ids[top_k], scores[top_k]
            if len(top_k) == k:
                threshold = scores[-1]
                candidates = candidates[bounds[candidates] >= threshold]
        return ids, scores


def _pad_for_rounding(counts: np.ndarray) -> np.ndarray:
    """Inflate counts so that float32 sums remain upper bounds despite rounding error."""
    return (counts * (1 + (counts.shape[-1] + 2) * _FLOAT32_EPSILON)).astype(np.float32)
