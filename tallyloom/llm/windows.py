"""Rabin-Karp hashing of word windows, and their compact serialisation for shuffles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyloom.llm.words import hash_words, sizes_to_offsets, concat_ranges

# ``route`` holds the digits of the window's bucket id not yet consumed by a shuffle.
WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("route", "<u4")]
)
_HASH_BYTES = WINDOW_DTYPE["hash"].itemsize
_LOCATION_BYTES = WINDOW_DTYPE.itemsize - _HASH_BYTES
# Odd multipliers: one for the comparison hash, one for the bucketing hash.
_HASH_BASE = 0x9E3779B97F4A7C15
_ROUTE_BASE = 0xD6E8FEB86659FD93


def rolling_hashes(word_hashes: np.ndarray, length: int, base: int) -> np.ndarray:
    """Hash each window of ``length`` words as a polynomial in ``base`` modulo 2**64.

    Prefix sums replace the usual rolling update, so the cost per window is independent of length.
    """
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(base, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers[length - 1 :]


def extract_windows(
    doc_ids: np.ndarray, texts: Sequence[bytes], length: int, num_buckets: int
) -> np.ndarray:
    """Return every word window in the texts, each assigned to a bucket by a second hash."""
    word_hashes, sizes = hash_words(text.split() for text in texts)
    counts = np.maximum(sizes - length + 1, 0)
    doc_offsets = sizes_to_offsets(sizes)[:-1]
    positions = concat_ranges(doc_offsets, counts)
    windows = np.empty(len(positions), WINDOW_DTYPE)
    windows["hash"] = rolling_hashes(word_hashes, length, _HASH_BASE)[positions]
    windows["route"] = (
        rolling_hashes(word_hashes, length, _ROUTE_BASE)[positions] >> 24
    ) % num_buckets
    windows["doc_id"] = np.repeat(doc_ids, counts)
    windows["start"] = positions - np.repeat(doc_offsets, counts)
    return windows


def split_repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into the first occurrence of each hash and duplicates at later locations."""
    order = np.argsort(windows["hash"])
    equals_next = np.diff(windows["hash"][order]) == 0
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[order[:-1][equals_next]] = is_duplicate[order[1:][equals_next]] = True
    indices = np.flatnonzero(is_duplicate)
    candidates = windows.take(indices)
    order = np.lexsort(
        [candidates[name] for name in ("start", "doc_id", "route", "hash")]
    )
    indices, candidates = indices[order], candidates.take(order)
    is_first = _changes(candidates["hash"]) | _changes(candidates["route"])
    is_new_location = _changes(candidates["doc_id"]) | _changes(candidates["start"])
    is_duplicate[indices[is_first]] = False
    return windows.compress(~is_duplicate), candidates.compress(
        is_new_location & ~is_first
    )


def _changes(values: np.ndarray) -> np.ndarray:
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def route_by_document(duplicates: np.ndarray, num_buckets: int) -> np.ndarray:
    """Sort duplicate windows by location, clear their hashes and bucket them by document."""
    duplicates = duplicates.take(
        np.lexsort([duplicates["start"], duplicates["doc_id"]])
    )
    duplicates["hash"] = 0
    duplicates["route"] = (
        duplicates["doc_id"].astype(np.uint64) * _ROUTE_BASE >> 24
    ) % num_buckets
    return duplicates


def partition_by_route(
    windows: np.ndarray, fan_out: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition windows by the next base-``fan_out`` digit of their route, consuming that digit."""
    digits = (windows["route"] % fan_out).astype(np.uint16)
    windows = windows.take(np.argsort(digits, kind="stable"))
    windows["route"] //= fan_out
    for digit, (start, stop) in enumerate(
        pairwise(sizes_to_offsets(np.bincount(digits)).tolist())
    ):
        if start < stop:
            yield digit, windows[start:stop]


def serialise_windows(windows: np.ndarray) -> bytes:
    """Serialise windows to about ten bytes each: raw hashes, then compressed remaining fields.

    ``doc_id`` and ``start`` are delta-encoded before compression.
    """
    deltas = windows.copy()
    for name in ("doc_id", "start"):
        deltas[name][1:] = np.diff(windows[name])
    byte_planes = (
        deltas.view(np.uint8).reshape(-1, WINDOW_DTYPE.itemsize)[:, _HASH_BYTES:].T
    )
    return windows["hash"].tobytes() + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def deserialise_windows(payload: bytes, count: int) -> np.ndarray:
    """Decode ``count`` windows from the output of ``serialise_windows``."""
    byte_planes = pa.decompress(
        payload[count * _HASH_BYTES :], count * _LOCATION_BYTES, "zstd"
    )
    windows = np.empty(count, WINDOW_DTYPE)
    location_bytes = windows.view(np.uint8).reshape(count, WINDOW_DTYPE.itemsize)[
        :, _HASH_BYTES:
    ]
    location_bytes[:] = (
        np.frombuffer(byte_planes, np.uint8).reshape(_LOCATION_BYTES, count).T
    )
    windows["hash"] = np.frombuffer(payload, WINDOW_DTYPE["hash"], count)
    for name in ("doc_id", "start"):
        windows[name] = np.cumsum(windows[name])
    return windows
