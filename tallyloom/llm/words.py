"""Tokenisation and batched word hashing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

TERM_PATTERN = re.compile(r"[^\W_]+")


def lower_preserving_offsets(text: bytes) -> str:
    """Decode and lowercase the text, preserving character offsets."""
    # The dotted capital I is the only letter that gets longer when lowercased.
    return text.decode(errors="replace").replace("İ", "I").lower()


def terms(text: bytes) -> list[str]:
    """Tokenise the text into lowercase alphanumeric terms."""
    return TERM_PATTERN.findall(lower_preserving_offsets(text))


def hash_words(
    documents: Iterable[Sequence[bytes | str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the word count of each document."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, doc), np.uint64, len(doc))
        for doc in documents
    ]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    return np.concatenate([np.empty(0, np.uint64), *hashes]), sizes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices))
    return indices
