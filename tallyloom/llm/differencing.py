"""Karmarkar-Karp multiway differencing for packing sequences into load-balanced windows."""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Sequence

# A window's load (total length) and the indices of its items.
Window = tuple[int, list[int]]


def partition(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into ``num_windows`` windows and return the non-empty ones by ascending load.

    Each item starts as its own partial partition. The two partitions with the largest spread (max
    load minus min load) are merged, pairing heavy windows with light ones, until only one remains.
    """
    heap = [(-length, idx, [(length, [idx])]) for idx, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        merged = _merge_windows(first, second, num_windows)
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], partition_id, merged))
    return heap[0][2] if heap else []


def _merge_windows(
    larger: list[Window], smaller: list[Window], num_windows: int
) -> list[Window]:
    """Merge two partitions. Empty windows are implicit and pair with the other side's heaviest."""
    if len(larger) < len(smaller):
        larger, smaller = smaller, larger
    overlap = len(larger) + len(smaller) - num_windows
    if overlap > 0:
        pairs = zip(larger[:overlap], reversed(smaller[:overlap]))
        smaller[:overlap] = [(a[0] + b[0], a[1] + b[1]) for a, b in pairs]
        del larger[:overlap]
    for window in smaller:
        insort(larger, window)
    return larger


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows of at most ``capacity`` and return each window's item indices.

    The window count starts at a lower bound. Whenever a window overflows, the count grows by the
    number of windows needed to hold the total overflow, or by 0.5% if that is larger.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    num_windows = math.ceil(sum(lengths) / capacity)
    num_windows = max(num_windows, sum(2 * length > capacity for length in lengths))
    while True:
        windows = partition(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [sorted(items) for _, items in windows]
        num_windows += max(math.ceil(overflow / capacity), num_windows // 200)
