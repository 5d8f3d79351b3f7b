"""Multiway number partitioning using the Karmarkar-Karp differencing method (1982)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

# A window's total load and the indices of its items.
Window = tuple[int, list[int]]

# Each retry increases the window count by at least this fraction, which bounds the number of retries.
_MIN_GROWTH_RATE = 0.002


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows of at most `capacity` and return the item indices of each window.

    No item may exceed `capacity`. The window count starts at a lower bound and grows with the overflow until all fit.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"an item of {max(sizes)} cannot fit a window of {capacity}")
    window_count = max(
        1, math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    while True:
        windows = partition_balanced(sizes, window_count)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        window_count += math.ceil(
            max(overflow / capacity, window_count * _MIN_GROWTH_RATE)
        )


def partition_balanced(sizes: Sequence[int], window_count: int) -> list[Window]:
    """Partition items into `window_count` windows of near-equal load. Empty windows are omitted.

    Each item starts as its own partial partition. The two partitions with the largest difference between maximum and
    minimum load are merged so that their imbalances offset each other, until a single partition remains.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tie_breaker, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(
            max_load,
            other_max_load,
            _merge_partitions(windows, other_windows, window_count),
        )
        min_load = windows[0][0] if len(windows) == window_count else 0
        heapq.heappush(
            partitions, (min_load - max_load, tie_breaker, max_load, windows)
        )
    return partitions[0][-1] if partitions else []


def _merge_partitions(
    heap: list[Window], other_windows: list[Window], window_count: int
) -> int:
    """Merge `other_windows` into `heap`, pairing largest loads with smallest, and return the maximum merged load.

    Empty windows are not stored, so the cost depends on the size of the smaller partition, not on `window_count`.
    """
    other_windows.sort(reverse=True)
    empty_count = window_count - len(heap)
    merged = other_windows[:empty_count]
    for load, items in other_windows[empty_count:]:
        min_load, min_load_items = heapq.heappop(heap)
        merged.append((load + min_load, items + min_load_items))
    for window in merged:
        heapq.heappush(heap, window)
    return max(merged)[0]
