"""Pack items into windows using the Karmarkar-Karp multiway differencing method."""

import heapq
import math
from collections.abc import Sequence

# A window's total load and the indices of its items.
PackedWindow = tuple[int, list[int]]


def balance_windows(lengths: Sequence[int], num_windows: int) -> list[PackedWindow]:
    """Partition items into at most ``num_windows`` windows with nearly equal loads.

    Each item starts as its own partial partition, with all other windows empty. The two partitions
    with the largest difference between maximum and minimum load are merged, pairing the heaviest
    windows of one with the lightest of the other, until a single partition remains.
    """
    heap = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, max_load, larger = heapq.heappop(heap)
        _, _, other_max_load, smaller = heapq.heappop(heap)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(
            max_load, other_max_load, _merge_partitions(larger, smaller, num_windows)
        )
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(heap, (min_load - max_load, tiebreaker, max_load, larger))
    return heap[0][-1] if heap else []


def fill_windows(lengths: Sequence[int], capacity: int) -> list[PackedWindow]:
    """Pack items, starting from the minimum window count and adding more until none overflows."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"an item is longer than the capacity of {capacity}")
    num_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = balance_windows(lengths, num_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return windows
        num_windows += max(math.ceil(overflow / capacity), num_windows // 512)


def _merge_partitions(
    larger: list[PackedWindow], smaller: list[PackedWindow], num_windows: int
) -> int:
    """Merge ``smaller`` into the ``larger`` heap in place and return the maximum merged load.

    Empty windows are not stored, so the cost scales with ``smaller`` rather than ``num_windows``.
    """
    num_empty = min(num_windows - len(larger), len(smaller))
    lightest_windows = [(0, []) for _ in range(num_empty)]
    lightest_windows += [heapq.heappop(larger) for _ in range(len(smaller) - num_empty)]
    max_load = 0
    for (load, items), (other_load, other_items) in zip(
        lightest_windows, sorted(smaller, reverse=True), strict=True
    ):
        items += other_items
        heapq.heappush(larger, (load + other_load, items))
        max_load = max(max_load, load + other_load)
    return max_load
