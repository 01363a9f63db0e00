"""Bin packing over a histogram of item lengths, so that planning cost depends only on the bin capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A number of identically packed bins, with their contents as (length, count) pairs in placement order."""

    bins: int
    contents: tuple[tuple[int, int], ...]


def _find_best_pair(items: list[int], free_space: int) -> tuple[int, int]:
    """Return the indices in ascending `items` of the pair with the largest sum that fits, outermost on ties."""
    low = 0
    high = len(items) - 1
    best_pair = (0, 1)
    best_sum = 0
    while low < high:
        if (total := items[low] + items[high]) > free_space:
            high -= 1
        else:
            if total > best_sum:
                best_pair, best_sum = (low, high), total
            low += 1
    return best_pair


def find_dominant_completion(
    items: list[int], free_space: int
) -> tuple[int, ...] | None:
    """Return up to two of the ascending `items` that dominate every other set fitting in `free_space`, or None.

    A set dominates another if the other can be partitioned into subsets that each fit in place of one of its
    items. Swapping them in any packing needs no extra bin, so some optimal packing uses the dominant set
    (Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem").
    """
    items = items[: bisect_right(items, free_space)]
    if len(items) < 2 or items[-1] == free_space or sum(items[:2]) > free_space:
        return tuple(items[-1:])
    if len(items) > 2 and sum(items[:3]) <= free_space:
        return None
    low, high = _find_best_pair(items, free_space)
    if items[-1] >= items[low] + items[high]:
        return (items[-1],)
    if items[high] == items[-1] and (
        high - low <= 2 or items[low + 1] + items[low + 2] > free_space
    ):
        return items[high], items[low]
    return None


def reduce_by_dominance(
    length_counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Finalize dominant bins until no more are found. Return their patterns and the remaining item counts."""
    remaining, patterns = +Counter(length_counts), []
    # The dominance checks inspect at most four items of the same length.
    items = sorted(
        length for length, count in remaining.items() for _ in range(min(count, 4))
    )
    prev_num_patterns = None
    while prev_num_patterns != len(patterns):
        prev_num_patterns = len(patterns)
        for length in sorted(remaining, reverse=True):
            while remaining[length]:
                index = bisect_left(items, length)
                completion = find_dominant_completion(
                    items[:index] + items[index + 1 :], capacity - length
                )
                if completion is None:
                    break
                # A set stays dominant as items are removed, so repeat it as often as the counts allow.
                contents = Counter([length, *completion])
                num_bins = min(
                    remaining[size] // items_per_bin
                    for size, items_per_bin in contents.items()
                )
                patterns.append(BinPattern(num_bins, tuple(contents.items())))
                for size, items_per_bin in contents.items():
                    remaining[size] -= num_bins * items_per_bin
                    items[bisect_left(items, size) : bisect_right(items, size)] = [
                        size
                    ] * min(remaining[size], 4)
    return patterns, +remaining


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin that fits it. Identical bins are filled as a batch."""
    groups = [(capacity, BinPattern(sum(length_counts.values()), ()))]
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space, (num_bins, contents) = groups.pop(
                bisect_left(groups, (length,))
            )
            # The chosen bin remains the best fit for this length until it runs out of space.
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            insort(
                groups,
                (
                    free_space - items_per_bin * length,
                    BinPattern(num_filled, (*contents, (length, items_per_bin))),
                ),
            )
            if num_filled < num_bins:
                insort(
                    groups, (free_space, BinPattern(num_bins - num_filled, contents))
                )
            remaining -= num_filled * items_per_bin
    return [pattern for _, pattern in groups if pattern.contents]
