"""Bin packing on a histogram of lengths: the reduction of Martello and Toth (1990), then best fit decreasing.

Items of the same length are interchangeable, so bins with identical contents are processed as a group. Time and memory
depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of ``number`` identical bins, each holding the ``(length, item count)`` pairs in ``content``."""

    number: int
    content: tuple[tuple[int, int], ...]


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack ``counts[length]`` items of each length into few bins. Return at most a few bin groups per length."""
    fixed_bins, remaining_counts = fix_dominant_sets(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining_counts, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins guaranteed to be part of some optimal packing, and the counts of the remaining items.

    Of two sets that contain a given item, A dominates B if B's items can be partitioned so that each subset fits in
    place of a distinct item of A. A set of up to three items that dominates all alternatives is fixed as a bin.
    Removing items only removes alternatives, so the same set is fixed repeatedly until its items run out.
    """
    remaining = _RemainingItems(counts)
    fixed_bins: list[BinGroup] = []
    prev_n_groups = None
    while prev_n_groups != len(fixed_bins):
        prev_n_groups = len(fixed_bins)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                dominant_set := _find_dominant_set(remaining, length, capacity)
            ):
                content = Counter(dominant_set)
                n_bins = min(
                    remaining.counts[item] // copies for item, copies in content.items()
                )
                for item, copies in content.items():
                    remaining.take(item, copies * n_bins)
                fixed_bins.append(BinGroup(n_bins, tuple(content.items())))
    return fixed_bins, {
        length: remaining.counts[length] for length in remaining.lengths
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough residual capacity."""
    bins_by_residual: dict[int, list[BinGroup]] = defaultdict(list)
    residuals: list[int] = []

    def add_bins(residual: int, bins: BinGroup) -> None:
        if bins.number:
            bins_by_residual[residual].append(bins)
            insort(residuals, residual)

    for length in sorted(counts, reverse=True):
        n_remaining = counts[length]
        while n_remaining:
            idx = bisect_left(residuals, length)
            is_open = idx < len(residuals)
            residual = residuals.pop(idx) if is_open else capacity
            bins = (
                bins_by_residual[residual].pop()
                if is_open
                else BinGroup(n_remaining, ())
            )
            # Once a bin receives an item, it remains the best fit for that length until no more such items fit.
            items_per_bin = min(residual // length, n_remaining)
            n_filled = min(bins.number, n_remaining // items_per_bin)
            add_bins(
                residual - items_per_bin * length,
                BinGroup(n_filled, (*bins.content, (length, items_per_bin))),
            )
            if is_open:
                add_bins(residual, BinGroup(bins.number - n_filled, bins.content))
            n_remaining -= n_filled * items_per_bin
    return [
        bins
        for residual in sorted(bins_by_residual)
        for bins in bins_by_residual[residual]
    ]


class _RemainingItems:
    """A multiset of the items not yet packed. Search methods skip the items in ``exclude``."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = Counter(counts)
        self.lengths = sorted(+self.counts)

    def take(self, length: int, n_items: int) -> None:
        self.counts[length] -= n_items
        if not self.counts[length]:
            self.lengths.remove(length)

    def longest(self, max_length: int, exclude: list[int]) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        for idx in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[self.lengths[idx]] > exclude.count(self.lengths[idx]):
                return self.lengths[idx]
        return 0

    def fit_together(
        self, n_items: int, longer_than: int, capacity: int, exclude: list[int]
    ) -> bool:
        """Return whether some ``n_items`` items, each longer than ``longer_than``, fit together in ``capacity``."""
        shortest = list(islice(self._ascending(longer_than, exclude), n_items))
        return len(shortest) == n_items and sum(shortest) <= capacity

    def _ascending(self, longer_than: int, exclude: list[int]) -> Iterator[int]:
        for idx in range(bisect_right(self.lengths, longer_than), len(self.lengths)):
            length = self.lengths[idx]
            yield from repeat(length, self.counts[length] - exclude.count(length))


def _find_dominant_set(
    remaining: _RemainingItems, item: int, capacity: int
) -> list[int] | None:
    residual = capacity - item
    second_item = remaining.longest(residual, [item])
    if not second_item:
        return [item]
    if second_item == residual or not remaining.fit_together(2, 0, residual, [item]):
        return [item, second_item]
    if remaining.fit_together(3, 0, residual, [item]):
        return None
    # Every alternative adds either one item, which second_item dominates, or two items.
    if third_item := remaining.longest(residual - second_item, [item, second_item]):
        return (
            None
            if remaining.fit_together(2, third_item, residual, [item])
            else [item, second_item, third_item]
        )
    for shorter in remaining.lengths[: bisect_right(remaining.lengths, residual // 2)]:
        is_available = remaining.counts[shorter] > (shorter == item)
        if (
            is_available
            and shorter + remaining.longest(residual - shorter, [item, shorter])
            > second_item
        ):
            return None
    return [item, second_item]
