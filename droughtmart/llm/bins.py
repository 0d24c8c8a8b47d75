"""Bin packing using best-fit decreasing, followed by a local search that swaps items between underfull bins."""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np

# Each bin is a list of item indices.
Bins = list[list[int]]


def best_fit_decreasing(lengths: list[int], capacity: int) -> Bins:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    bins, by_free_space = [], []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect_left(by_free_space, (lengths[item], 0))
        if position == len(by_free_space):
            by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = by_free_space.pop(position)
        bins[bin_id].append(item)
        insort(by_free_space, (free_space - lengths[item], bin_id))
    return bins


def _get_swap_candidates(
    items: list[int], lengths: list[int]
) -> dict[int, tuple[int, ...]]:
    """Return subsets of zero, one or two items that a bin can swap out, keyed by total length."""
    ordered = sorted(items, key=lengths.__getitem__)
    candidates = [
        item
        for i, item in enumerate(ordered)
        if i < 2 or lengths[item] != lengths[ordered[i - 2]]
    ]
    pairs = {
        lengths[first] + lengths[second]: (first, second)
        for first, second in combinations(candidates, 2)
    }
    return pairs | {lengths[item]: (item,) for item in candidates} | {0: ()}


class _SwapIndex:
    """Tracks bin contents and indexes the swap candidates of all underfull bins in two flat arrays."""

    def __init__(self, bins: Bins, lengths: list[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self.lengths = lengths
        self.capacity = capacity
        self.fills = np.zeros(len(bins), np.int64)
        self.holder = self.offered = np.empty(0, np.int64)
        self._list(range(len(bins)))

    def is_underfull(self, bin_id: int) -> bool:
        return 0 < self.fills[bin_id] < self.capacity

    def _list(self, bin_ids: range | tuple[int, ...]) -> None:
        for bin_id in bin_ids:
            self.fills[bin_id] = sum(self.lengths[item] for item in self.bins[bin_id])
        entries = [
            (i, total)
            for i in bin_ids
            if self.is_underfull(i)
            for total in _get_swap_candidates(self.bins[i], self.lengths)
        ]
        new_ids, new_totals = np.array(entries, np.int64).reshape(-1, 2).T
        keep = ~np.isin(self.holder, bin_ids)
        self.holder, self.offered = np.append(self.holder[keep], new_ids), np.append(
            self.offered[keep], new_totals
        )

    def drain(self, source: int) -> bool:
        """Apply the swap out of ``source`` that most increases the sum of squared loads. Return False if none does."""
        candidates = _get_swap_candidates(self.bins[source], self.lengths)
        totals = np.array(sorted(candidates))
        target_loads = self.fills[self.holder]
        out_totals = totals[
            np.searchsorted(
                totals, self.offered + self.capacity - target_loads, "right"
            )
            - 1
        ]
        net_transfer = np.where(
            self.holder == source, 0, out_totals - self.offered
        ).clip(0)
        gain = net_transfer * (target_loads - self.fills[source] + net_transfer)
        best = gain.argmax()
        if gain[best] <= 0:
            return False
        target = self.holder[best]
        outgoing = candidates[out_totals[best]]
        incoming = _get_swap_candidates(self.bins[target], self.lengths)[
            self.offered[best]
        ]
        self.bins[source] = [
            item for item in self.bins[source] if item not in outgoing
        ] + list(incoming)
        self.bins[target] = [
            item for item in self.bins[target] if item not in incoming
        ] + list(outgoing)
        self._list((source, target))
        return True


def consolidate_bins(
    bins: Bins,
    lengths: list[int],
    capacity: int,
    max_stalled_passes: int = 2,
    gather: bool = False,
) -> Bins:
    """Reduce the bin count by moving items between underfull bins, or swapping up to two in each direction.

    Each step increases the sum of squared bin loads, which concentrates free space until a bin is empty. Each pass
    visits the bins in ascending order of load. The search stops at the lower bound implied by the total length, when
    no improving step remains, or after ``max_stalled_passes`` consecutive passes that empty no bin. With ``gather``,
    it continues after reaching the lower bound to concentrate the free space in as few bins as it can.
    """
    index = _SwapIndex(bins, lengths, capacity)
    stalled_passes = 0
    min_bins = 0 if gather else -(-sum(lengths) // capacity)
    while stalled_passes < max_stalled_passes:
        previous_loads = index.fills.copy()
        for source in np.argsort(previous_loads, kind="stable"):
            while (
                index.is_underfull(source)
                and np.count_nonzero(index.fills) > min_bins
                and index.drain(source)
            ):
                pass
        if np.array_equal(index.fills, previous_loads):
            break
        stalled_passes = (
            0
            if np.count_nonzero(index.fills) < np.count_nonzero(previous_loads)
            else stalled_passes + 1
        )
    return [items for items in index.bins if items]
