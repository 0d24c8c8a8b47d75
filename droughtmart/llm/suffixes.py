"""Suffix arrays over concatenated token sequences, and the queries used for repeat detection.

Every sequence must end in a unique sentinel token so that matches cannot cross sequence boundaries.
"""

import numpy as np

from droughtmart.llm.arrays import find_run_offsets

_COMPARISON_BATCH_SIZE = 2**20


class SuffixArray:
    """A suffix array built by prefix doubling (Larsson and Sadakane 2007).

    ``order`` lists all suffixes sorted by their first ``depth`` tokens. Those sharing that prefix with the suffix at
    ``i`` are ``order[first[i] : first[i] + count[i]]``.
    """

    def __init__(self, tokens: np.ndarray):
        self.depth = 1
        self.order, self._tied = (
            np.arange(len(tokens), dtype=np.int32) for _ in range(2)
        )
        self.first, self.count = (np.empty(len(tokens), np.int32) for _ in range(2))
        self._break_ties(tokens)

    @property
    def is_complete(self) -> bool:
        """Whether the suffixes are fully sorted."""
        return not len(self._tied)

    def deepen(self) -> None:
        """Double the depth, re-sorting only the suffixes that are still tied."""
        tied = self.order[self._tied]
        self._break_ties(
            self.first[tied].astype(np.int64) << 32 | self.first[tied + self.depth]
        )
        self.depth *= 2

    def _break_ties(self, keys: np.ndarray) -> None:
        sort_order = np.argsort(keys)
        self.order[self._tied] = suffixes = self.order[self._tied[sort_order]]
        group_offsets = find_run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets).astype(np.int32)
        self.first[suffixes] = np.repeat(self._tied[group_offsets[:-1]], group_sizes)
        self.count[suffixes] = tie_counts = np.repeat(group_sizes, group_sizes)
        self._tied = self._tied[tie_counts > 1]


def longest_common_extension(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int, step: int = 1
) -> np.ndarray:
    """Return the match length at each pair of distinct positions, up to ``limit``. ``step=-1`` compares backwards."""
    lengths, active = np.zeros(len(left), np.int64), np.arange(len(left))
    num_compared, width = 0, 1
    while len(active) and num_compared < limit:
        width = min(
            2 * width,
            limit - num_compared,
            max(1, _COMPARISON_BATCH_SIZE // len(active)),
        )
        offsets = step * np.arange(num_compared, num_compared + width)
        left_tokens, right_tokens = (
            tokens.take(side[active, None] + offsets, mode="wrap")
            for side in (left, right)
        )
        mismatches = left_tokens != right_tokens
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active, num_compared = active[~has_mismatch], num_compared + width
    return lengths


class _BitLevel:
    """Rank index for one bit of every value: a one-byte relative count per position and an absolute count per 256."""

    def __init__(self, bits: np.ndarray):
        ones = np.zeros(len(bits) + 1, np.int32)
        np.cumsum(bits, out=ones[1:])
        self._zeros = len(bits) - int(ones[-1])
        self._coarse = ones[::256].astype(np.int64)
        self._fine = (ones - np.repeat(ones[::256], 256)[: len(ones)]).astype(np.uint8)

    def children(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to its 0-bit and 1-bit child ranges on the next level."""
        ones = self._coarse.take(ranges >> 8) + self._fine.take(ranges)
        return ranges - ones, self._zeros + ones


class WaveletTree:
    """Range order statistics over non-negative integers, with one bit vector per level (Claude and Navarro 2012)."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = values & (1 << shift) != 0
            self._levels.append((1 << shift, _BitLevel(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def successor(self, ranges: np.ndarray, lower_bound: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``lower_bound`` in each ``values[ranges[0] : ranges[1]]``, or -1 if none."""
        rank = self._count_below(ranges, lower_bound)
        valid_indices = np.flatnonzero(
            (rank < ranges[1] - ranges[0]) & (lower_bound < 1 << len(self._levels))
        )
        successors = np.full(len(lower_bound), -1)
        successors[valid_indices] = self._nth_smallest(
            ranges.take(valid_indices, axis=1), rank[valid_indices]
        )
        return successors

    def _count_below(self, ranges: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(bound), np.int64)
        for bit, level in self._levels:
            left, right = level.children(ranges)
            go_right = bound & bit != 0
            count += go_right * (left[1] - left[0])
            ranges = left + go_right * (right - left)
        return count

    def _nth_smallest(self, ranges: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rank), np.int64)
        for bit, level in self._levels:
            left, right = level.children(ranges)
            left_count = left[1] - left[0]
            go_right = rank >= left_count
            value = value + go_right * bit
            rank = rank - go_right * left_count
            ranges = left + go_right * (right - left)
        return value
