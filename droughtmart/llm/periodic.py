"""Detect and collapse consecutively repeated word sequences in text.

A *run* is a maximal span of words that repeats with a minimal *period*. Runs are found by internal pattern matching
(Kociumaka et al. 2015). A long run contains a dyadic block, at least half its period long, that recurs one period
later. For each repeated block, range successor queries on a wavelet tree over the suffix array find its occurrences
in the following window. These form an arithmetic progression, in which only one offset can be the period.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from droughtmart.llm.arrays import (
    lengths_to_offsets,
    segment_indices,
    positions_in_segment,
    find_run_offsets,
)
from droughtmart.llm.frames import with_struct_fields
from droughtmart.llm.suffixes import SuffixArray, WaveletTree, longest_common_extension
from droughtmart.llm.texts import make_text_udf, split_words, remove_word_spans

_RUN_FIELDS = ["start", "length", "period"]
_SLICE_BYTES = 2**19
_BLOCKS_AT_ONCE = 2**15


def _build_token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token IDs and text offsets. Each text ends in a sentinel and shares no ID with another."""
    words = split_words(texts)
    sentinel = len(words.vocabulary)
    offsets = lengths_to_offsets(words.counts + 1)
    return (
        segment_indices(offsets) * (sentinel + 1)
        + np.insert(words.codes, words.bounds[1:], sentinel),
        offsets,
    )


class _BlockMatcher:
    """Index of the dyadic blocks that repeat within a text, used to find their nearby occurrences."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._tokens = tokens
        self._places = positions_in_segment(offsets).astype(np.int32)
        # Block size -> (start positions of the repeated blocks, their suffix array ranges).
        self._repeated = {}
        suffixes = SuffixArray(tokens)
        while not suffixes.is_complete:
            blocks = (
                np.flatnonzero(suffixes.count[:: suffixes.depth] > 1).astype(np.int32)
                * suffixes.depth
            )
            range_starts = suffixes.first[blocks]
            self._repeated[suffixes.depth] = blocks, np.stack(
                [range_starts, range_starts + suffixes.count[blocks]]
            )
            suffixes.deepen()
        self._tree = WaveletTree(self._places[suffixes.order])

    def candidates(self, windows: int) -> Iterator[np.ndarray]:
        """Yield block starts (row 0) and candidate periods (row 1), searching ``windows`` windows after each block."""
        for size, (blocks, ranges) in self._repeated.items():
            for window in range(size, (windows + 1) * size, size):
                batches = (
                    slice(i, i + _BLOCKS_AT_ONCE)
                    for i in range(0, len(blocks) + 1, _BLOCKS_AT_ONCE)
                )
                matches = np.hstack(
                    [
                        self._periods(blocks[batch], ranges[:, batch], size, window)
                        for batch in batches
                    ]
                )
                # Adjacent blocks with the same period belong to one run, so deduplicate to extend it only once.
                chain_offsets = find_run_offsets(
                    matches[0] - size * np.arange(matches.shape[1]), matches[1]
                )
                yield matches[:, chain_offsets[:-1]]

    def _periods(
        self, blocks: np.ndarray, ranges: np.ndarray, size: int, window: int
    ) -> np.ndarray:
        """Return blocks that may be in a run with a period from ``window`` to ``window + size``, and those periods."""
        position = self._places[blocks].astype(np.int64)
        window_end = window + size
        period = self._tree.successor(ranges, position + window) - position
        in_window = (period > 0) & (period < window_end)
        blocks, position, period = (
            blocks[in_window],
            position[in_window],
            period[in_window],
        )
        next_period = (
            self._tree.successor(ranges[:, in_window], position + period + 1) - position
        )
        # Overlapping occurrences mean the block itself has period ``step``. In a run with a longer period, that
        # inner period soon breaks, and only the occurrence at the same distance from its own break can match.
        ambiguous = np.flatnonzero((next_period > 0) & (next_period < window_end))
        step = next_period[ambiguous] - period[ambiguous]
        block_lce, match_lce = (
            longest_common_extension(
                self._tokens, start, start + step, window_end + size
            )
            for start in (blocks[ambiguous], blocks[ambiguous] + period[ambiguous])
        )
        aligned = (
            (block_lce < window_end)
            & (match_lce >= block_lce)
            & ((match_lce - block_lce) % step == 0)
        )
        period[ambiguous] += match_lce - block_lce
        return np.delete(np.stack([blocks, period]), ambiguous[~aligned], axis=1)


def _find_runs(
    tokens: np.ndarray, offsets: np.ndarray, min_length: int, min_exponent: int
) -> np.ndarray:
    """Return the start, length and period of every run as three rows, sorted by start and then period."""
    run_batches = [np.empty((3, 0), np.int64)]
    for block, period in _BlockMatcher(tokens, offsets).candidates(
        windows=1 if min_exponent > 3 else 3
    ):
        backward_lce = longest_common_extension(
            tokens, block - 1, block + period - 1, len(tokens), step=-1
        )
        length = (
            backward_lce
            + period
            + longest_common_extension(tokens, block, block + period, len(tokens))
        )
        long_enough = length >= np.maximum(min_length, min_exponent * period)
        run_batches.append(
            np.stack([block - backward_lce, length, period])[:, long_enough]
        )
    # Deduplicate runs that were also found with a multiple of their period. For runs with the same start, the
    # longer one has the longer period, so sorting by length also sorts by period.
    runs = np.unique(np.hstack(run_batches), axis=1)
    return runs[:, find_run_offsets(runs[0], runs[1])[:-1]]


def _collapse_batch(
    texts: pa.Array, min_length: int, min_exponent: int
) -> pa.StructArray:
    tokens, offsets = _build_token_stream(texts)
    start, length, period = _find_runs(tokens, offsets, min_length, min_exponent)
    run_offsets = np.searchsorted(start, offsets)
    start = start - offsets[segment_indices(run_offsets)]
    repeat_spans = np.column_stack([start + period, start + length])
    collapsed = texts.cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(np.diff(run_offsets)):
        collapsed[row], _ = remove_word_spans(
            collapsed[row], repeat_spans[run_offsets[row] : run_offsets[row + 1]]
        )
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays([start, length, period], _RUN_FIELDS)
    )
    return pa.StructArray.from_arrays(
        [runs, pa.array(collapsed, pa.string())], ["runs", "text"]
    )


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Add a ``runs`` column and collapse each run in ``text`` to its first period.

    A run spans at least ``min_length`` words and ``min_exponent`` periods. Its ``start``, ``length`` and ``period``
    are measured in input words, and runs are sorted by start and then period. Runs may overlap or nest; a word is
    removed if it falls after the first period of any run containing it. The remaining text keeps its formatting.

    Each row is processed independently and returned once with its other columns unchanged, so duplicate rows get the
    same result and empty input returns no rows. Null or empty texts have no runs and are unchanged. Long texts are
    searched in full, in ``O(n log n)`` time and with about 100 bytes of memory per word.
    """
    if min_exponent < 3:
        raise ValueError("A run must repeat at least three times.")
    collapse_udf = make_text_udf(
        partial(_collapse_batch, min_length=min_length, min_exponent=min_exponent),
        "runs array<struct<start bigint, length bigint, period bigint>>, text string",
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, collapse_udf("text"), "runs", "text")
