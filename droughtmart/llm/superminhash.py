"""Vectorized word shingling and SuperMinHash signatures (Ertl 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from droughtmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_indices,
    positions_in_segment,
    find_run_offsets,
    mix64,
    window_hashes,
)
from droughtmart.llm.texts import split_words

_ELEMENT_BATCH_SIZE = 2**16


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, and the set offsets.

    Only ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short one still produces a full shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[
        np.arange(len(words.codes)) + (width - 1) * segment_indices(words.bounds)
    ] = words.hashes()
    offsets = lengths_to_offsets(np.maximum(words.counts - width + 1, words.counts > 0))
    text_ids = segment_indices(offsets)
    shingles = window_hashes(hashes, width)[
        padded_offsets[text_ids] + positions_in_segment(offsets)
    ]
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = find_run_offsets(text_ids, shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _add_elements(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``signatures`` in place with a batch of set elements.

    Each element permutes the slots and generates a value of rank ``rank`` for its ``rank``-th slot, which keeps the
    minimum. The Fisher-Yates shuffles of all elements advance in lockstep. A set stops early once all its slots hold
    a value below the next rank, which takes a single step for a large set.
    """
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    active_sets = np.unique(set_ids)
    is_active = np.ones(len(signatures), bool)
    for rank in range(size):
        elements = elements + GOLDEN_GAMMA
        random_bits = mix64(elements)
        swap_indices = (
            offsets + rank + ((random_bits >> 32) * (size - rank) >> 32).view(np.int64)
        )
        slot = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * size + slot,
            (random_bits & 0xFFFFFFFF) | (rank << 32),
        )
        finished = signatures[active_sets].max(axis=1) >> 32 <= rank
        if finished.all():
            return
        if finished.any():
            is_active[active_sets[finished]], active_sets = (
                False,
                active_sets[~finished],
            )
            active_mask = is_active[set_ids]
            elements = elements[active_mask]
            set_ids = set_ids[active_mask]
            offsets = offsets[active_mask]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a ``size``-slot signature per set. Slots match with probability equal to the sets' Jaccard similarity.

    Each element assigns each rank to exactly one slot. This spreads the minima across elements, giving the fraction
    of matching slots a lower variance than with independent hashes.
    """
    signatures = np.full((len(offsets) - 1, size), np.iinfo(np.uint64).max)
    set_ids = segment_indices(offsets)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        _add_elements(signatures, elements[batch], set_ids[batch])
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of consecutive slots, seeded by band index so keys differ across bands."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for slots in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix64(keys * GOLDEN_GAMMA + slots)
    return keys.view(np.int64)
