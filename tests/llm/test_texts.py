"""Test word tokenisation, text batching and sliding-window operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from droughtmart.llm.arrays import sliding_reduce, window_hashes
from droughtmart.llm.texts import count_words, iter_slices, split_words, texts_to_bytes
from tests.llm.corpus import words_of

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("ab é😀\t\n\x0b\x0c\r\x00\x1c\x85\xa0\u2003", max_size=12),
    min_size=2,
    max_size=20,
)


@settings(database=None, deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_splits_words_on_ascii_whitespace_only(texts):
    array = pa.array(texts, pa.string())[1:]
    expected = [words_of(text) for text in texts[1:]]
    tokens = split_words(array)
    assert [
        tokens.vocabulary.take(codes).to_pylist()
        for codes in np.split(tokens.codes, tokens.bounds[1:-1])
    ] == expected
    assert count_words(array).to_pylist() == [len(words) for words in expected]
    data, offsets = texts_to_bytes(array)
    assert [bytes(text).decode() for text in np.split(data, offsets[1:-1])] == [
        text or "" for text in texts[1:]
    ]


def test_slices_cover_all_rows_and_end_after_oversized_text():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "d", "e"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_slices(texts, limit=6)
    ] == [(0, 3), (3, 4), (4, 6)]


def test_sliding_reductions_and_hashes_match_window_contents():
    values = np.random.default_rng(0).integers(0, 3, 400).astype(np.uint64)
    for width in (1, 2, 5, 7):
        windows = np.lib.stride_tricks.sliding_window_view(values, width)
        assert (
            sliding_reduce(np.minimum, values, width).tolist()
            == windows.min(axis=1).tolist()
        )
        window_hash_pairs = set(
            zip(map(bytes, windows), window_hashes(values, width), strict=True)
        )
        assert (
            len(window_hash_pairs)
            == len({window for window, _ in window_hash_pairs})
            == len({hash_value for _, hash_value in window_hash_pairs})
        )
    assert len(window_hashes(values[:3], 5)) == 0
