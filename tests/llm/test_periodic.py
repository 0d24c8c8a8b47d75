"""Test repeated-word run detection on synthetic texts against a brute-force search of every period and offset."""

import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from droughtmart.llm import jobs, periodic
from droughtmart.llm.periodic import collapse_runs
from droughtmart.llm.suffixes import SuffixArray, WaveletTree
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_tuples


def reference_runs(
    words: list[str], min_length: int = 6, min_exponent: int = 4
) -> list[tuple[int, int, int]]:
    smallest_period = {}
    codes = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_exponent + 1):
        breaks = np.flatnonzero(
            np.concatenate([[True], codes[period:] != codes[:-period], [True]])
        )
        lengths = np.diff(breaks) - 1 + period
        for span_index in np.flatnonzero(
            lengths >= max(min_length, min_exponent * period)
        ):
            smallest_period.setdefault(
                (int(breaks[span_index]), int(lengths[span_index])), period
            )
    return sorted(
        ((*span, period) for span, period in smallest_period.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def reference_report(doc_id: int, words: list[str]) -> tuple:
    runs = reference_runs(words)
    start, length, period = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None)
    )
    hash_inputs = (
        "".join("%d,%d,%d\n" % run for run in runs),
        " ".join(reference_collapse(words, runs)),
    )
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        runs and 1000 * length // period or None,
        *digests,
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(0, 3))
    pattern = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (
        generate_nested_repeats(rng, 0)
        + pattern * rng.randint(1, 6)
        + pattern[: rng.randint(0, len(pattern))]
    )


def assert_matches_reference(
    texts: list[list[str]], min_length: int, min_exponent: int
) -> None:
    results = periodic._collapse_batch(
        pa.array(map(" ".join, texts)), min_length, min_exponent
    ).to_pylist()
    for words, result in zip(texts, results, strict=True):
        expected = reference_runs(words, min_length, min_exponent)
        assert [tuple(run.values()) for run in result["runs"]] == expected, words
        assert words_of(result["text"]) == reference_collapse(words, expected)


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(values):
    tokens = [*values, -1]
    suffix_array = SuffixArray(np.array(tokens))
    while not suffix_array.is_complete:
        suffix_array.deepen()
    assert suffix_array.order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


def test_range_successors_match_linear_scan():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1000, 1500)
    lower_bounds = rng.integers(0, 1100, 3000)
    ranges = np.sort(rng.integers(0, 1501, (2, 3000)), axis=0)
    scan_results = (
        values[low:high][values[low:high] >= bound]
        for low, high, bound in zip(*ranges, lower_bounds, strict=True)
    )
    assert WaveletTree(values).successor(ranges, lower_bounds).tolist() == [
        min(matches, default=-1) for matches in scan_results
    ]


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (1, 3), (9, 5)])
def test_runs_match_reference_for_binary_sequences_and_nested_repeats(
    min_length, min_exponent
):
    rng = random.Random(min_exponent)
    assert_matches_reference(
        [list(letters) for letters in product("ab", repeat=12)],
        min_length,
        min_exponent,
    )
    assert_matches_reference(
        [generate_nested_repeats(rng, rng.randint(1, 4)) for _ in range(400)],
        min_length,
        min_exponent,
    )


def test_detects_nested_runs_with_minimum_exponent_at_every_alignment(monkeypatch):
    monkeypatch.setattr(periodic, "_BLOCKS_AT_ONCE", 1000)
    patterns = [
        list(inner * repeats + "z")
        for inner in ("a", "ab", "aab")
        for repeats in range(1, 12)
    ]
    rotations = [
        pattern[offset:] + pattern[:offset]
        for pattern in patterns
        for offset in range(0, len(pattern), 3)
    ]
    assert_matches_reference(
        [["x"] * shift + pattern * 4 for pattern in rotations for shift in range(5)],
        6,
        4,
    )


def test_collapse_runs_preserves_whitespace_and_edge_case_rows(spark):
    rows = [
        (1, " So:\n\tgo on go\non go on  go on go end\n"),
        (None, "é é é é é é"),
        (2, "no no no no no"),
    ] * 2
    rows += [(3, text) for text in BLANK_TEXTS]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    result_df = collapse_runs(docs_df)
    assert collect_tuples(result_df, "text", "runs") == [
        *[
            (" So:\n\tgo on end\n", [(1, 9, 2)]),
            ("é ", [(0, 6, 1)]),
            ("no no no no no", []),
        ]
        * 2,
        *((text, []) for text in BLANK_TEXTS),
    ]
    assert collect_tuples(result_df.drop("text", "runs")) == collect_tuples(
        docs_df.drop("text", "runs")
    )
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="three times"):
        collapse_runs(docs_df, min_exponent=2)


def test_long_texts_are_searched_without_truncation(spark):
    pattern = " ".join(f"w{index}" for index in range(70_001))
    docs_df = make_documents_df(
        spark,
        [
            (1, "la " * 500_000),
            (2, f"start {' '.join([pattern] * 4)} fin fin fin fin fin fin"),
        ],
    )
    actual = collect_tuples(collapse_runs(docs_df), "runs", "text")
    assert actual == [
        ([(0, 500_000, 1)], "la "),
        ([(1, 280_004, 70_001), (280_005, 6, 1)], f"start {pattern} fin "),
    ]


def test_report_selects_earliest_longest_run(spark):
    texts = [
        "a b " * 4 + "c " * 8,
        "a a a a a a b " * 4,
        generate_text(300, 1),
        *BLANK_TEXTS,
    ]
    expected = [
        reference_report(doc_id, words_of(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_tuples(
            jobs.build_periodic_run_report(
                make_documents_df(spark, list(enumerate(texts)))
            )
        )
        == expected
    )
    assert expected[0][1:6] == (2, 0, 8, 2, 4000)
