"""Tests for passage deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from droughtmart.llm import passages
from droughtmart.llm.passages import find_repeats, remove_repeats
from droughtmart.operators import joins
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    generate_words,
    words_of,
)
from tests.support import collect_tuples


def brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, words_of(text)) for doc_id, text in rows]
    first_doc_ids, result = {}, []
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = () if doc_id is None else range(len(words) - window + 1)
        removed = {
            pos + i
            for pos in starts
            if first_doc_ids[tuple(words[pos : pos + window])] < doc_id
            for i in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return sorted(result, key=repr)


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    cleaned_rows = remove_repeats(
        with_clashing_columns(make_documents_df(spark, rows)), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in cleaned_rows
    ]
    assert sorted(actual, key=repr) == brute_force_deduplicate(rows, window)
    assert all(row.spans == row.text_hash == "mine" for row in cleaned_rows)


def test_handles_duplicate_edited_periodic_edge_case_and_long_texts(spark):
    passage = generate_words(120, 1)
    long_doc = generate_words(12_000, 2)
    rows = [
        (5, " ".join(generate_words(30, 3) + passage + generate_words(30, 4))),
        (6, "\n ".join(passage[:49] + ["edit"] + passage[50:100])),
        (-7, " ".join(passage[60:115])),
        (8, " ".join(passage).upper()),
        (9, f"{generate_text(60, 5)} " * 3),
        (10, "la " * 70),
        (11, "la " * 5000),
        (12, " ".join(long_doc)),
        (2**62, " ".join(long_doc[7:9000] + ["edit"] + long_doc[9000:])),
        *[(13, generate_text(80, 6))] * 2,
        (13, generate_text(80, 6) + " " + " ".join(passage)),
        (None, " ".join(passage)),
        *enumerate(BLANK_TEXTS, 20),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(
    ("window", "alphabet"),
    [(1, "abcdefghijklmnopqrstuvwxyz"), (7, ("a", "aa", "é\x00"))],
)
def test_dense_overlaps_with_oversized_shards_and_no_broadcast(
    spark, monkeypatch, window, alphabet
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    rng = random.Random(window)
    common_phrase = " ".join(rng.choices(alphabet, k=12))
    texts = (" ".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(150))
    rows = [
        (i, f"{text} {common_phrase} {i}" if i % 3 == 0 else text)
        for i, text in enumerate(texts)
    ]
    assert_matches_brute_force(spark, rows, window, shard_characters=600)


def test_automaton_input_scales_linearly_when_documents_share_a_phrase(spark):
    def make_rows(n_docs: int) -> list[tuple]:
        return [
            (
                i,
                f"{generate_text(10, i // 2)} {generate_text(45, 10**6)} {generate_text(10, 10**5 + i // 2)}",
            )
            for i in range(n_docs)
        ]

    def measure_workload(n_docs: int) -> tuple[int, int]:
        segments_df = passages._build_segments(
            make_documents_df(spark, make_rows(n_docs)), 50
        )
        patterns_df, texts_df = passages._assign_automata(
            passages._find_shared_passages(segments_df, 50), segments_df, 50, limit=4000
        )
        return (
            patterns_df.select("automaton").distinct().count(),
            texts_df.selectExpr("sum(length(text))").first()[0],
        )

    (base_automata, base_chars), (scaled_automata, scaled_chars) = measure_workload(
        200
    ), measure_workload(400)
    assert (
        scaled_automata > 1.7 * base_automata > 10 and scaled_chars < 2.2 * base_chars
    )
    assert_matches_brute_force(spark, make_rows(200), 50, shard_characters=4000)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "one two three"),
        (2, " Title\n\none  two\tthree\nThe  end.\n"),
        (3, None),
    ]
    cleaned_df = remove_repeats(make_documents_df(spark, rows), window=3)
    assert sorted(collect_tuples(cleaned_df, "doc_id", "text")) == [
        rows[0],
        (2, " Title\n\nThe  end.\n"),
        rows[2],
    ]


def test_splits_passages_at_occurrence_ends_and_finds_all_occurrences(spark):
    repeats = find_repeats(
        make_documents_df(
            spark, [(1, "x a b c d y"), (2, "a b c d"), (3, "z z a b c")]
        ),
        window=2,
    )
    assert sorted(collect_tuples(repeats.passages, "text", "first_doc_id")) == [
        ("a b c", 1),
        ("c d", 1),
    ]
    occurrences = sorted(
        collect_tuples(repeats.occurrences, "doc_id", "start", "n_words")
    )
    assert occurrences == [(1, 1, 3), (1, 3, 2), (2, 0, 3), (2, 2, 2), (3, 2, 3)]
