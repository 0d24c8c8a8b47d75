"""Tests for tokenization, swap-based bin packing and the round trip from texts to packed sequences."""

import json
import random
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from droughtmart.llm import tokens
from droughtmart.llm.bins import best_fit_decreasing, consolidate_bins
from droughtmart.llm.packing import assemble_sequences, pack_pieces
from droughtmart.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = (
    "It's ΟΔΟΣ İ e\u0301 \u0301x\xa0y\u2003z 12,5%! 😀",
    "a<|endoftext|>b 'll",
    "x" * 3000,
)


def fills(bins: list[list[int]], lengths: list[int]) -> list[int]:
    assert sorted(chain(*bins)) == list(range(len(lengths)))
    return [sum(lengths[item] for item in items) for items in bins]


def test_consolidation_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert fills(best_fit_decreasing(lengths, 10), lengths) == [8, 9, 3]
    assert fills(
        consolidate_bins(best_fit_decreasing(lengths, 10), lengths, 10), lengths
    ) == [10, 10]


def test_finds_two_for_one_swap_when_no_other_move_helps():
    lengths = [12, 7, 4, 4, 9, 4]
    assert fills(consolidate_bins([[0, 1], [2, 3, 4], [5]], lengths, 20), lengths) == [
        20,
        20,
    ]


def fewest_bins(lengths: list[int], capacity: int, loads: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(loads)
    *remaining, length = lengths
    candidates = {
        loads[:i] + (load + length,) + loads[i + 1 :]
        for i, load in enumerate((*loads, 0))
    }
    return min(
        fewest_bins(remaining, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def test_consolidation_is_optimal_on_small_inputs_where_best_fit_is_not():
    rng, excess_bins = random.Random(0), []
    for lengths in (rng.choices(range(20, 56), k=8) for _ in range(300)):
        initial_bins = best_fit_decreasing(lengths, 100)
        optimum = fewest_bins(lengths, 100)
        excess_bins.append(
            (
                len(initial_bins) - optimum,
                len(consolidate_bins(initial_bins, lengths, 100)) - optimum,
            )
        )
    before, after = zip(*excess_bins, strict=True)
    assert sum(before) > 20 and set(after) == {0}


def test_consolidation_closes_most_of_optimality_gap_on_hard_inputs():
    lengths = random.Random(0).choices(range(800, 1700), k=900)
    initial_bins = best_fit_decreasing(lengths, 4096)
    lower_bound = sum(lengths) / 4096
    loads = fills(consolidate_bins(initial_bins, lengths, 4096), lengths)
    assert max(loads) <= 4096 and len(loads) - lower_bound < 0.5 * (
        len(initial_bins) - lower_bound
    )


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(
    spark, tokenizer_dir, file, by_word
):
    texts = [
        *BLANK_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(30_000, 0),
        *(generate_text(i % 23, i) for i in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (None, "no id"),
        (999, "the \x01 separator itself"),
    ]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(make_documents_df(spark, rows)),
        tokenizer_dir / file,
        64,
        1,
        by_word,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 64, group_pieces=700)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) == sum(
        len(ids) for _, ids in encoded
    ) > 0.99 * 64 * len(sizes)


@pytest.mark.parametrize(
    "hindrance", ["none", "small memory", "equal hashes", "case kept"]
)
def test_word_encoder_matches_full_text_tokenization(
    tokenizer_dir, monkeypatch, hindrance
):
    config = json.loads(
        (tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8")
    )
    if hindrance == "small memory":
        monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 7)
    elif hindrance == "equal hashes":
        monkeypatch.setattr(
            tokens, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
        )
    elif hindrance == "case kept":
        config["normalizer"] = None
    encoder = tokens._WordEncoder(json.dumps(config))
    tokenizer = Tokenizer.from_str(json.dumps(config))
    borderline_text = "It's DONE, done? done.. Done,. .done a.b J\u030c x1. , <|endoftext|> <|ENDOFTEXT|> end</w>"
    borderline_text += " Été. día àÿ STRAßE, Йод! и\u0306 a×b"
    for texts in (
        [None, ""],
        [borderline_text, generate_text(300, 1)],
        [generate_text(300, 2), *EDGE_CASE_TEXTS, borderline_text],
        ["DONE,"],
        [""],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_merges_underfilled_sequences_across_groups(spark):
    pieces_df = spark.range(600).selectExpr("1 + id * 7 % 10 AS length")
    assert (
        pack_pieces(pieces_df, 100, group_pieces=30)
        .select("sequence_id")
        .distinct()
        .count()
        <= 3300 / 100 + 1
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 piece"):
        pack_pieces(spark.createDataFrame([(3,), (11,), (None,)], "length bigint"), 10)
