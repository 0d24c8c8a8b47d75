"""Tests for prediction by partial matching (PPM) against a byte-by-byte reference coder and on unseen texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from droughtmart.llm.language import (
    fit_language_model,
    sample_by_language,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    BLANK_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_tuples

TRAINING_ROWS = [
    (seed, generate_text(40, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(20)
]


def iter_byte_contexts(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield padded[pos], [padded[pos - depth : pos] for depth in range(order, -1, -1)]


def code_length(text: str, training_texts: list[str], order: int) -> float:
    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for byte, contexts in (
        pair
        for training_text in training_texts
        for pair in iter_byte_contexts(training_text, order)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    rows = [
        *TRAINING_ROWS,
        TRAINING_ROWS[0],
        (90, None, "north"),
        (91, "", "silent"),
        (92, "xyz", None),
    ]
    model = fit_language_model(
        with_clashing_columns(make_documents_df(spark, rows)), order
    )
    texts = [
        generate_text(15, 99, "south"),
        "",
        "q",
        "never seen: 日本語 \x00",
        TRAINING_ROWS[0][1],
    ]
    assert list(model.trees) == sorted(SYLLABLES)
    for lang, bits in zip(
        model.trees, model.code_lengths(pa.array(texts)), strict=True
    ):
        training_texts = [
            text for _, text, doc_lang in rows if text and doc_lang == lang
        ]
        assert bits == pytest.approx(
            [code_length(text, training_texts, order) for text in texts]
        )


def test_training_size_limit_preserves_rare_languages_and_all_observed_contexts(spark):
    majority_rows = [
        (100 + seed, generate_text(40, seed), "north") for seed in range(400)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *majority_rows,
            *TRAINING_ROWS[20:23],
            (99, generate_text(4000, 1, "east"), "east"),
        ],
    )
    sample = collect_tuples(sample_by_language(docs_df, 30_000))
    model = fit_language_model(docs_df, max_bytes=30_000)
    texts_by_lang = {
        lang: [text for doc_lang, text in sample if doc_lang == lang]
        for lang in model.trees
    }
    assert 8_000 < len("".join(texts_by_lang["north"])) <= 10_000 and (
        len(texts_by_lang["south"]),
        len(texts_by_lang["east"]),
    ) == (3, 1)
    for lang, (bits,) in zip(
        model.trees,
        model.code_lengths(pa.array([generate_text(300, 999)])),
        strict=True,
    ):
        assert bits == pytest.approx(
            code_length(generate_text(300, 999), texts_by_lang[lang], 3)
        )
    for context in (b"the", b"g e", b"\xff\xff\xff", b"zzz"):
        ngrams = int.from_bytes(context, "big") * 256 + np.arange(256)
        assert np.exp2(
            -model.trees["north"].code_lengths(ngrams)
        ).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_edge_case_and_long_texts(spark):
    model = fit_language_model(make_documents_df(spark, TRAINING_ROWS))
    rows = [
        (None, generate_text(6, seed, lang), lang)
        for lang in SYLLABLES
        for seed in (50, 50, 51, 52)
    ]
    rows += [(1, text, "und") for text in (*BLANK_TEXTS, "12 + 3 = 15 😀")]
    rows.append(
        (
            2,
            generate_text(2000, 1, "east")
            + f" {generate_text(100, 2, 'south')}" * 6000,
            "south",
        )
    )
    result = collect_tuples(
        with_language(with_clashing_columns(make_documents_df(spark, rows)), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert len(result) == len(rows)
    assert all(
        lang == predicted and (score == 0 if lang == "und" else 0.9 < score <= 1)
        for lang, predicted, score in result
    )


def test_handles_ties_and_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    empty_df = make_documents_df(spark, [])
    model = fit_language_model(docs_df)
    assert (
        collect_tuples(with_language(docs_df, model), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
    assert with_language(empty_df, model).collect() == []
    assert (
        collect_tuples(
            with_language(docs_df, fit_language_model(empty_df)),
            "lang_pred",
            "code_bits",
        )
        == [("und", None)] * 2
    )
