"""Test the convolutional toxicity classifier and its thresholds, using nonsense words as synthetic insults."""

import random
import tracemalloc
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from droughtmart.llm import toxicity
from droughtmart.llm.convnet import ConvNet, TrainingConfig, train
from droughtmart.llm.toxicity import (
    drop_toxic,
    calibrate_language_thresholds,
    screen_toxicity,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    generate_words,
)
from tests.support import collect_tuples

INSULTS = ("Grumblewort!", "«snarvik»", "ZOGGLE")
LABELS_SCHEMA = "doc_id bigint, label int"


def text(number: int) -> str:
    """Generate a text, replacing one word with an insult in every fifth document."""
    words = generate_words(60, number)
    if number % 5 == 0:
        words[number % 59] = INSULTS[number % 3]
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = ConvNet(
        *(rng.normal(0, 0.3, shape) for shape in ((50, 2), (3, 4, 4), (4,), (4,), ()))
    )
    net.embeddings[0] = 0
    tokens = net.tokens(pa.array([generate_text(9, 1), "one", generate_text(5, 2)]))
    labels = np.array([1, 0, 1])
    dense_grads, row_indices, row_grads = net.gradients(tokens, labels)
    embedding_grads = np.zeros_like(net.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - net.predict(tokens))).mean()

    parameters = (
        net.embeddings[1:],
        net.kernels,
        net.biases,
        net.weights,
        net.intercept,
    )
    for parameter, gradient in zip(
        parameters, (embedding_grads[1:], *dense_grads), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        initial_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def random_net() -> ConvNet:
    rng = np.random.default_rng(1)
    net = ConvNet(
        *(rng.normal(0, 0.3, shape) for shape in ((5000, 2), (3, 4, 6), (6,), (6,), ()))
    )
    net.embeddings[0] = 0
    return net


@pytest.mark.parametrize("piece_bytes", [1, 25, 10**6])
def test_scores_match_reference_regardless_of_chunk_size(piece_bytes):
    net = random_net()
    texts = [
        "",
        "one",
        "é, ü!   " + "." * 60,
        *(generate_text(30, seed, "south") for seed in range(9)),
    ]

    def reference_score(document: str) -> float:
        rows = [
            net.tokens(pa.array([word])).rows[0]
            for word in document.split()
            if word.strip(".")
        ]
        inputs = [
            np.concatenate([net.embeddings[pair].min(axis=0) for pair in forms])
            for forms in rows
        ]
        logit = float(net.intercept)
        for filter_index, (bias, weight) in enumerate(
            zip(net.biases, net.weights, strict=True)
        ):
            windows = (
                zip(inputs[start:], net.kernels[:, :, filter_index], strict=False)
                for start in range(len(inputs) + 1)
            )
            logit += weight * max(
                0,
                bias
                + max(
                    sum(word @ kernel for word, kernel in window) for window in windows
                ),
            )
        return 1 / (1 + np.exp(-logit))

    assert net.score(pa.array(texts), piece_bytes) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_scores_32_mib_text_with_bounded_memory():
    net = random_net()
    pattern = f"{generate_text(2000, 1)} "
    texts = pa.array([pattern * (2**25 // len(pattern) + 1)])
    tracemalloc.start()
    score, (_, peak_bytes) = net.score(texts), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 64 * 2**20 and score == pytest.approx(
        net.score(pa.array([pattern * 2]))
    )


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    def make_example(number: int) -> str:
        words = generate_words(12, number % 7)
        position = random.Random(number).randrange(5)
        if number % 3 < 2:
            words[position], words[position + (1 if number % 3 == 0 else 6)] = (
                "go",
                "zoggle",
            )
        return " ".join(words)

    texts = pa.array(map(make_example, range(900)))
    labels = (np.arange(900) % 3 == 0).astype(int)
    net = train(texts[:600], labels[:600], TrainingConfig(buckets=2**12))
    assert ((net.predict(net.tokens(texts[600:])) > 0.5) == labels[600:]).mean() > 0.95


def test_training_is_deterministic():
    texts = pa.array(map(text, range(50)))
    labels = (np.arange(50) % 5 == 0).astype(int)
    first, second = (
        astuple(train(texts, labels, TrainingConfig(buckets=2**10, least_steps=20)))
        for _ in range(2)
    )
    assert all(map(np.array_equal, first, second))


def test_screens_unlabelled_edge_case_and_long_documents(spark):
    rows = [(doc_id, text(doc_id), "north") for doc_id in range(600)]
    rows += [
        (700 + n, blank_text, None) for n, blank_text in enumerate(BLANK_TEXTS)
    ] + [rows[500], (None, text(5), "unseen")]
    rows += [
        (800, f"{text(1)} " * 5000 + INSULTS[0], "north"),
        (801, f"{text(1)} " * 5000, "north"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (401, None),
        (0, 0),
        (700, 1),
    ]
    screened_df = screen_toxicity(
        with_clashing_columns(make_documents_df(spark, rows)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    result = screened_df.drop("text").collect()
    assert len(result) == len(rows) and all(
        0 <= row.score <= 1 and row.label == "mine" for row in result
    )
    assert {row.doc_id for row in result if row.rejected} == {
        *range(0, 600, 5),
        None,
        800,
    }
    assert len({row.score for row in result if row.doc_id in (700, 701, 702)}) == 1


def test_language_thresholds_adjust_only_with_sufficient_evidence(spark):
    rows = (
        [("shy", 0.12, 1)] * 30
        + [("shy", 0.02, 0)] * 30
        + [("loud", 0.6, 0)] * 30
        + [("loud", 0.9, 1)] * 30
    )
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.8, 0), (None, 0.1, 1)],
        "lang string, score double, label int",
    )
    assert dict(collect_tuples(calibrate_language_thresholds(scored_df))) == {
        "shy": 0.12,
        "loud": 0.61,
        "rare": 0.3,
    }


def test_training_sample_is_deduplicated_and_respects_row_and_size_limits(spark):
    rows = [(f"text {n % 40:05}", 0) for n in range(100)] + [("long" * 100, 1)]
    labelled_df = spark.createDataFrame(rows, "text string, label int")
    assert [
        toxicity._sample_training_texts(labelled_df, *limits).num_rows
        for limits in ((99, 999), (7, 999), (99, 55))
    ] == [41, 7, 5]


def test_drop_toxic_is_noop_without_toxic_examples_or_documents(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, [(1, text(5)), (2, None)]))
    assert sorted(
        drop_toxic(docs_df, spark.createDataFrame([], LABELS_SCHEMA)).collect()
    ) == sorted(docs_df.collect())
    assert (
        drop_toxic(
            make_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
