"""Test document quality ranking, using deliberately corrupted texts as low-quality examples."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from droughtmart.llm.arrays import sigmoid
from droughtmart.llm.quality import (
    FEATURES,
    KEEP_THRESHOLD,
    Ranker,
    apply_quantile_cutoff,
    preferences_from_labels,
    rank_quality,
    extract_text_features,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    generate_words,
)
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def text(doc_id: int) -> str:
    """Generate a text, corrupting every fourth document in one of three ways."""
    words = generate_words(40 + doc_id % 50, doc_id)
    corrupted_texts = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 25),
    )
    return " ".join(words) if doc_id % 4 else corrupted_texts[doc_id % 3]


def test_text_features_match_hand_computed_values():
    features = extract_text_features(
        pa.array(["to BE 42\nto BE 42\nlonger!", None, ""])
    )
    expected = {
        "log_words": np.log(8),
        "word_length": 19 / 7,
        "short_words": 6 / 7,
        "shouted_words": 2 / 7,
        "letterless_words": 2 / 7,
        "repeated_words": 3 / 7,
        "commonest_word": 2 / 7,
        "repeated_pairs": 2 / 6,
        "repeated_lines": 1 / 3,
        "capitals": 4 / 25,
        "digits": 4 / 25,
        "exclamations": 1 / 25,
        "line_breaks": 2 / 25,
    }
    assert features[0] == pytest.approx([expected.get(name, 0) for name in FEATURES])
    assert not features[1:].any()


def test_ranker_recovers_latent_strengths_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([3.0, -2.0, 0.0])
    left, right = rng.random((2, 20_000, 3))
    left_wins = (rng.random(20_000) < sigmoid((left - right) @ weights))[:, None]
    ranker = Ranker.fit(
        np.where(left_wins, left, right), np.where(left_wins, right, left), ridge=1.0
    )
    assert np.std(ranker.strengths(left) - left @ weights) < 0.1


def test_ranker_fit_matches_pairwise_gradient_descent():
    winners, losers = np.random.default_rng(1).random((2, 40, 2)) + [
        [[0.3, 0]],
        [[0, 0.1]],
    ]
    ranker = Ranker.fit(winners, losers, ridge=1.0)
    weights, pairs = np.zeros(len(ranker.weights)), list(
        zip(ranker.ramps(winners), ranker.ramps(losers), strict=True)
    )
    for _ in range(1500):
        gradient = weights - sum(
            (winner - loser) / (1 + np.exp((winner - loser) @ weights))
            for winner, loser in pairs
        )
        weights = weights - 0.01 * gradient
    assert ranker.weights == pytest.approx(weights, abs=1e-4)


def test_preference_pairs_sample_labelled_documents_evenly(spark):
    labels = [(n, int(n >= 4)) for n in range(24)] + [(None, 0), (30, None), (5, 0)]
    winners, losers = zip(
        *preferences_from_labels(
            spark.createDataFrame(labels, LABELS_SCHEMA), rivals=2
        ).collect()
    )
    assert (Counter(winners), Counter(losers)) == (
        dict.fromkeys(range(4, 24), 2),
        dict.fromkeys(range(4), 10),
    )


def test_quantile_cutoff_is_exact_and_keeps_ties(spark):
    scored_df = spark.createDataFrame(
        enumerate([-3.0, -1.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0]),
        "doc_id int, strength double",
    )
    assert [
        apply_quantile_cutoff(scored_df, quantile).filter("NOT kept").count()
        for quantile in (0, 0.25, 0.5, 0.625)
    ] == [0, 2, 2, 5]


def test_ranks_unlabelled_edge_case_and_long_documents(spark):
    rows = [(n, text(n)) for n in range(400)] + [
        (399, text(399)),
        (None, text(399)),
        (500, None),
        (501, ""),
    ]
    rows.append((502, generate_text(100, 1) + " | spam" * 200_000))
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(250)] + [(9999, 0)], LABELS_SCHEMA
    )
    ranked = rank_quality(
        with_clashing_columns(make_documents_df(spark, rows)), labels_df
    ).collect()
    score_by_id = {row.doc_id: row.score for row in ranked}
    assert len(ranked) == len(rows) and all(
        0 <= r.score <= 1 and r.kept == (r.score >= KEEP_THRESHOLD) for r in ranked
    )
    assert {row.doc_id for row in ranked if not row.kept} - {500, 501} == {
        *range(0, 400, 4),
        502,
    }
    assert (
        score_by_id[500] == score_by_id[501] and score_by_id[None] == score_by_id[399]
    )


def test_keeps_all_documents_with_single_class_labels(spark):
    ranked_df = rank_quality(
        make_documents_df(spark, [(0, text(0)), (1, text(1))]),
        spark.createDataFrame([(0, 0)], LABELS_SCHEMA),
    )
    assert collect_tuples(ranked_df, "strength", "kept") == [(0, True)] * 2
