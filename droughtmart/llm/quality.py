"""Score document quality with a Bradley-Terry model fit on pairwise preferences, and apply a quantile cutoff."""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.llm.arrays import (
    lengths_to_offsets,
    segment_indices,
    reduce_segments,
    find_run_offsets,
    sigmoid,
    window_hashes,
)
from droughtmart.llm.frames import stored
from droughtmart.llm.texts import (
    hash_strings,
    make_text_udf,
    split_words,
    texts_to_bytes,
)
from droughtmart.llm.vectors import as_matrix
from droughtmart.operators.joins import lookup, lookup_skewed
from droughtmart.operators.keys import number_rows

# Score of a document exactly at the cutoff.
KEEP_THRESHOLD = 0.7

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "shouted_words",
    "letterless_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
    *_BYTE_CLASSES,
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        sum(
            i for i, chars in enumerate(_BYTE_CLASSES.values(), 1) if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)
_PHRASE_WORDS = 5
_KNOT_QUANTILES = (0, 0.01, 0.03, 0.1, 0.3, 0.7, 0.9, 0.95, 0.97, 0.99, 1)
_NEWTON_STEPS = 25
# Strengths are quantized to multiples of _UNIT and clipped to +/-_LIMIT to bound the size of their histogram.
_UNIT, _LIMIT = 1 / 256, 100


def _compute_repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's fraction of duplicate items and the relative frequency of its most common item."""
    sorted_keys = np.sort(
        segment_indices(offsets).astype(np.uint64) << 40 | hashes >> 24
    )
    run_offsets = find_run_offsets(sorted_keys)
    distinct_offsets = np.searchsorted(run_offsets, offsets)
    sizes = np.diff(offsets)
    return (sizes - np.diff(distinct_offsets)) / sizes.clip(1), reduce_segments(
        np.maximum, np.diff(run_offsets), distinct_offsets
    ) / sizes.clip(1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of language-agnostic ``FEATURES`` per full text. Null or empty texts get all zeros."""
    words = split_words(texts)
    hashes = words.hashes()
    lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def average_over_words(values: np.ndarray | pa.Array) -> np.ndarray:
        return reduce_segments(
            np.add, np.asarray(values, np.float64)[words.codes], words.bounds
        ) / words.counts.clip(1)

    def compute_duplicate_ngram_ratio(n: int) -> np.ndarray:
        text_ids = segment_indices(words.bounds)
        within_text = text_ids[n - 1 :] == text_ids[: max(0, len(text_ids) - n + 1)]
        return _compute_repetition_ratios(
            window_hashes(hashes, n)[within_text],
            lengths_to_offsets((words.counts - n + 1).clip(0)),
        )[0]

    trimmed_words = pc.ascii_trim(words.vocabulary, string.punctuation + string.digits)
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    data, offsets = texts_to_bytes(texts)
    class_ids = _BYTE_CLASS_LOOKUP[data]
    return np.column_stack(
        [
            np.log1p(words.counts),
            average_over_words(lengths),
            average_over_words(lengths <= 3),
            average_over_words(pc.utf8_is_upper(words.vocabulary)),
            average_over_words(pc.equal(trimmed_words, "")),
            *_compute_repetition_ratios(hashes, words.bounds),
            compute_duplicate_ngram_ratio(2),
            compute_duplicate_ngram_ratio(_PHRASE_WORDS),
            _compute_repetition_ratios(
                hash_strings(lines.flatten()), lines.offsets.to_numpy()
            )[0],
            *(
                np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
                / np.diff(offsets).clip(1)
                for class_id in range(1, len(_BYTE_CLASSES) + 1)
            ),
        ]
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` per row, materialized so fitting and scoring read the texts only once."""
    features_udf = make_text_udf(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    return stored(
        docs.select("doc_id", features_udf("text").alias("features")), "features"
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("label") > 0).alias("good"))
    )


def preferences_from_labels(labels: DataFrame, rivals: int = 3) -> DataFrame:
    """Pair each positive document (``winner``, ``label`` 1) with ``rivals`` negatives (``loser``, ``label`` 0).

    Both classes are shuffled and negatives are assigned round-robin, so all are used about equally often. Null
    labels and IDs are skipped, and a document with multiple labels uses the highest.
    """
    shuffled = _deduplicate_labels(labels).withColumn(
        "order", F.struct("good", F.xxhash64("doc_id"), "doc_id")
    )
    numbered = stored(number_rows(shuffled, "order", "number").drop("order"), "labels")
    losers = numbered.filter(~F.col("good")).select(
        F.col("doc_id").alias("loser"), (F.col("number") - 1).alias("turn")
    )
    num_losers = max(1, losers.count())
    join_keys = F.array(
        *((F.col("number") * rivals + i) % num_losers for i in range(rivals))
    )
    winners = numbered.filter("good").select(
        F.col("doc_id").alias("winner"), F.explode(join_keys).alias("turn")
    )
    return lookup_skewed(winners, losers, "turn").select("winner", "loser")


@dataclass(frozen=True)
class Ranker:
    """Model of strength as a sum of piecewise linear feature functions, with one ramp basis function per segment."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    def ramps(self, features: np.ndarray) -> np.ndarray:
        return ((features[:, self.feature] - self.low) / (self.high - self.low)).clip(
            0, 1
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (self.ramps(features) * self.weights).sum(axis=1)

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray, ridge: float) -> "Ranker":
        """Minimize the pairwise logistic loss for ``P(a beats b) = sigmoid(s(a) - s(b))`` with Newton's method."""
        samples = np.vstack([winners, losers, np.zeros(winners.shape[1])])
        knots = np.quantile(samples, _KNOT_QUANTILES, axis=0)
        segment, feature = np.nonzero(np.diff(knots, axis=0) > 0)
        ranker = cls(
            feature,
            knots[segment, feature],
            knots[segment + 1, feature],
            np.zeros(len(feature)),
        )
        differences = ranker.ramps(winners) - ranker.ramps(losers)
        weights = ranker.weights
        for _ in range(_NEWTON_STEPS):
            misrank_prob = sigmoid(-(differences @ weights))
            hessian = (
                differences.T * (misrank_prob * (1 - misrank_prob))
            ) @ differences + ridge * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, misrank_prob @ differences - ridge * weights
            )
            weights += step
            if np.abs(step).max(initial=0) < 1e-6:
                break
        return ranker


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 30_000,
    ridge: float = 1.0,
) -> Ranker:
    """Fit a ranker on a uniform sample of at most ``max_pairs`` (``winner``, ``loser``) ID pairs.

    Pairs with a null or unknown ID are skipped, and duplicate pairs count each time. With no pairs, all strengths
    are 0.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = stored(
        pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs), "pairs"
    )
    doc_ids = pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    train_features = (
        lookup(features, doc_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
    )
    table = train_features.toArrow()
    row_indices = pa.table(
        {
            side: pc.index_in(ids, table["doc_id"])
            for side, ids in zip("wl", pairs.toArrow(), strict=True)
        }
    )
    matrix = as_matrix(table["features"], len(FEATURES))
    return Ranker.fit(
        *(matrix[indices.to_numpy()] for indices in row_indices.drop_null()), ridge
    )


def strengths(features: DataFrame, ranker: Ranker) -> DataFrame:
    """Materialize ``doc_id`` and ``strength`` per row. A difference in strength is the log odds of a preference."""

    def predict_strengths(batch: pa.Array) -> pa.Array:
        raw_strengths = ranker.strengths(as_matrix(batch, len(FEATURES)))
        return pa.array(np.round(raw_strengths.clip(-_LIMIT, _LIMIT) / _UNIT) * _UNIT)

    return stored(
        features.select(
            "doc_id",
            F.arrow_udf(predict_strengths, "double")("features").alias("strength"),
        ),
        "strengths",
    )


def _compute_strength_cdf(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct strengths and the fraction of rows strictly below each."""
    histogram = scored.groupBy("strength").count().toArrow().sort_by("strength")
    cumulative_counts = lengths_to_offsets(histogram["count"].to_numpy())
    return histogram["strength"].to_numpy(), cumulative_counts[:-1] / max(
        1, cumulative_counts[-1]
    )


def find_best_quantile(scored: DataFrame, labels: DataFrame) -> float:
    """Return the cutoff quantile that misclassifies the fewest labeled documents, or 0 if there are no negatives.

    Ties resolve to the middle cutoff, which evenly splits the margin between well-separated classes.
    """
    levels, cdf = _compute_strength_cdf(scored)
    # Raising the cutoff past a strength adds one error per positive at that strength and removes one per negative.
    cost = F.sum(F.when(F.col("good"), 1).otherwise(-1)).alias("cost")
    costs = (
        scored.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("strength")
        .agg(cost)
        .toArrow()
        .sort_by("strength")
    )
    net_errors = lengths_to_offsets(costs["cost"].to_numpy())[
        np.searchsorted(costs["strength"].to_numpy(), levels)
    ]
    if net_errors.min(initial=0) == 0:
        return 0.0
    best = np.flatnonzero(net_errors == net_errors.min())
    return float(
        cdf[best[np.abs(levels[best] - levels[best[[0, -1]]].mean()).argmin()]]
    )


def apply_quantile_cutoff(scored: DataFrame, quantile: float) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``kept`` flag that is false for the bottom ``quantile`` of rows.

    The quantile is exact, and rows tied at the cutoff are kept. The score is the probability of being preferred to a
    fixed baseline, calibrated so that a row reaches ``KEEP_THRESHOLD`` if and only if it is kept.
    """
    levels, cdf = _compute_strength_cdf(scored)
    cutoff = float(levels[cdf <= quantile].max(initial=-_LIMIT)) - _UNIT / 2
    log_odds = (
        F.col("strength") - cutoff + math.log(KEEP_THRESHOLD / (1 - KEEP_THRESHOLD))
    )
    return scored.withColumns(
        {"score": 1 / (1 + F.exp(-log_odds)), "kept": F.col("strength") > cutoff}
    )


def rank_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None, **fit_kwargs
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``kept`` per row, training on ``label`` (1 for good texts).

    The bottom ``quantile`` of the corpus is flagged as not kept; the default is the quantile that best fits the
    labels. ``fit_kwargs`` are passed to ``fit_ranker``. Each row is returned once, null texts are scored as empty,
    and identical texts tie. Other columns are ignored. Unless both classes are present, all rows tie and are kept.
    Long texts are scored in full, and empty input returns no rows.
    """
    features = extract_document_features(docs)
    scored = strengths(
        features, fit_ranker(features, preferences_from_labels(labels), **fit_kwargs)
    )
    return apply_quantile_cutoff(
        scored, find_best_quantile(scored, labels) if quantile is None else quantile
    )
