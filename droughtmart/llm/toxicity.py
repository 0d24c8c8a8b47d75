"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.llm.convnet import ConvNet, TrainingConfig, train
from droughtmart.llm.frames import hash_bucket, stored
from droughtmart.llm.texts import make_text_udf
from droughtmart.operators.joins import lookup, lookup_skewed

# Optimal for calibrated probabilities when a false positive costs 0.3 and a false negative costs 0.7.
DEFAULT_THRESHOLD = 0.3

_CALIBRATION_MODULUS = 8
_THRESHOLD_STEPS = 100
# Penalty per unit of distance from the default threshold, so that a few examples cannot move it far.
_THRESHOLD_REGULARISATION = 4.0


def _sample_training_texts(
    labelled: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample distinct texts in ascending hash order within both limits, keeping the highest label for each."""
    hashed = labelled.select(F.xxhash64("text").alias("key"), "text", "label")
    sizes = (
        hashed.groupBy("key")
        .agg(F.max(F.octet_length("text")).alias("bytes"))
        .filter(F.col("bytes") <= max_bytes)
    )
    candidates = sizes.orderBy("key").limit(max_examples).toArrow()
    keys = candidates["key"].to_numpy()[
        np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
    ]
    in_sample = (
        (F.col("key") <= int(keys[-1])) & (F.octet_length("text") <= max_bytes)
        if len(keys)
        else F.lit(False)
    )
    return (
        hashed.filter(in_sample)
        .groupBy("key", "text")
        .agg(F.max("label").alias("label"))
        .toArrow()
        .sort_by("key")
    )


def fit_toxicity_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 40 * 2**20,
    config: TrainingConfig = TrainingConfig(),
) -> ConvNet:
    """Train the classifier on a uniform sample of full texts, capped at ``max_examples`` and ``max_bytes``.

    ``label`` must be 0 or 1. Texts are deduplicated, and rows with a null text or label are ignored.
    """
    sample = _sample_training_texts(
        labelled.select("text", "label").dropna(), max_examples, max_bytes
    )
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    del sample
    pa.default_memory_pool().release_unused()
    return train(texts, labels, config)


def with_toxicity(docs: DataFrame, net: ConvNet) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the full ``text``. Null text is scored as empty."""
    # Round because the last digits of float32 sums depend on a text's position in its batch.
    score_udf = make_text_udf(
        lambda texts: pa.array(net.score(texts).round(5)), "double"
    )
    return docs.withColumn("score", score_udf("text"))


def calibrate_language_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that minimises misclassification cost against ``label`` for each ``lang``.

    Thresholds are multiples of 0.01 and are regularised towards the default. Ties resolve to the lower
    threshold. Rows with a null language or label are ignored.
    """
    step = F.col("step")
    level = F.col("level")
    is_toxic = F.col("label") == 1
    error_cost = F.when(is_toxic & (level < step), 1 - DEFAULT_THRESHOLD).when(
        ~is_toxic & (level >= step), DEFAULT_THRESHOLD
    )
    cost = F.sum(
        F.col("count") * error_cost.otherwise(0)
    ) + _THRESHOLD_REGULARISATION * F.abs(step / _THRESHOLD_STEPS - DEFAULT_THRESHOLD)
    return (
        scored.select(
            "lang", "label", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("level")
        )
        .dropna(subset=["lang", "label"])
        .groupBy("lang", "label", "level")
        .count()
        .withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(F.round(cost, 6).alias("cost"))
        .groupBy("lang")
        .agg(
            (F.min_by(step, F.struct("cost", step)) / _THRESHOLD_STEPS).alias(
                "threshold"
            )
        )
    )


def screen_toxicity(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Add each document's toxicity ``score``, its language's ``threshold`` and a ``rejected`` flag.

    ``labels`` has a ``doc_id`` and a ``label`` (1 for toxic). One in eight labelled texts is held out, and the whole
    holdout set calibrates the thresholds. ``fit_toxicity_model`` trains on the rest, using ``fit_kwargs``.

    Every row is returned once, and null text is scored as empty. Null or unseen languages use the default threshold.
    Label rows with a null label or id are ignored, and a document with several labels takes the highest. Nothing is
    rejected if there are no toxic examples, and empty input returns no rows. Very long texts are scored in full with
    bounded memory.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    labelled = lookup(
        docs.select("doc_id", "text", "lang"), stored(doc_labels, "labels"), "doc_id"
    )
    is_holdout = hash_bucket(_CALIBRATION_MODULUS, "text") == 0
    net = fit_toxicity_model(labelled.filter(~is_holdout), **fit_kwargs)
    thresholds = stored(
        calibrate_language_thresholds(with_toxicity(labelled.filter(is_holdout), net)),
        "thresholds",
    )
    return (
        lookup_skewed(docs.drop("threshold"), thresholds, "lang", "left")
        .transform(with_toxicity, net)
        .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Drop the rows rejected by ``screen_toxicity``, preserving the input columns."""
    wrapped = docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))
    return (
        screen_toxicity(wrapped, labels, **fit_kwargs)
        .filter(~F.col("rejected"))
        .select("row.*")
    )
