"""Resample sources to target weights using entropy balancing (Hainmueller 2012).

Finds the sampling rates closest in relative entropy to one copy per document, subject to a target word count per
source and a cap on copies per document. The rates are ``min(max_copies, exp(tilt * size))`` with one tilt per source.
The tilts minimise a convex dual whose gradient is each source's expected word count minus its target.

Each rate is stochastically rounded, then the rounding of a few rows per source is flipped to meet the target.
Both steps use only sizes and hashes, which avoids shuffling the text.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.llm.frames import hash_bucket, spare_name, stored
from droughtmart.llm.texts import count_words, make_text_udf
from droughtmart.operators.joins import lookup_skewed
from droughtmart.operators.keys import assign_sequential_ids

Weights = Mapping[str | None, float] | Sequence[float]

# Per-source statistics are collected to the driver, so inputs with more sources than this are rejected.
MAX_SOURCES = 1_000_000
BALANCING_GROUP_ROWS = 4_096

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-7


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_copies: int
) -> list[float]:
    """Allocate ``scale * sum(sizes)`` by weight, redistributing any excess over ``max_copies`` times a source's size.

    Sources reach their cap in order of size-to-weight ratio, so one sorted pass is enough. Uses exact fractions.
    """
    weights, targets = [Fraction(weight) for weight in weights], [0.0] * len(sizes)
    if any(weight < 0 for weight in weights):
        raise ValueError("A source's weight cannot be negative.")
    remaining_words = Fraction(scale) * sum(sizes)
    remaining_weight = sum(weights)
    for source in sorted(
        np.flatnonzero(weights), key=lambda source: sizes[source] / weights[source]
    ):
        target = min(
            remaining_words * weights[source] / remaining_weight,
            max_copies * sizes[source],
        )
        targets[source], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - weights[source],
        )
    return targets


def _with_source_values(
    df: DataFrame, name: str, sources: list[str | None], **values: np.ndarray
) -> DataFrame:
    """Add a struct column ``name`` of per-source ``values``, using a null-safe join on ``source``."""
    source_values = pa.StructArray.from_arrays(list(values.values()), list(values))
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"source": pa.array(sources, pa.string()), name: source_values})
    )
    key_col = spare_name(df, "source_key")
    null_safe_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return lookup_skewed(
        df.withColumn(key_col, null_safe_key),
        lookup_df.select(null_safe_key.alias(key_col), name),
        key_col,
    ).drop(key_col)


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    exponent = tilt * F.col("size")
    return F.when(exponent >= math.log(max_copies), float(max_copies)).otherwise(
        F.exp(exponent)
    )


def _fixed_point_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is independent of row order."""
    return F.sum(value.cast("decimal(38,10)")).cast("double")


def _solve_tilts(
    histogram: DataFrame,
    sources: list,
    sizes: np.ndarray,
    targets: np.ndarray,
    max_copies: int,
) -> np.ndarray:
    """Solve the dual with Newton's method, aggregating the gradient and diagonal Hessian over ``histogram`` in Spark.

    The copy cap makes the dual only piecewise smooth, so a step outside the current bracket falls back to bisection.
    """
    tolerance = np.maximum(0.25, _TOLERANCE * targets)
    low = -np.log(8.0 * sizes + 1)
    high = np.full(len(sizes), math.log(max_copies))
    tilt = np.select([targets <= 0, targets >= max_copies * sizes], [low, high], 0.0)
    expected_words = (
        F.col("count") * F.col("size") * _sampling_rate(F.col("plan.tilt"), max_copies)
    )
    slope = F.when(
        F.col("plan.tilt") * F.col("size") <= math.log(max_copies),
        expected_words * F.col("size"),
    ).otherwise(0)
    for _ in range(_MAX_NEWTON_STEPS):
        sums = (
            _with_source_values(
                histogram, "plan", sources, number=np.arange(len(sources)), tilt=tilt
            )
            .groupBy("plan.number")
            .agg(
                _fixed_point_sum(expected_words).alias("words"),
                _fixed_point_sum(slope).alias("slope"),
            )
            .toArrow()
            .sort_by("number")
        )
        gradient = sums["words"].to_numpy() - targets
        hessian = sums["slope"].to_numpy()
        converged = np.abs(gradient) <= tolerance
        if converged.all():
            return tilt
        low = np.where(gradient < 0, tilt, low)
        high = np.where(gradient > 0, tilt, high)
        newton_tilt = tilt - gradient / hessian.clip(1e-12)
        tilt = np.select(
            [converged, (low < newton_tilt) & (newton_tilt < high)],
            [tilt, newton_tilt],
            (low + high) / 2,
        )
    raise ArithmeticError(f"The tilts did not converge in {_MAX_NEWTON_STEPS} steps.")


def _uniform_from_hash(hash_col: str, salt: str) -> Column:
    """Derive a deterministic uniform value in [0, 1) from the row hash, independent for each ``salt``."""
    return hash_bucket(2**40, hash_col, F.lit(salt)) / 2**40


def _sample_copy_count(hash_col: str) -> Column:
    base_copies = F.floor("rate").cast("int")
    return base_copies + (
        _uniform_from_hash(hash_col, "rounding") < F.col("rate") - base_copies
    ).cast("int")


def _with_row_hashes(
    sized_docs: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add a unique row hash as ``hash_col``. Also return a projection of ``source``, ``size`` and the hash as ``lot``.

    Rows with the same id, text and source are disambiguated by a sequential id. Only their text is shuffled.
    """

    def materialize_metadata(df: DataFrame) -> DataFrame:
        return stored(df.select("source", "size", F.col(hash_col).alias("lot")), "lots")

    hashed_docs = sized_docs.withColumn(
        hash_col, F.xxhash64("doc_id", "text", "source")
    )
    metadata = materialize_metadata(hashed_docs)
    duplicate_hashes = stored(
        metadata.groupBy(F.col("lot").alias(hash_col))
        .count()
        .filter("count > 1")
        .select(hash_col),
        "shared-lots",
    )
    if duplicate_hashes.isEmpty():
        return hashed_docs, metadata
    row_id_col = spare_name(hashed_docs, "place")
    row_number_col = spare_name(hashed_docs, "number")
    duplicates = lookup_skewed(
        hashed_docs, duplicate_hashes, hash_col, "left_semi"
    ).withColumn(row_id_col, F.monotonically_increasing_id())
    duplicates, _ = assign_sequential_ids(
        stored(duplicates, "repeated-rows"),
        [hash_col, "source", "size", row_id_col],
        row_number_col,
        0,
    )
    duplicates = duplicates.withColumn(
        hash_col, F.xxhash64(hash_col, row_number_col)
    ).drop(row_id_col, row_number_col)
    hashed_docs = lookup_skewed(
        hashed_docs, duplicate_hashes, hash_col, "left_anti"
    ).unionByName(duplicates)
    return hashed_docs, materialize_metadata(hashed_docs)


def _select_rounding_flips(group: pa.Table) -> pa.Table:
    """Select the rows whose rounding should be flipped to offset their source's word count residual (``owed``).

    Greedily picks the longest rows that fit within the residual, then, shortest first, any that reduce its magnitude.
    """
    group = group.sort_by([("size", "descending"), ("lot", "ascending")])
    residual = group["owed"][0].as_py()
    is_selected = np.zeros(len(group), bool)
    word_deltas = list(
        enumerate((group["size"].to_numpy() * group["change"].to_numpy()).tolist())
    )
    for row, delta in word_deltas:
        if residual / delta >= 1:
            is_selected[row], residual = True, residual - delta
    for row, delta in reversed(word_deltas):
        if not is_selected[row] and abs(residual - delta) < abs(residual):
            is_selected[row], residual = True, residual - delta
    return group.filter(is_selected).select(["lot", "change"])


def _compute_copy_corrections(rates: DataFrame, group_rows: int) -> DataFrame:
    """Compute the ``change`` in copies per row hash (``lot``) that corrects each source's rounding error.

    Rows are sampled into their source's balancing group with a probability that grows with size, so long rows are
    always included.
    """
    rate = F.col("rate")
    size = F.col("size")
    copies = _sample_copy_count("lot")
    residuals = stored(
        rates.groupBy("plan.number").agg(
            _fixed_point_sum((rate - copies) * size).alias("owed")
        ),
        "owed",
    )
    sample_weight = F.greatest(
        1 / F.col("plan.count"), F.try_divide(size, F.col("plan.size"))
    )
    candidates = rates.filter(
        (rate != copies)
        & (_uniform_from_hash("lot", "balancing") < group_rows * sample_weight)
    ).select(
        "plan.number",
        "lot",
        "size",
        F.when(rate > copies, 1).otherwise(-1).alias("change"),
    )
    return (
        lookup_skewed(candidates, residuals, "number")
        .groupBy("number")
        .applyInArrow(_select_rounding_flips, "lot bigint, change int")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    group_rows: int = BALANCING_GROUP_ROWS,
) -> DataFrame:
    """Add per-row ``size`` (in words), ``rate`` and ``copies``, and per-source ``source_size`` and ``target``.

    The total word budget is ``scale`` times the corpus size. ``weights`` is either a mapping from source to weight
    (default 0), or a sequence cycled over the sources in code point order, nulls last. Rates are tilted by size, so
    long documents are the first to be repeated when upsampling and the first to be dropped when downsampling.

    ``copies`` is the stochastically rounded rate. Each source's rounding error is corrected using a balancing group
    of one to two times ``group_rows`` rows. A source that fits in its group misses its target by at most half a
    document, and usually by a few words. Only sources with many millions of rows can have a larger error, which is
    then tiny relative to their size. Sampling is hash-based, so results are deterministic regardless of partitioning.

    Every row is returned once, and duplicate rows are rounded independently. A null source is treated as a separate
    source. Null or empty text has size 0 and one copy. Ties in size are broken by row hash. Very long texts are
    counted in full, other columns are unchanged, and empty input returns no rows.
    """
    plan_col, hash_col, change_col = (
        spare_name(docs, prefix) for prefix in ("plan", "lot", "change")
    )
    hashed_docs, metadata = _with_row_hashes(
        docs.withColumn("size", make_text_udf(count_words, "bigint")("text")), hash_col
    )
    histogram = stored(metadata.groupBy("source", "size").count(), "sizes")
    totals = (
        histogram.groupBy("source")
        .agg(F.expr("sum(size * count)"), F.sum("count"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    totals.sort(key=lambda total: (total.source is None, total.source))
    sources, sizes, counts = (
        [total[column] for total in totals] for column in range(3)
    )
    weight_iter = (
        (weights.get(source, 0) for source in sources)
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    targets = np.array(
        compute_capped_targets(
            sizes, [next(weight_iter) for _ in sources], scale, max_copies
        )
    )
    sizes = np.array(sizes, np.int64)
    counts = np.array(counts, np.int64)
    tilts = _solve_tilts(histogram, sources, sizes, targets, max_copies)
    source_values = {
        "number": np.arange(len(sources)),
        "count": counts,
        "size": sizes,
        "target": targets,
        "tilt": tilts,
    }

    def with_rates(df: DataFrame, name: str) -> DataFrame:
        return _with_source_values(df, name, sources, **source_values).withColumn(
            "rate", _sampling_rate(F.col(name)["tilt"], max_copies)
        )

    corrections = stored(
        _compute_copy_corrections(with_rates(metadata, "plan"), group_rows).toDF(
            hash_col, change_col
        ),
        "corrections",
    )
    output_columns = {
        "source_size": F.col(plan_col)["size"],
        "target": F.col(plan_col)["target"],
        "copies": _sample_copy_count(hash_col) + F.coalesce(change_col, F.lit(0)),
    }
    return (
        lookup_skewed(with_rates(hashed_docs, plan_col), corrections, hash_col, "left")
        .withColumns(output_columns)
        .drop(plan_col, hash_col, change_col)
    )


def resample_corpus(
    docs: DataFrame, weights: Weights, scale: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Repeat each row by the number of ``copies`` that ``plan_mix`` assigns it, preserving the input columns."""
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    planned = plan_mix(wrapped, weights, scale, max_copies)
    return planned.select(F.inline(F.array_repeat("row", "copies")))
