"""Language identification using prediction by partial matching (PPM), selecting the shortest code length.

Each language has a tree of byte contexts, with method C escapes and exclusion (Cleary and Witten 1984; Moffat 1990).
An n-gram (``gram``) is a byte and its preceding context, packed into one integer with the last byte in the lowest bits.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.llm.arrays import reduce_segments, find_run_offsets
from droughtmart.llm.frames import stored, with_struct_fields
from droughtmart.llm.texts import map_sliced_partitions, make_text_udf, texts_to_bytes
from droughtmart.operators.joins import lookup_skewed

UNDETERMINED = "und"
MAX_ORDER = 6

# Pads the context at the start of a text; this byte never occurs in UTF-8.
_START_MARKER = 0xFF
_SLICE_BYTES = 3 * 2**20
_MAX_PENDING_COUNTS = 2**21
_SAMPLING_LEVELS_PER_HALVING = 16


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte, each with ``order`` bytes of context, and the text offsets."""
    data, offsets = texts_to_bytes(texts)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    packed = np.zeros((len(data), 8), np.uint8)
    packed[:, 0] = data
    for lag in range(1, order + 1):
        data = np.roll(data, 1)
        data[text_starts] = _START_MARKER
        packed[:, lag] = data
    return packed.view("<i8").ravel(), offsets


def _ngram_suffix(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & (256 ** (depth + 1) - 1)


def _lookup_sorted(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
    return indices, keys[indices] == lookup_keys


class _Level:
    """Next-byte counts for all contexts of a given length."""

    def __init__(
        self,
        depth: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        parent: "_Level | None",
    ):
        context_offsets = find_run_offsets(ngrams >> 8)
        self.depth = depth
        self.grams = ngrams
        self.counts = counts
        self.contexts = ngrams[context_offsets[:-1]] >> 8
        self.escapes = np.diff(context_offsets)
        self.totals = reduce_segments(np.add, counts, context_offsets)
        # An escape excludes the bytes seen in a context, so their counts are subtracted in the next shorter context.
        # The root falls back to a uniform model in which every byte has a count of 1.
        parent_counts = (
            parent.counts[
                _lookup_sorted(parent.grams, _ngram_suffix(ngrams, parent.depth))[0]
            ]
            if parent
            else np.ones_like(counts)
        )
        self.ruled_out = reduce_segments(np.add, parent_counts, context_offsets)


class ContextTree:
    """Static PPM statistics for one language, built from rows of ``depth``, ``gram`` and ``count``."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by([("depth", "ascending"), ("gram", "ascending")])
        depths, ngrams, counts = (
            entries[name].to_numpy() for name in ("depth", "gram", "count")
        )
        self._levels, level = [], None
        for depth in range(depths[-1] + 1):
            level = _Level(
                depth, ngrams[depths == depth], counts[depths == depth], level
            )
            self._levels.append(level)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.ones(len(ngrams), bool)
        for level in reversed(self._levels):
            rows = np.flatnonzero(pending)
            suffixes = _ngram_suffix(ngrams[rows], level.depth)
            context_idx, context_found = _lookup_sorted(level.contexts, suffixes >> 8)
            rows = rows[context_found]
            context_idx = context_idx[context_found]
            ngram_idx, ngram_found = _lookup_sorted(
                level.grams, suffixes[context_found]
            )
            weight = np.where(
                ngram_found, level.counts[ngram_idx], level.escapes[context_idx]
            )
            bits[rows] += np.log2(
                (
                    level.totals[context_idx]
                    - excluded[rows]
                    + level.escapes[context_idx]
                )
                / weight
            )
            excluded[rows] = level.ruled_out[context_idx]
            pending[rows[ngram_found]] = False
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (columns) under each language (rows)."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        # Look up the distinct n-grams in sorted order for CPU cache locality.
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        inverse = inverse[encoded.indices.to_numpy()]
        return np.array(
            [
                reduce_segments(np.add, t.code_lengths(distinct)[inverse], offsets)
                for t in self.trees.values()
            ]
        )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language and return the fields that ``with_language`` adds."""
        bits = self.code_lengths(texts) if self.trees else np.zeros((1, len(texts)))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        can_classify = has_letter & bool(self.trees)
        min_bits = bits.min(axis=0)
        langs = pa.array([*self.trees, UNDETERMINED]).take(
            np.where(can_classify, bits.argmin(axis=0), len(self.trees))
        )
        posterior = np.where(can_classify, 1 / np.exp2(min_bits - bits).sum(axis=0), 0)
        fields = [langs, posterior, pa.array(min_bits, mask=~can_classify)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "code_bits"])


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language, flushing whenever the buffer exceeds its size limit."""
    pending = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while pending:
            lang, tables = pending.popitem()
            totals = (
                pa.concat_tables(tables)
                .group_by("gram", use_threads=False)
                .aggregate([("count", "sum")])
            )
            columns = {
                "lang": pa.repeat(lang, totals.num_rows),
                "gram": totals["gram"],
                "count": totals["count_sum"],
            }
            yield from pa.table(columns).to_batches()

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            ngrams, _ = extract_byte_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            )
            pending[lang].append(
                pa.table(list(np.unique(ngrams, return_counts=True)), ["gram", "count"])
            )
        if (
            sum(table.num_rows for tables in pending.values() for table in tables)
            > _MAX_PENDING_COUNTS
        ):
            yield from flush()
    yield from flush()


def sample_by_language(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole texts uniformly within each language, splitting ``max_bytes`` into equal per-language quotas.

    A language under its quota keeps all its texts, and every language keeps at least one. Rows are bucketed by the
    logarithm of a hash, so a few hundred totals per language are enough to find the cutoff at any corpus size.
    """
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) + 1.0
    ) / 2.0**63
    bucket = F.floor(F.log2(uniform_hash) * _SAMPLING_LEVELS_PER_HALVING).alias("grade")
    bucketed = docs.select("lang", "text", bucket).filter(
        F.col("lang").isNotNull() & (F.col("text") != "")
    )
    sizes = stored(
        bucketed.groupBy("lang", "grade").agg(
            F.sum(F.octet_length("text")).alias("bytes")
        ),
        "language-sizes",
    )
    quota_bytes = max_bytes / max(1, sizes.select("lang").distinct().count())
    running_totals = sizes.withColumn(
        "so_far", F.sum("bytes").over(Window.partitionBy("lang").orderBy("grade"))
    )
    selected_buckets = running_totals.filter(
        (F.col("so_far") <= quota_bytes) | (F.col("so_far") == F.col("bytes"))
    )
    cutoffs = stored(
        selected_buckets.groupBy("lang").agg(F.max("grade").alias("cut")),
        "language-cuts",
    )
    return (
        lookup_skewed(bucketed, cutoffs, "lang")
        .filter("grade <= cut")
        .select("lang", "text")
    )


def fit_language_model(
    docs: DataFrame, order: int = 3, max_bytes: int | None = 64 * 2**20
) -> LanguageModel:
    """Fit a PPM model for each ``lang`` by counting byte n-grams with up to ``order`` bytes of context.

    Training uses ``sample_by_language`` with ``max_bytes``, or all texts if that is ``None``. Counts are exact and
    no contexts are pruned. The trees are shipped to every executor and hold at most ``order + 1`` counts per
    training byte.

    Rows with a null language or no text are skipped, duplicate rows are counted each time, and other columns are
    ignored. Empty input returns a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    labelled = (
        docs.select("lang", "text").dropna()
        if max_bytes is None
        else sample_by_language(docs, max_bytes)
    )
    count_fn = partial(_count_ngrams, order=order)
    partial_counts = map_sliced_partitions(
        labelled, count_fn, "lang string, gram bigint, count bigint", _SLICE_BYTES
    )
    total_count = F.sum("count").alias("count")
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(total_count)
        .withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
        .groupBy(
            "lang",
            "depth",
            F.expr("gram & (shiftleft(1L, 8 * (depth + 1)) - 1)").alias("gram"),
        )
        .agg(total_count)
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    return LanguageModel(
        order,
        {
            lang: ContextTree(counts.filter(pc.equal(counts["lang"], lang)))
            for lang in languages
        },
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its posterior probability ``score`` and the code length ``code_bits``.

    Each row is classified independently on its full text, with ties broken by language name. If the text is null or
    has no letters, or the model has no languages, the result is ``und`` with score 0 and null ``code_bits``.
    """
    classify_udf = make_text_udf(
        model.classify, "lang_pred string, score double, code_bits double", _SLICE_BYTES
    )
    return with_struct_fields(
        docs, classify_udf("text"), "lang_pred", "score", "code_bits"
    )
