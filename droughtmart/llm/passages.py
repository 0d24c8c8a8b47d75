"""Find and remove passages duplicated across documents using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. The algorithm has three steps:

1. **Route.** A window's *anchor* is the minimum hash of its shorter n-grams, and an anchor's *owner* is the lowest
   id of any document containing it. Identical windows have the same owner, so each document is split into segments
   (*stretches*) of windows with one owner, and each segment is matched only against that owner's automaton. Anchors
   unique to one document cannot match and are skipped. Cost thus scales with corpus size, not corpus size times the
   number of automata.
2. **Confirm.** The windows in all segments are counted. Those found in multiple documents are chained into
   *passages*, which end wherever any occurrence ends. Each shared window belongs to exactly one passage and only
   occurs as part of it.
3. **Locate.** Passages are compiled into automata of bounded size, and the segments are streamed through them.
   Occurrences come from this exact match on the words; nothing is removed based on a hash alone.
   A common n-gram can give unrelated passages the same owner. If they exceed an automaton's size limit, they are
   resharded by their first window, and each automaton receives only the excerpts starting with one of its first
   windows.
"""

import math
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.llm.arrays import (
    segment_indices,
    positions_in_segment,
    find_run_offsets,
    sliding_reduce,
    window_hashes,
)
from droughtmart.llm.frames import (
    hash_bucket,
    parts,
    spare_name,
    stored,
    with_struct_fields,
)
from droughtmart.llm.texts import (
    EncodedWords,
    count_words,
    map_slices,
    make_text_udf,
    split_words,
    remove_word_spans,
)
from droughtmart.operators.joins import join_large, lookup_skewed

SHARD_CHARACTERS = 2**20

# Split an automaton's input text once it exceeds this multiple of the shard size.
_TEXT_TO_PATTERN_RATIO = 4
# A window's position is bit-packed into one integer: partition id, segment index in the partition, offset in the segment.
_STRETCH_BITS, _OFFSET_BITS = 27, 12
_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Repeats:
    """Duplicated ``passages`` (with ``text`` and ``first_doc_id``) and all their ``occurrences``.

    Each occurrence has the document's ``doc_id`` and ``text_hash``, a ``start`` word offset, a length ``n_words``
    and the passage's ``first_doc_id``.
    """

    passages: DataFrame
    occurrences: DataFrame


def _window_starts(
    words: EncodedWords, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start index in the flattened words, its document index and its offset in that document."""
    doc_idx = segment_indices(words.bounds)
    offsets = positions_in_segment(words.bounds)
    starts = np.flatnonzero(offsets + window <= words.counts[doc_idx])
    return starts, doc_idx[starts], offsets[starts]


def _find_anchor_runs(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(docs["text"])
    ngram_size = max(1, window // 3)
    starts, doc_idx, offsets = _window_starts(words, window)
    anchors = sliding_reduce(
        np.minimum, window_hashes(words.hashes(), ngram_size), window - ngram_size + 1
    )[starts]
    run_offsets = find_run_offsets(doc_idx, anchors, offsets >> _OFFSET_BITS)
    run_starts = run_offsets[:-1]
    key_columns = {name: docs[name].take(doc_idx[run_starts]) for name in _TEXT_KEY}
    return pa.record_batch(
        {
            **key_columns,
            "anchor": anchors[run_starts].view(np.int64),
            "start": offsets[run_starts],
            "n": np.diff(run_offsets),
        }
    )


def _extract_segments(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    doc_idx = docs["runs"].value_parent_indices().to_numpy()
    starts, counts, owners = (
        field.to_numpy() for field in docs["runs"].flatten().flatten()
    )
    # The cumulative gap is constant across contiguous runs (gaps and islands).
    cumulative_gaps = starts - (np.cumsum(counts) - counts)
    segment_offsets = find_run_offsets(
        doc_idx, owners, cumulative_gaps, starts >> _OFFSET_BITS
    )
    first_runs = segment_offsets[:-1]
    ends = (starts + counts + window - 1)[segment_offsets[1:] - 1]
    words = [text.split() for text in docs["text"].cast(pa.large_binary()).to_pylist()]
    segment_texts = [
        b" ".join(words[row][start:end])
        for row, start, end in zip(
            doc_idx[first_runs], starts[first_runs], ends, strict=True
        )
    ]
    key_columns = {name: docs[name].take(doc_idx[first_runs]) for name in _TEXT_KEY}
    return pa.record_batch(
        {
            **key_columns,
            "owner": owners[first_runs],
            "start": starts[first_runs],
            "text": pa.array(segment_texts, pa.string()),
        }
    )


def _build_segments(docs: DataFrame, window: int) -> DataFrame:
    """Extract the segments whose anchors are shared across documents, giving each a unique ``stretch`` id."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    ).dropna()
    key_schema = "doc_id bigint, text_hash bigint"
    runs = map_slices(
        texts,
        partial(_find_anchor_runs, window=window),
        f"{key_schema}, anchor bigint, start bigint, n bigint",
    )
    runs = stored(runs, "anchors")
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .filter(F.col("owner") < F.col("last"))
        .select("anchor", "owner")
    )
    runs_by_text = (
        lookup_skewed(runs, stored(shared_anchors, "owners"), "anchor")
        .groupBy(*_TEXT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "n", "owner"))).alias("runs"))
    )
    stretches = map_slices(
        join_large(texts, runs_by_text, _TEXT_KEY),
        partial(_extract_segments, window=window),
        f"{key_schema}, owner bigint, start bigint, text string",
    )
    index_in_partition = F.monotonically_increasing_id() % 2**_STRETCH_BITS
    segment_id = (
        F.shiftleft(F.spark_partition_id().cast("bigint"), _STRETCH_BITS)
        + index_in_partition
    )
    return stored(stretches.withColumn("stretch", segment_id), "stretches")


def _fingerprint_batch(stretches: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(stretches["text"])
    hashes = words.hashes()
    starts, segment_idx, offsets = _window_starts(words, window)
    return pa.record_batch(
        {
            "owner": stretches["owner"].take(segment_idx),
            "doc_id": stretches["doc_id"].take(segment_idx),
            "fingerprint": window_hashes(hashes, window)[starts].view(np.int64),
            "place": (stretches["stretch"].to_numpy()[segment_idx] << _OFFSET_BITS)
            + offsets,
            "word_before": np.where(
                offsets > 0, hashes[starts - 1].view(np.int64) | 1, 0
            ),
        }
    )


def _fingerprint_windows(stretches: DataFrame, window: int) -> DataFrame:
    return map_slices(
        stretches.select("owner", "doc_id", "stretch", "text"),
        partial(_fingerprint_batch, window=window),
        "owner bigint, doc_id bigint, fingerprint bigint, place bigint, word_before bigint",
    )


def _extract_excerpts(
    stretches: DataFrame, spans: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Add each span's ``text`` by slicing ``n_words`` words from its segment, starting at offset ``head``."""
    span_cols = spans.drop("stretch").columns
    spans_by_segment = spans.groupBy("stretch").agg(
        F.collect_list(F.struct(*span_cols)).alias("cuts")
    )
    return (
        join_large(stretches, spans_by_segment, "stretch")
        .select(*passthrough_cols, "cuts", F.split("text", " ").alias("words"))
        .select(*passthrough_cols, "words", F.inline("cuts"))
        .selectExpr(
            *passthrough_cols,
            *span_cols,
            "array_join(slice(words, head + 1, n_words), ' ') AS text",
        )
    )


def _find_shared_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Find passages shared by multiple documents, extracting each from the earliest segment that contains it."""
    shared_windows = (
        _fingerprint_windows(stretches, window)
        .groupBy("owner", "fingerprint")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("seen"),
            F.shiftright(F.min("place"), _OFFSET_BITS).alias("stretch"),
            (F.min("place") % 2**_OFFSET_BITS).cast("int").alias("offset"),
            (
                (F.min("word_before") == F.max("word_before"))
                & (F.min("word_before") != 0)
            ).alias("one_way_in"),
        )
        .filter(F.col("first_doc_id") < F.col("last"))
    )
    # Two windows belong to the same passage if the second is always preceded by the first and their counts match.
    segment_order = Window.partitionBy("stretch").orderBy("offset")
    is_adjacent = F.lag("offset").over(segment_order).eqNullSafe(F.col("offset") - 1)
    continues_passage = (
        F.col("one_way_in")
        & is_adjacent
        & F.lag("seen").over(segment_order).eqNullSafe(F.col("seen"))
    )
    passage_spans = (
        shared_windows.withColumn("head", F.when(~continues_passage, F.col("offset")))
        .withColumn("head", F.max("head").over(segment_order))
        .groupBy("stretch", "head", "first_doc_id")
        .agg(
            F.expr(f"int(count(*) + {window - 1}) AS n_words"),
            F.min_by("fingerprint", "offset").alias("fingerprint"),
        )
    )
    return stored(
        _extract_excerpts(stretches, passage_spans, "owner").drop("head"), "passages"
    )


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Find all occurrences of the passages in the segments. Both are space-padded so only whole words match."""
    automaton, matches = ahocorasick.Automaton(), []
    for passage_idx, text in enumerate(passages["text"].to_pylist()):
        automaton.add_word(f" {text} ", passage_idx)
    automaton.make_automaton()
    for segment_idx, text in enumerate(
        stretches["text"].to_pylist() if passages.num_rows else ()
    ):
        padded, words_read, prev_end = f" {text} ", 0, 0
        for end, passage_idx in automaton.iter(padded):
            words_read = words_read + padded.count(" ", prev_end, end)
            prev_end = end
            matches.append((segment_idx, passage_idx, words_read))
    segment_idx, passage_idx, words_read = np.array(matches, np.int64).reshape(-1, 3).T
    starts = (
        stretches["start"].to_numpy()[segment_idx]
        + words_read
        - passages["n_words"].to_numpy()[passage_idx]
    )
    key_columns = {name: stretches[name].take(segment_idx) for name in _TEXT_KEY}
    return pa.table(
        {
            **key_columns,
            "start": starts,
            **{
                name: passages[name].take(passage_idx)
                for name in ("n_words", "first_doc_id")
            },
        }
    )


def _route_candidate_segments(
    passages: DataFrame, stretches: DataFrame, window: int
) -> DataFrame:
    """Extract the excerpts that start with a passage's first window and route them to that passage's automaton."""
    first_windows = stored(
        passages.select("owner", "fingerprint", "n_words", "automaton"), "first-windows"
    )
    windows = stored(
        _fingerprint_windows(stretches, window).select("owner", "fingerprint", "place"),
        "windows",
    )
    position_exprs = (
        f"shiftright(place, {_OFFSET_BITS}) AS stretch",
        f"int(place % {2**_OFFSET_BITS}) AS head",
    )
    spans = lookup_skewed(windows, first_windows, ["owner", "fingerprint"]).selectExpr(
        *position_exprs, "n_words", "automaton"
    )
    excerpts = _extract_excerpts(stretches, spans, "stretch", "start", *_TEXT_KEY)
    return stored(
        excerpts.withColumn("start", F.col("start") + F.col("head")), "excerpts"
    )


def _assign_automata(
    passages: DataFrame, stretches: DataFrame, window: int, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Shard passages into automata of up to about ``limit`` characters and route each text to its ``automaton``."""
    n_shards = math.ceil(
        (passages.agg(_total_characters()).first()[0] or 1) * 2 / limit
    )
    passages, stretches = (
        df.withColumn("automaton", hash_bucket(n_shards, "owner"))
        for df in (passages, stretches)
    )
    split_counts = passages.groupBy("automaton").agg(
        parts(_total_characters(), limit).alias("ways")
    )
    oversized_shards = stored(split_counts.filter("ways > 1"), "crowded")
    segment_cols = ["automaton", "stretch", "text", "start", *_TEXT_KEY]
    if oversized_shards.isEmpty():
        return passages, stretches.select(*segment_cols)
    passages, stretches = (
        lookup_skewed(df, oversized_shards, "automaton", "left")
        for df in (passages, stretches)
    )
    subshard = hash_bucket(F.coalesce("ways", F.lit(1)), "fingerprint")
    passages = passages.withColumn(
        "automaton", F.col("automaton") + n_shards * subshard
    )
    rerouted = _route_candidate_segments(
        passages.filter("ways > 1"), stretches.filter("ways > 1"), window
    )
    return passages, stretches.filter("ways IS NULL").select(*segment_cols).union(
        rerouted.select(*segment_cols)
    )


def _total_characters() -> Column:
    return F.sum(F.length("text"))


def _locate(
    passages: DataFrame, stretches: DataFrame, window: int, shard_characters: int
) -> DataFrame:
    """Match texts against their automaton. To limit skew, large inputs are salted (``feed``) and passages replicated."""
    passages, texts = _assign_automata(passages, stretches, window, shard_characters)
    n_salts = parts(
        _total_characters(), _TEXT_TO_PATTERN_RATIO * shard_characters
    ).alias("feeds")
    salt_counts = stored(texts.groupBy("automaton").agg(n_salts), "feeds")
    group_keys = ["automaton", "feed"]
    exploded_salts = F.expr("explode(sequence(0, feeds - 1)) AS feed")
    replicated_passages = lookup_skewed(passages, salt_counts, "automaton").select(
        group_keys[0], exploded_salts, "text", "n_words", "first_doc_id"
    )
    salted_texts = lookup_skewed(texts, salt_counts, "automaton").withColumn(
        "feed", hash_bucket(F.col("feeds"), "stretch")
    )
    occurrence_schema = "doc_id bigint, text_hash bigint, start bigint, n_words int, first_doc_id bigint"
    return (
        replicated_passages.groupBy(group_keys)
        .cogroup(salted_texts.groupBy(group_keys))
        .applyInArrow(_match_passages, occurrence_schema)
    )


def find_repeats(
    docs: DataFrame, window: int = 50, shard_characters: int = SHARD_CHARACTERS
) -> Repeats:
    """Find all passages of at least ``window`` words shared by multiple documents, along with their occurrences.

    Words are compared exactly, ignoring the whitespace between them. ``shard_characters`` is the approximate size
    limit per automaton. Rows with a null id or text are ignored, and rows that share an id count as one document.
    """
    stretches = _build_segments(docs, window)
    passages = _find_shared_passages(stretches, window)
    return Repeats(
        passages.drop("owner", "fingerprint"),
        _locate(passages, stretches, window, shard_characters),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    ranges = (
        [(span["start"], span["start"] + span["n_words"]) for span in text_spans or ()]
        for text_spans in spans.to_pylist()
    )
    pairs = zip(texts.cast(pa.large_binary()).to_pylist(), ranges, strict=True)
    cleaned_texts, removed_counts = zip(
        *(
            remove_word_spans(text, text_ranges) if text_ranges else (text, 0)
            for text, text_ranges in pairs
        ),
        strict=True,
    )
    fields = [
        pa.array(cleaned_texts, pa.string()),
        count_words(texts),
        pa.array(removed_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_characters: int = SHARD_CHARACTERS
) -> DataFrame:
    """Remove from ``text`` every window also found in a document with a lower id; add ``n_words`` and ``n_removed``.

    Both matching and ``n_words`` are based on the original text. The remaining text keeps its formatting, and passages
    repeated only within their first document are preserved. Every row is returned once. Rows with a null id, or with
    null or short text, are unchanged. Rows that share an id are not deduplicated against each other. Very long texts
    are searched in full, and empty input returns no rows.
    """
    duplicates = find_repeats(docs, window, shard_characters).occurrences.filter(
        F.col("first_doc_id") < F.col("doc_id")
    )
    text_hash_col = spare_name(docs, "text_hash")
    spans_col = spare_name(docs, "spans")
    spans_by_text = duplicates.groupBy(
        "doc_id", F.col("text_hash").alias(text_hash_col)
    ).agg(F.collect_set(F.struct("start", "n_words")).alias(spans_col))
    hashed_docs = docs.withColumn(text_hash_col, F.xxhash64("text"))
    docs_with_spans = join_large(
        hashed_docs, stored(spans_by_text, "spans"), ["doc_id", text_hash_col], "left"
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    return with_struct_fields(
        docs_with_spans,
        remove_spans_udf("text", spans_col),
        "text",
        "n_words",
        "n_removed",
    ).drop(text_hash_col, spans_col)
