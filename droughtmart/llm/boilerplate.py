"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

Each page becomes a token *stream* with one token per sentence, hashed together with the host and the sentence's slot
in the markup. A suffix array is built over each host's concatenated streams. Adjacent suffixes that share a long
prefix and come from different pages identify the repeated blocks.

Large hosts are sharded across several suffix arrays. Page counts for each long prefix are summed across shards, so
every repeat is found and the result does not depend on the sharding.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_indices,
    positions_in_segment,
    reduce_segments,
    mix64,
)
from droughtmart.llm.frames import hash_bucket, parts, spare_name, stored
from droughtmart.llm.markup import ARTICLE, FURNITURE, Block, read_blocks
from droughtmart.llm.suffixes import SuffixArray, longest_common_extension
from droughtmart.llm.texts import map_slices, make_text_udf
from droughtmart.operators.joins import lookup_skewed

SHARD_TOKENS = 2**15

# A block's enclosing tags count as this many characters towards the length of a repeat.
TAG_CHARACTERS = 10
# A block is site-wide if it is on this fraction of its host's pages. Article blocks also need this minimum page count.
SITE_WIDE_SHARE, SITE_WIDE_IN_ARTICLE = 0.8, 5
# A template slot is editorial if at least this fraction of its text across the host is unique.
EDITORIAL_SHARE = 0.4

_HOST_PATTERN = r"^\s*(?:[\w+.-]+://|//)?(?:[^/?#@]*@)?([^/?#\s]*)"
_SENTENCE_END = re.compile(r" (?<=[.!?:|·] )")
_NUMBER = re.compile(r"[0-9][0-9]*")
_STREAM_ARROW_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "sentences": pa.list_(pa.int32()),
        "slots": pa.list_(pa.int64()),
        "roles": pa.list_(pa.int8()),
    }
)
_STREAM_SCHEMA = (
    "page bigint, tokens array<bigint>, lengths array<int>, sentences array<int>, slots array<bigint>, "
    "roles array<tinyint>, host bigint"
)
_COVERAGE_SCHEMA = "page bigint, block bigint, slot bigint, role tinyint, length bigint, pages bigint, host_pages bigint"


def _hash_text(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _page_key(host: int, blocks: list[Block]) -> int:
    """Return a page's deduplication key, which is scoped to its host and ignores non-text content such as scripts."""
    return _hash_text(
        "\n".join([f"{slot} {role} {text}" for text, slot, role in blocks]), host
    )


def _tokenize_page(host: int, blocks: list[Block]) -> dict:
    stream = {
        "page": _page_key(host, blocks),
        **{name: [] for name in _STREAM_ARROW_SCHEMA.names[1:]},
    }
    for text, slot, role in blocks:
        # Normalise numbers, since counters, dates and years vary between pages within the same boilerplate.
        sentences = _SENTENCE_END.split("\n" * TAG_CHARACTERS + _NUMBER.sub("0", text))
        stream["tokens"] += [
            _hash_text(sentence, slot ^ host) for sentence in sentences
        ]
        stream["lengths"] += map(len, sentences)
        stream["sentences"].append(len(sentences))
        stream["slots"].append(slot ^ host)
        stream["roles"].append(role)
    return stream


def _tokenize_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    streams = map(
        _tokenize_page,
        pages["host"].to_pylist(),
        map(read_blocks, pages["text"].to_pylist()),
    )
    return pa.RecordBatch.from_pylist(
        list(streams), _STREAM_ARROW_SCHEMA
    ).append_column("host", pages["host"])


class _PrefixIntervals:
    """A suffix array over token streams, split into intervals of suffixes that share a long prefix.

    A suffix's *prefix* is the shortest leading run of tokens with at least ``min_length`` characters; ``width`` is its
    token count, or 0 if the page ends first. Each interval has a ``fingerprint`` and a count of distinct ``pages``.
    Streams are also indexed in reverse, so that prefixes cover the tail of a long repeat.
    """

    def __init__(self, streams: pa.Table, min_length: int):
        tokens, lengths = (
            pc.list_flatten(streams[name]).to_numpy() for name in ("tokens", "lengths")
        )
        sentinels, counts = (
            streams["page"].to_numpy(),
            pc.list_value_length(streams["tokens"]).to_numpy(),
        )
        tokens, sentinels = (
            np.concatenate([hashes, ~hashes[::-1]]) for hashes in (tokens, sentinels)
        )
        lengths, counts = (
            np.concatenate([sizes, sizes[::-1]]) for sizes in (lengths, counts)
        )
        ends = lengths_to_offsets(counts)[1:]
        page_offsets = lengths_to_offsets(counts + 1)
        tokens, char_offsets, page_idx = (
            np.insert(tokens, ends, sentinels),
            lengths_to_offsets(np.insert(lengths, ends, 0)),
            segment_indices(page_offsets),
        )
        prefix_ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_length)
        self._end_marks = page_offsets[1:] - 1
        self.width = np.where(
            prefix_ends <= self._end_marks[page_idx],
            prefix_ends - np.arange(len(tokens)),
            0,
        )
        # A single-token prefix is the same in both directions, so skip the reversed copy.
        reverse_widths = self.width[len(tokens) // 2 :]
        reverse_widths[reverse_widths == 1] = 0

        suffixes = SuffixArray(tokens)
        while not suffixes.is_complete:
            suffixes.deepen()
        order = suffixes.order[self.width[suffixes.order] > 0]
        is_start = np.ones(len(order), bool)
        is_start[1:] = (
            longest_common_extension(tokens, order[:-1], order[1:], min_length)
            < self.width[order[1:]]
        )
        self._starts = order
        self._interval = np.cumsum(is_start) - 1
        first_suffixes = order[is_start]
        self.pages = np.bincount(
            np.unique(self._interval * len(counts) + page_idx[order]) // len(counts)
        )

        fingerprint = np.zeros(len(first_suffixes), np.uint64)
        for offset in range(self.width.max()):
            active = np.flatnonzero(self.width[first_suffixes] > offset)
            token = tokens[first_suffixes[active] + offset].view(np.uint64)
            fingerprint[active] = mix64(fingerprint[active] * GOLDEN_GAMMA + token)
        self.fingerprint = fingerprint.view(np.int64)

    def cover(self, pages: np.ndarray) -> np.ndarray:
        """Return, for each token, the maximum ``pages`` of any interval whose prefix covers it, defaulting to 1."""
        coverage = np.ones(len(self.width), np.int64)
        for offset in range(self.width.max()):
            active = self.width[self._starts] > offset
            positions = self._starts[active] + offset
            coverage[positions] = np.maximum(
                coverage[positions], pages[self._interval[active]]
            )
        forward, reverse = np.split(np.delete(coverage, self._end_marks), 2)
        return np.maximum(forward, reverse[::-1])


def _count_shared_prefixes(streams: pa.Table, min_length: int) -> pa.Table:
    intervals = _PrefixIntervals(streams, min_length)
    shard = pa.repeat(streams["shard"][0], len(intervals.pages))
    return pa.table(
        {"shard": shard, "fingerprint": intervals.fingerprint, "pages": intervals.pages}
    )


def _compute_block_coverage(
    streams: pa.Table, cross_shard_counts: pa.Table, min_length: int
) -> pa.Table:
    """Return each block with the number of ``pages`` that share at least half of its text."""
    intervals = _PrefixIntervals(streams, min_length)
    host_counts = cross_shard_counts["pages"].take(
        pc.index_in(intervals.fingerprint, cross_shard_counts["fingerprint"])
    )
    page_counts = intervals.cover(
        np.maximum(intervals.pages, host_counts.fill_null(0).to_numpy())
    )
    lengths, sentence_counts = (
        pc.list_flatten(streams[name]).to_numpy() for name in ("lengths", "sentences")
    )
    block_offsets = lengths_to_offsets(sentence_counts)
    page_offsets = lengths_to_offsets(
        pc.list_value_length(streams["sentences"]).to_numpy()
    )
    order = np.lexsort((-page_counts, segment_indices(block_offsets)))
    char_offsets = lengths_to_offsets(lengths[order])
    block_lengths = reduce_segments(np.add, lengths, block_offsets).astype(np.int64)
    median_idx = order[
        np.searchsorted(
            char_offsets, char_offsets[block_offsets[:-1]] + block_lengths / 2
        )
        - 1
    ]
    return pa.table(
        {
            "page": streams["page"].take(segment_indices(page_offsets)),
            "block": positions_in_segment(page_offsets),
            "slot": pc.list_flatten(streams["slots"]),
            "role": pc.list_flatten(streams["roles"]),
            "length": block_lengths,
            "pages": page_counts[median_idx],
            "host_pages": streams["host_pages"].take(segment_indices(page_offsets)),
        }
    )


def _host_hash() -> Column:
    return F.xxhash64(
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit("")))


def find_repeated_blocks(
    pages: DataFrame, min_length: int = 30, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """For each ``block`` of each distinct ``page``, count the ``pages`` that repeat it, out of ``host_pages``.

    A block is repeated if at least half of it is covered by shared runs of whole sentences, each at least
    ``min_length`` characters long.
    """
    sources = pages.select(_host_hash().alias("host"), _valid_utf8_html().alias("text"))
    streams = stored(
        map_slices(sources, _tokenize_pages, _STREAM_SCHEMA).dropDuplicates(["page"]),
        "page-streams",
    )
    host_stats = streams.groupBy("host").agg(
        F.count("*").alias("host_pages"),
        parts(F.sum(F.size("tokens") + 1), shard_tokens).alias("shards"),
    )
    sharded_df = lookup_skewed(streams, stored(host_stats, "hosts"), "host")
    sharded_df = sharded_df.withColumn(
        "shard", F.xxhash64("host", hash_bucket(F.col("shards"), "page"))
    )
    cross_shard_counts = (
        sharded_df.filter("shards > 1")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _count_shared_prefixes(shard, min_length),
            "shard bigint, fingerprint bigint, pages bigint",
        )
        .withColumn("total", F.sum("pages").over(Window.partitionBy("fingerprint")))
        .filter("total > pages")
        .selectExpr("shard", "fingerprint", "total AS pages")
    )
    cogrouped = sharded_df.groupBy("shard").cogroup(
        stored(cross_shard_counts, "shared-openings").groupBy("shard")
    )
    return stored(
        cogrouped.applyInArrow(
            lambda shard, counts: _compute_block_coverage(shard, counts, min_length),
            _COVERAGE_SCHEMA,
        ),
        "blocks",
    )


def _select_content_blocks(blocks: DataFrame) -> DataFrame:
    """Return the ``kept`` block indices and the number of ``repeated`` blocks removed for each distinct page."""
    page_count = F.col("pages")
    length = F.col("length")
    in_article = F.col("role") == ARTICLE

    def sum_length_if(condition: Column) -> Column:
        return F.sum(F.when(condition, length).otherwise(0))

    def collect_indices_if(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.col("block").cast("int")))
        )

    slots = blocks.groupBy("slot").agg(
        (sum_length_if(page_count == 1) >= EDITORIAL_SHARE * F.sum(length)).alias(
            "editorial"
        )
    )
    min_pages = F.when(in_article, SITE_WIDE_IN_ARTICLE).otherwise(2)
    is_site_wide = page_count >= F.greatest(
        min_pages, SITE_WIDE_SHARE * F.col("host_pages")
    )
    is_boilerplate = is_site_wide | (
        (page_count > 1) & ~in_article & ~F.col("editorial")
    )
    is_duplicate = sum_length_if(
        in_article & is_site_wide
    ) > SITE_WIDE_SHARE * sum_length_if(in_article)
    content_indices = collect_indices_if(~is_boilerplate & (F.col("role") != FURNITURE))
    return (
        lookup_skewed(blocks, stored(slots, "slots"), "slot")
        .groupBy("page")
        .agg(
            F.when(is_duplicate, collect_indices_if(in_article))
            .otherwise(content_indices)
            .alias("kept"),
            F.when(is_duplicate, F.count_if(is_boilerplate & ~in_article))
            .otherwise(F.count_if(is_boilerplate))
            .alias("repeated"),
        )
    )


def _parse_pages(sources: pa.Array, hosts: pa.Array) -> pa.StructArray:
    pages = list(map(read_blocks, sources.to_pylist()))
    keys = pa.array(map(_page_key, hosts.to_pylist(), pages), pa.int64())
    texts = [
        [None if role == FURNITURE else text for text, _, role in blocks]
        for blocks in pages
    ]
    return pa.StructArray.from_arrays(
        [keys, pa.array(texts, pa.list_(pa.string()))], ["page", "blocks"]
    )


def extract_main_text(
    pages: DataFrame, min_length: int = 30, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Add the main ``text`` of each row's ``html``, with blocks separated by a blank line. Hosts come from ``url``.

    Blocks repeated within a host are boilerplate. However, articles quote and copy one another, so inside article
    markup or a slot whose text is largely unique, a repeated block is removed only if it is site-wide. An article that
    is almost entirely site-wide is treated as a duplicate and kept intact. Remaining blocks that the markup identifies
    as non-content are also removed, since repetition cannot detect a reader's comment or the menu of a single-page
    host. ``n_repeated`` and ``n_marked`` count the blocks removed in these two steps.

    Every row is returned once with its other columns unchanged, and empty input returns no rows. Null or empty HTML
    yields an empty string, and rows without a URL are grouped as one host. Duplicate rows, and pages that differ only
    in non-text content such as scripts, count as one page and get the same text. Long pages are not truncated.
    """
    selections = _select_content_blocks(
        find_repeated_blocks(pages, min_length, shard_tokens)
    )
    page_col, blocks_col, selection_col = map(
        partial(spare_name, pages), ("page", "blocks", "verdict")
    )
    parsed = make_text_udf(_parse_pages, "page bigint, blocks array<string>")(
        _valid_utf8_html(), _host_hash()
    )
    lookup_df = stored(
        selections.select(
            F.col("page").alias(page_col),
            F.struct("kept", "repeated").alias(selection_col),
        ),
        "kept",
    )
    joined_df = lookup_skewed(
        pages.withColumns({page_col: parsed["page"], blocks_col: parsed["blocks"]}),
        lookup_df,
        page_col,
        "left",
    )
    content_indices = F.col(selection_col)["kept"]
    n_repeated = F.col(selection_col)["repeated"]
    output_columns = {
        "text": F.array_join(
            F.transform(content_indices, lambda index: F.get(blocks_col, index)), "\n\n"
        ),
        "n_repeated": n_repeated,
        "n_marked": F.size(blocks_col) - F.size(content_indices) - n_repeated,
    }
    empty_page_defaults = {"text": "", "n_repeated": 0, "n_marked": 0}
    return (
        joined_df.withColumns(output_columns)
        .fillna(empty_page_defaults)
        .drop(page_col, blocks_col, selection_col)
    )
