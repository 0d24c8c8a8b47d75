"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find clustering.

Documents with identical shingle sets form one *node*, identified by their lowest id. Nodes with a matching band share
a *bucket*. Candidate pairs are never materialized. Instead, nodes are compared in *cells* of bounded size, each of
which emits at most one edge per node:

1. Each node is assigned to a primary cell (``home``), that of the lowest node in any of its buckets. This resolves
   nearly all duplicates, however many there are, and shuffles each shingle set about once.
2. A bucket is unresolved if it spans multiple components and multiple primary cells. Each node outside its largest
   component is then compared with every other, block by block, so every pair that shares a bucket is covered.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.kernels import find_component_roots
from droughtmart.llm.arrays import segment_indices, reduce_segments, find_run_offsets
from droughtmart.llm.components import find_connected_components
from droughtmart.llm.frames import hash_bucket, parts, spare_name, stored
from droughtmart.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from droughtmart.llm.texts import make_text_udf
from droughtmart.operators.joins import join_large, lookup, lookup_skewed

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection.

    With the default bands, the false negative rate is three in a million at exactly 80% similarity and negligible at
    90%. A lower ``percent`` needs more bands or fewer rows per band. ``block_nodes`` and ``block_shingles`` are
    approximate per-block limits and affect only how the work is partitioned.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    block_nodes: int = 512
    block_shingles: int = 2**19

    def blocks(self, n_nodes: Column, n_shingles: Column) -> Column:
        return F.greatest(
            parts(n_nodes, self.block_nodes),
            F.least(n_nodes, parts(n_shingles, self.block_shingles)),
        )


def _compute_sketches(texts: pa.Array, rule: SimilarityConfig) -> pa.StructArray:
    shingles, offsets = build_shingle_sets(texts, rule.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(shingles, offsets, rule.bands * rule.band_rows), rule.bands
    )
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    bands = pa.ListArray.from_arrays(
        np.arange(len(offsets), dtype=np.int32) * rule.bands, band_keys.ravel()
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), digests, bands], ["n_shingles", "digest", "bands"]
    )


def _serialize_shingle_sets(texts: pa.Array, rule: SimilarityConfig) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, rule.shingle_words)
    return pa.array(
        [shingle_set.tobytes() for shingle_set in np.split(shingles, offsets[1:-1])],
        pa.binary(),
    )


def _count_intersections(
    row_idx: np.ndarray, col_idx: np.ndarray, size: int
) -> np.ndarray:
    """Compute ``A @ A.T`` for a sparse binary matrix given as coordinates sorted by column."""
    intersections = np.zeros((size, size), np.int64)
    batch_offsets = find_run_offsets(col_idx // _COLUMN_BATCH_SIZE)[1:-1]
    for rows, columns in zip(
        np.split(row_idx, batch_offsets),
        np.split(col_idx % _COLUMN_BATCH_SIZE, batch_offsets),
        strict=True,
    ):
        incidence = np.zeros((size, columns[-1] + 1), np.float32)
        incidence[rows, columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def find_verified_edges(
    labels: np.ndarray, sets: list[np.ndarray], percent: int
) -> np.ndarray:
    """Return a minimal set of (label, lower label) edges connecting all labels with similar shingle sets."""
    unique_labels, label_idx = np.unique(labels, return_inverse=True)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    run_offsets = find_run_offsets(shingles[order])
    # Only shingles shared across labels matter. A set with too few of them cannot reach the similarity threshold.
    is_shared = reduce_segments(
        np.minimum, label_idx[set_idx], run_offsets
    ) != reduce_segments(np.maximum, label_idx[set_idx], run_offsets)
    shared_mask = is_shared[segment_indices(run_offsets)]
    is_candidate = (
        100 * np.bincount(set_idx[shared_mask], minlength=len(sets)) >= percent * sizes
    )
    entry_mask = shared_mask & is_candidate[set_idx]
    candidates = np.flatnonzero(is_candidate)
    if len(candidates) < 2:
        return np.empty((0, 2), np.int64)
    col_idx = (np.cumsum(is_shared) - 1)[segment_indices(run_offsets)[entry_mask]]
    intersections = _count_intersections(
        np.searchsorted(candidates, set_idx[entry_mask]), col_idx, len(candidates)
    )
    left, right = np.nonzero(
        100 * intersections
        >= percent
        * (np.add.outer(sizes[candidates], sizes[candidates]) - intersections)
    )
    roots = unique_labels[
        find_component_roots(
            len(unique_labels),
            label_idx[candidates[left]],
            label_idx[candidates[right]],
        )
    ]
    return np.column_stack([unique_labels, roots])[unique_labels != roots]


def _judge_cells(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the nodes within each ``cell`` and return edges between the labels of similar nodes."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingles = (
            np.frombuffer(serialized.as_py(), np.uint64)
            for serialized in batch["shingles"]
        )
        return zip(
            batch["cell"].to_pylist(), batch["label"].to_pylist(), shingles, strict=True
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [np.empty((0, 2), np.int64)]
        for _, cell_rows in groupby(
            (row for batch in batches for row in iter_rows(batch)), itemgetter(0)
        ):
            _, labels, shingles = zip(*cell_rows, strict=True)
            edges.append(find_verified_edges(np.array(labels), shingles, percent))
        yield pa.record_batch(list(np.concatenate(edges).T), ["node", "root"])

    cell_shingles = join_large(cells, sets, "node").select("cell", "label", "shingles")
    return (
        cell_shingles.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify_partition, "node bigint, root bigint")
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with the lowest as ``pivot``. Deduplicates identical buckets."""
    node_buckets = nodes.select(
        "node", "set_key", "n_shingles", F.explode("bands").alias("bucket")
    )
    buckets = (
        node_buckets.groupBy("bucket")
        .agg(
            F.min("node").alias("pivot"),
            F.max("node").alias("last"),
            F.bit_xor("set_key").alias("content"),
        )
        .filter(F.col("pivot") < F.col("last"))
        .groupBy("pivot", "content")
        .agg(F.min("bucket").alias("bucket"))
        .drop("content")
    )
    return stored(
        lookup_skewed(node_buckets, stored(buckets, "buckets"), "bucket").drop(
            "set_key"
        ),
        "members",
    )


def _assign_primary_cells(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Assign each node a primary cell (``home``) by hashing it into one of the blocks of its lowest ``pivot``."""
    node_pivots = stored(
        members.groupBy("node").agg(
            F.min("pivot").alias("pivot"), F.max("n_shingles").alias("size")
        ),
        "led",
    )
    block_counts = (
        node_pivots.groupBy("pivot")
        .agg(rule.blocks(F.count("*"), F.sum("size")).alias("blocks"))
        .filter("blocks > 1")
    )
    primary_cell = F.xxhash64(
        "pivot", hash_bucket(F.coalesce("blocks", F.lit(1)), "node")
    )
    return lookup_skewed(
        node_pivots, stored(block_counts, "hubs"), "pivot", "left"
    ).select("node", "pivot", primary_cell.alias("home"))


def _find_unresolved_buckets(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the buckets that still have unverified pairs.

    Includes each bucket's ``largest`` component and the block counts for it (``settled``) and the rest (``loose``).
    """
    component_stats = members.groupBy("bucket", "label").agg(
        F.count("*").alias("nodes"),
        F.sum("n_shingles").alias("size"),
        F.min("home").alias("first_home"),
        F.max("home").alias("last_home"),
    )
    largest = F.max(F.struct("nodes", "size", "label"))
    buckets = component_stats.groupBy("bucket").agg(
        ((F.count("*") > 1) & (F.min("first_home") < F.max("last_home"))).alias("open"),
        largest["label"].alias("largest"),
        rule.blocks(largest["nodes"], largest["size"]).alias("settled"),
        rule.blocks(
            F.sum("nodes") - largest["nodes"], F.sum("size") - largest["size"]
        ).alias("loose"),
    )
    return stored(buckets.filter("open").drop("open"), "open-buckets")


def _merge_large_buckets(members: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Merge the large buckets that have the same most frequent ``leader``.

    A large cluster of similar documents produces a bucket in every band. Merging avoids verifying it once per band.
    """
    bucket_mapping = (
        lookup_skewed(members, large_buckets, "bucket")
        .groupBy("bucket", "leader")
        .count()
        .groupBy("bucket")
        .agg(F.xxhash64(F.max_by("leader", F.struct("count", "leader"))).alias("pool"))
    )
    merged = lookup_skewed(members, stored(bucket_mapping, "pools"), "bucket", "left")
    return stored(
        merged.withColumn("bucket", F.coalesce("pool", "bucket"))
        .drop("pool")
        .distinct(),
        "members",
    )


def _prune_dissimilar_nodes(
    members: DataFrame, oversized_buckets: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Drop nodes from oversized buckets when they have too many unique shingles to match any other member.

    Shared boilerplate can fill a bucket with dissimilar documents. This prunes them in linear time and loses no edges.
    """

    def deserialize_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = pa.array(
                [
                    np.frombuffer(serialized, np.int64)
                    for serialized in batch["shingles"].to_pylist()
                ]
            )
            yield batch.set_column(2, "shingles", shingles)

    member_shingles = join_large(
        lookup_skewed(members, oversized_buckets, "bucket"), sets, "node"
    ).select("bucket", "node", "shingles")
    # A node may represent several texts, so its limit on unique shingles covers all of its sets combined.
    unique_shingle_limits = member_shingles.groupBy("bucket", "node").agg(
        (
            F.sum(F.length("shingles")) / 8
            - F.min(F.length("shingles")) / 8 * percent / 100
        ).alias("allowance")
    )
    dissimilar_nodes = (
        member_shingles.mapInArrow(
            deserialize_shingles, "bucket bigint, node bigint, shingles array<bigint>"
        )
        .select("bucket", "node", F.explode("shingles").alias("shingle"))
        .groupBy("bucket", "shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter("node = last")
        .groupBy("bucket", "node")
        .count()
        .join(unique_shingle_limits, ["bucket", "node"])
        .filter(F.col("count") > F.ceil("allowance"))
    )
    return stored(
        join_large(members, dissimilar_nodes, ["bucket", "node"], "left_anti"),
        "members",
    )


def _build_block_pairs(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build a cell for each pair of blocks in an unresolved bucket, skipping pairs within its largest component."""
    in_largest_component = F.col("label") == F.col("largest")
    n_other_blocks = F.col("loose")
    block = F.col("block")
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest_component, n_other_blocks).otherwise(
            n_other_blocks + F.col("settled")
        )
        - 1,
    )
    cell = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        lookup_skewed(members, buckets, "bucket")
        .withColumn(
            "block",
            F.when(
                in_largest_component,
                n_other_blocks + hash_bucket(F.col("settled"), "node"),
            ).otherwise(hash_bucket(n_other_blocks, "node")),
        )
        .withColumn("partner", F.explode(F.array_remove(partner_blocks, block)))
        .select(cell.alias("cell"), "node", "label")
    )


def _find_similarity_edges(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return edges with the same connected components as the graph of all similar pairs that share a bucket."""
    members = _get_bucket_members(nodes)
    primary_cells = stored(_assign_primary_cells(members, rule), "homes")
    candidate_texts = lookup(
        texts.withColumnRenamed("doc_id", "node"),
        primary_cells.select("node"),
        "node",
        "left_semi",
    )
    shingle_udf = make_text_udf(partial(_serialize_shingle_sets, rule=rule), "binary")
    sets = stored(
        candidate_texts.select("node", shingle_udf("text").alias("shingles")), "sets"
    )

    cell_members = primary_cells.select(
        F.col("home").alias("cell"), F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    roots = find_connected_components(
        _judge_cells(
            cell_members.withColumn("label", F.col("node")), sets, rule.percent
        )
    )

    labels = lookup(primary_cells, roots, "node", "left").selectExpr(
        "node", "home", "pivot leader", "nvl(root, node) label"
    )
    members = stored(join_large(members.drop("pivot"), labels, "node"), "members")
    buckets = _find_unresolved_buckets(members, rule)
    large_buckets = buckets.filter("settled > 1 OR loose > 1").select("bucket")
    if not large_buckets.isEmpty():
        members = _merge_large_buckets(members, large_buckets)
        buckets = _find_unresolved_buckets(members, rule)
    oversized_buckets = buckets.filter("loose > 1").select("bucket")
    if not oversized_buckets.isEmpty():
        members = _prune_dissimilar_nodes(
            members, oversized_buckets, sets, rule.percent
        )
        buckets = _find_unresolved_buckets(members, rule)
    return roots.union(
        _judge_cells(_build_block_pairs(members, buckets), sets, rule.percent)
    )


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two documents are connected if the exact Jaccard similarity of their shingle sets is at least ``rule.percent``.
    Each connected component is identified by its lowest id, and that document is kept.

    Null texts and texts with no words match nothing. Rows with a null id also match nothing, have no component and
    are kept. Rows that share an id are treated as one document with several texts and belong to the same component.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketch_udf = make_text_udf(
        partial(_compute_sketches, rule=rule),
        "n_shingles bigint, digest binary, bands array<bigint>",
    )
    sketches = stored(
        texts.select("doc_id", sketch_udf("text").alias("s")).select("doc_id", "s.*"),
        "signatures",
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    nodes = valid_sketches.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")
    )
    nodes = stored(nodes.withColumn("set_key", F.xxhash64("digest")), "nodes")
    exact_match_edges = (
        lookup_skewed(
            valid_sketches.select("digest", "doc_id"),
            nodes.select("digest", "node"),
            "digest",
        )
        .filter(F.col("doc_id") != F.col("node"))
        .select(F.col("doc_id").alias("node"), F.col("node").alias("root"))
    )
    roots = find_connected_components(
        exact_match_edges.union(_find_similarity_edges(nodes, texts, rule))
    ).withColumnRenamed("node", "doc_id")
    return lookup(
        sketches.select("doc_id", "n_shingles"), roots, "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, breaking ties by text in descending order.

    All columns are preserved, and rows with a null id are always kept.
    """
    id_counts = (
        find_near_duplicate_groups(docs, rule)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stored(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)), "dropped"
    )
    # Rank only the rows with repeated ids to avoid shuffling the remaining text.
    repeated_id_docs = lookup(
        docs, duplicate_ids.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    row_number_col = spare_name(docs, "copy")
    dedup_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    deduplicated = (
        repeated_id_docs.withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return lookup(
        docs, duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    ).unionByName(deduplicated)
