"""Build a trie of conversations to find shared prefixes and measure how much text deduplicating them would save.

Conversations are encoded as paths of turn ids (see ``build_turn_paths``), and identical paths are aggregated first.
The distinct paths are split into ranges of bounded size, so even a very common prefix is distributed across tasks
without skew. Each range is loaded into an adaptive radix tree, where only depths at turn boundaries become trie nodes.
A node that spans several ranges lies on the first or last path of each, and Spark merges its partial aggregates.

The later segments of long conversations form a subtrie under each anchor. These subtries are aggregated first, all at
once, and each total then represents the subtree below the node where the previous segment ends.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.llm.arrays import lengths_to_offsets
from droughtmart.llm.frames import stored
from droughtmart.llm.radix import RadixTree, common_prefix_length
from droughtmart.llm.turn_paths import (
    SEGMENT_TURNS,
    TURN_ID_BYTES,
    digest,
    build_turn_paths,
)
from droughtmart.operators.joins import join_large, lookup_skewed

TURNS_PER_RANGE = 250_000

# Approximate number of turns sorted per task. The sort may spill to disk.
_TURNS_PER_PARTITION = 2_000_000
# Subtree aggregates. For a path they cover the subtree below its last node; a final segment ends in one leaf.
_SUBTREE_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = (
    "node_id binary, parent_id binary, depth bigint, turn_id binary, n_words bigint, conv_id bigint, "
    "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
    "path_id binary, is_split boolean"
)


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's ``nodes`` and its ``endings``, which map each ``conv_id`` to the ``path_id`` of its terminal node.

    Each node has a ``node_id``, a ``parent_id`` and a ``depth``, plus the ``turn_id`` and ``n_words`` of its last turn.
    ``n_convs`` counts the conversations with this prefix, ``conv_id`` is their minimum id, and ``parent_conv_id`` is
    the parent's minimum. The node has ``n_children``, its subtree has ``n_leaves``, and ``saved_tokens`` counts the
    words saved by storing each turn of the subtree once. ``path_id`` is null unless a conversation ends at the node.
    """

    nodes: DataFrame
    endings: DataFrame


def _extract_turn_nodes(
    tree: RadixTree, next_ids: list[bytes | None]
) -> tuple[np.ndarray, list[bytes], list[bytes | None]]:
    """Return the nodes at anchor and turn boundaries in pre-order, with their node ids and last turn ids.

    The array's rows hold each node's depth below its anchor, its parent, the end of its subtree, a path through it,
    and the path that ends at it or -1. An anchor is its own node id, shared with the previous segment's last node.
    """
    nodes = []
    node_ids = []
    turn_ids = []
    ancestors = []
    for parent_depth, radix_node in tree.walk():
        for level in range(
            max(parent_depth, 0) // TURN_ID_BYTES, radix_node.depth // TURN_ID_BYTES
        ):
            while len(ancestors) > level:
                nodes[ancestors.pop()][2] = len(nodes)
            parent = ancestors[-1] if level else len(nodes)
            last_id = tree.keys[radix_node.witness][
                level * TURN_ID_BYTES : (level + 1) * TURN_ID_BYTES
            ]
            turn_ids.append(last_id if level else None)
            node_ids.append(
                xxhash.xxh3_128_digest(node_ids[parent] + last_id) if level else last_id
            )
            ancestors.append(len(nodes))
            nodes.append([level, parent, 0, radix_node.witness, -1])
        if radix_node.ending is not None:
            nodes[-1][4], node_ids[-1] = (
                radix_node.ending,
                next_ids[radix_node.ending] or node_ids[-1],
            )
    for node_idx in ancestors:
        nodes[node_idx][2] = len(nodes)
    return np.array(nodes).T, node_ids, turn_ids


def _count_shared_turns(path: bytes, neighbour: pa.Scalar) -> int:
    """Count the turns after the anchor shared with an adjacent range's path, or return -1 if no node is shared."""
    return common_prefix_length(path, neighbour.as_py() or b"") // TURN_ID_BYTES - 1


def _build_range_nodes(paths: pa.Table, neighbours: pa.Table) -> pa.Table:
    """Compute partial aggregates for the nodes in one range. A node itself is counted only in its first range."""
    tree = RadixTree(paths["path"].to_pylist())
    (level, parent, subtree_end, sample_path, terminal_path), node_ids, turn_ids = (
        _extract_turn_nodes(tree, paths["next_id"].to_pylist())
    )
    node_idx = np.arange(len(level))
    is_anchor = level == 0
    is_terminal = terminal_path >= 0
    depth = paths["start"].to_numpy()[sample_path] + level
    is_owned = (node_idx > level) | (
        level > _count_shared_turns(min(tree.keys), neighbours["before"][0])
    )
    in_next_range = (subtree_end == len(node_idx)) & (
        level <= _count_shared_turns(max(tree.keys), neighbours["after"][0])
    )
    is_segment_boundary = (is_anchor & (depth > 0)) | (
        is_terminal & paths["next_id"].is_valid().to_numpy()[terminal_path]
    )

    def get_terminal_values(name: str) -> np.ndarray:
        return paths[name].to_numpy()[terminal_path] * is_terminal

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[subtree_end] - prefix_sums[:-1]

    word_counts = paths["words"].combine_chunks()
    n_words = (
        np.append(0, word_counts.flatten().to_numpy())[
            word_counts.offsets.to_numpy()[sample_path] + level
        ]
        * ~is_anchor
    )
    n_convs = sum_subtrees(get_terminal_values("n_convs"))
    min_conv_ids = (
        paths["conv_id"]
        .to_numpy()[np.where(is_terminal, terminal_path, sample_path)]
        .tolist()
    )
    for child_idx, parent_idx in zip(
        node_idx[::-1].tolist(), parent[::-1].tolist(), strict=True
    ):
        min_conv_ids[parent_idx] = min(
            min_conv_ids[parent_idx], min_conv_ids[child_idx]
        )
    node_ids = pa.array(node_ids)
    min_conv_ids = pa.array(min_conv_ids)
    parents = pa.array(parent, mask=is_anchor)
    return pa.table(
        {
            "node_id": node_ids,
            "parent_id": node_ids.take(parents),
            "depth": depth,
            "turn_id": pa.array(turn_ids, pa.binary()),
            "n_words": n_words,
            "conv_id": min_conv_ids,
            "parent_conv_id": min_conv_ids.take(parents),
            "n_convs": n_convs,
            "n_children": np.bincount(
                parent[is_owned & ~is_anchor], minlength=len(node_idx)
            ),
            "n_leaves": sum_subtrees(
                get_terminal_values("n_leaves")
                * ((subtree_end == node_idx + 1) & ~in_next_range)
            ),
            "saved_tokens": sum_subtrees(
                (n_convs - is_owned) * n_words + get_terminal_values("saved_tokens")
            ),
            "path_id": paths["path_id"].take(
                pa.array(terminal_path, mask=~is_terminal)
            ),
            "is_split": ~is_owned | in_next_range | is_segment_boundary,
        }
    )


def _path_id() -> Column:
    return F.when(F.col("next_id").isNull(), digest(F.col("path"))).alias("path_id")


def _partition_paths(path_groups: list[DataFrame], range_turns: int) -> DataFrame:
    """Deduplicate paths and split them into ranges of at most ``range_turns`` turns plus one path.

    Spark balances partitions by row count, so each DataFrame in ``path_groups`` is partitioned separately by its own
    size. The groups must not share anchors. Each sorted partition is then split into ranges by cumulative turn count.
    """

    def assign_range_ids(length_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for lengths in length_batches:
            offsets = running_total + lengths_to_offsets(lengths.to_numpy())
            running_total = offsets[-1]
            yield pa.array(offsets[:-1] // range_turns, pa.int64())

    # Range ids depend on row order. Marking the UDF nondeterministic stops Spark from optimising away the sort below.
    range_id_udf = F.arrow_udf(assign_range_ids, "bigint").asNondeterministic()

    def partition_group(group_id: int, paths: DataFrame) -> DataFrame:
        total_turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
        n_partitions = max(
            math.ceil(total_turns / _TURNS_PER_PARTITION),
            paths.sparkSession.sparkContext.defaultParallelism,
        )
        base_range_id = F.lit(group_id << 60) + F.shiftleft(
            F.spark_partition_id().cast("bigint"), 28
        )
        return (
            paths.groupBy("path", "words", "start", "next_id", *_SUBTREE_TOTAL_COLUMNS)
            .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
            .repartitionByRange(n_partitions, "path")
            .sortWithinPartitions("path")
            .withColumn("range", range_id_udf(F.size("words")))
            .withColumns(
                {"range": base_range_id + F.col("range"), "path_id": _path_id()}
            )
            .transform(stored, "path-ranges")
        )

    return reduce(
        DataFrame.unionByName,
        (
            partition_group(group_id, paths)
            for group_id, paths in enumerate(path_groups)
        ),
    )


def _build_partial_nodes(path_groups: list[DataFrame], range_turns: int) -> DataFrame:
    ranges = _partition_paths(path_groups, range_turns)
    window = Window.orderBy("range")
    neighbours = (
        ranges.groupBy("range")
        .agg(F.min("path").alias("first"), F.max("path").alias("last"))
        .select(
            "range",
            F.lag("last").over(window).alias("before"),
            F.lead("first").over(window).alias("after"),
        )
    )
    cogrouped = ranges.groupBy("range").cogroup(
        stored(neighbours, "range-ends").groupBy("range")
    )
    return cogrouped.applyInArrow(_build_range_nodes, _PARTIAL_NODE_SCHEMA)


def _with_initial_totals(paths: DataFrame) -> DataFrame:
    is_last_segment = F.col("next_id").isNull()
    return paths.withColumns(
        {
            "n_leaves": is_last_segment.cast("bigint"),
            "saved_tokens": F.lit(0).cast("bigint"),
        }
    )


def _with_subtree_totals(paths: DataFrame, range_turns: int) -> DataFrame:
    """Add the totals of the subtree below each full segment, in a fixed number of steps.

    Each anchor's subtrie is attributed to its minimum ``conv_id``. The subtree below a node then consists of exactly
    the subtries attributed to that node's conversations from its depth onward.
    """
    later_segments = paths.filter("start > 0")
    sum_exprs = [F.sum(name).alias(name) for name in _SUBTREE_TOTAL_COLUMNS]
    anchors = _build_partial_nodes(
        [_with_initial_totals(later_segments)], range_turns
    ).filter("parent_id IS NULL")
    anchor_totals = anchors.groupBy("node_id", F.col("depth").alias("start")).agg(
        F.min("conv_id").alias("conv_id"), *sum_exprs
    )
    conv_anchors = later_segments.select(
        "conv_id", "start", F.substring("path", 1, TURN_ID_BYTES).alias("next_id")
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    subtree_totals = (
        join_large(conv_anchors, anchor_totals, ["conv_id", "start"], "left")
        .withColumns(
            {name: F.sum(name).over(reverse_window) for name in _SUBTREE_TOTAL_COLUMNS}
        )
        .groupBy("next_id")
        .agg(*sum_exprs)
    )
    return lookup_skewed(
        paths, stored(subtree_totals, "below"), "next_id", "left"
    ).fillna({"n_leaves": 1, "saved_tokens": 0})


def _merge_partial_nodes(parts: DataFrame) -> DataFrame:
    """Merge nodes split across ranges or two segments, taking ``n_convs`` and the totals from the earlier segment."""
    has_totals = F.col("parent_id").isNotNull() | (F.col("depth") == 0)
    return parts.groupBy("node_id", "depth").agg(
        *(
            F.min(name).alias(name)
            for name in ("parent_id", "turn_id", "conv_id", "parent_conv_id", "path_id")
        ),
        *(
            F.sum(F.when(has_totals, F.col(name))).alias(name)
            for name in ("n_convs", *_SUBTREE_TOTAL_COLUMNS)
        ),
        F.max("n_words").alias("n_words"),
        F.sum("n_children").alias("n_children"),
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    range_turns: int = TURNS_PER_RANGE,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build the trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows, with about ``range_turns`` turns per task.

    ``conversations`` may supply additional ``conv_id`` values; those without turns belong only to the root.
    Conversations can be any length because they are processed in segments of ``segment_turns`` turns. The segment
    size affects only the ids of nodes from that depth onward.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role or text is treated
    as empty, and duplicate rows count as separate turns. Rows with a null id are dropped, and other columns are
    ignored. Texts are never truncated. With no conversations, the trie has no nodes, not even a root.
    """
    paths, segments = build_turn_paths(turns, conversations, segment_turns)
    path_groups = [paths := _with_initial_totals(paths)]
    if segments is not None:
        paths = paths.unionByName(_with_subtree_totals(segments, range_turns))
        path_groups = [paths.filter("start = 0"), paths.filter("start > 0")]
    partial_nodes = stored(_build_partial_nodes(path_groups, range_turns), "trie-parts")
    merged_nodes = stored(
        _merge_partial_nodes(partial_nodes.filter("is_split")), "split-nodes"
    )
    all_nodes = (
        partial_nodes.filter("NOT is_split").drop("is_split").unionByName(merged_nodes)
    )
    nodes = (
        lookup_skewed(
            all_nodes,
            merged_nodes.selectExpr("node_id AS parent_id", "conv_id AS overall"),
            "parent_id",
            "left",
        )
        .withColumn("parent_conv_id", F.coalesce("overall", "parent_conv_id"))
        .select(*all_nodes.columns)
    )
    return PrefixTrie(
        nodes, paths.filter("next_id IS NULL").select("conv_id", _path_id())
    )
