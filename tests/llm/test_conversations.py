"""Tests for the conversation trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from droughtmart.llm import conversations, jobs, turn_paths
from droughtmart.llm.conversations import build_prefix_trie
from droughtmart.llm.frames import stored
from droughtmart.llm.radix import RadixTree
from droughtmart.llm.turn_paths import turn_id
from tests.llm.corpus import with_clashing_columns, words_of
from tests.support import collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_ordered_turns(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def reference_report(chats: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        child_counts[prefix[:-1]] += 1
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(words_of(prefix[-1][1])) if prefix else 0
            )
    report = []
    for prefix, ids in ids_by_prefix.items():
        terminal_ids_hash = hashlib.sha256(
            ",".join(str(cid) for cid in ids if chats[cid] == prefix).encode()
        ).hexdigest()
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        report.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                child_counts[prefix],
                leaf_counts[prefix],
                saved_tokens[prefix],
                terminal_ids_hash,
            )
        )
    return sorted(report)


@given(
    st.lists(
        st.text("ab", max_size=7).map(str.encode) | st.binary(max_size=3), unique=True
    )
)
def test_radix_tree_is_sorted_and_path_compressed(keys):
    nodes = [node for _, node in RadixTree(keys).walk()]
    assert [keys[node.ending] for node in nodes if node.ending is not None] == sorted(
        keys
    )
    assert all(
        node.ending is not None or len(list(node.children.items())) > 1
        for node in nodes[1:]
    )


@pytest.mark.parametrize(
    ("count", "capacity"),
    [(4, 4), (5, 16), (16, 16), (17, 48), (48, 48), (49, 256), (256, 256)],
)
def test_radix_node_grows_to_smallest_sufficient_capacity(count, capacity):
    labels = random.Random(count).sample(range(256), count)
    keys = [bytes([label, suffix]) for suffix in range(2) for label in labels]
    tree = RadixTree(keys)
    assert tree.root.children.capacity == capacity
    assert [keys[node.ending] for _, node in tree.walk() if node.depth == 2] == sorted(
        keys
    )


@pytest.mark.parametrize("range_turns", [20, 10**6])
def test_trie_matches_reference_regardless_of_range_size(spark, range_turns):
    rng = random.Random(range_turns)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "user", "bot"]),
            rng.choice(["hi", "hi", "so what"]),
        )
        for conv_id in rng.sample(range(-20_000, 20_000), 300)
        for turn in range(rng.randint(1, 6))
    ]
    trie = build_prefix_trie(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA),
        range_turns=range_turns,
    )
    assert sorted(collect_tuples(jobs.build_trie_report(trie))) == reference_report(
        group_ordered_turns(rows)
    )


def test_handles_nulls_ties_duplicates_empty_conversations_and_clashing_columns(spark):
    rows = [
        (1, None, "z", "first of all"),
        (1, 0, None, None),
        (1, 0, "a", "z"),
        (1, 0, "a", "é y"),
        (1, 0, "a", "z"),
    ]
    rows += [
        (2, -5, "z", "first of all"),
        (2, 1, "", ""),
        (2, 2, "a", "z"),
        (2, 3, "a", "z"),
        (2, 4, "a", "é y"),
    ]
    rows += [(3, 0, "a:", "b"), (4, 0, "a", ":b"), (None, 0, "a", "b")]
    rows += [
        (conv_id, 0, "user", "long " * 400_000 + suffix)
        for conv_id, suffix in ((5, "x"), (6, "x"), (7, "y"))
    ]
    conv_ids_df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "conv_id bigint")
    trie = build_prefix_trie(
        with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA)),
        with_clashing_columns(conv_ids_df),
    )
    assert sorted(collect_tuples(jobs.build_trie_report(trie))) == reference_report(
        {0: (), **group_ordered_turns(rows)}
    )
    empty_df = spark.createDataFrame([], TURNS_SCHEMA)
    assert collect_tuples(
        jobs.build_trie_report(build_prefix_trie(empty_df, conv_ids_df))
    ) == reference_report({0: (), 1: ()})
    assert build_prefix_trie(empty_df).nodes.collect() == []


def test_nodes_reference_parents_and_turns_in_long_conversations(spark):
    turns_df = spark.range(9_000).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", "string(id div 2) text"
    )
    nodes_df = build_prefix_trie(turns_df.filter("turn < 8999")).nodes
    chain = collect_tuples(
        nodes_df.orderBy("depth"), "node_id", "parent_id", "saved_tokens"
    )
    assert [parent for _, parent, _ in chain] == [
        None,
        *(node for node, *_ in chain[:-1]),
    ]
    assert (len(chain), chain[0][2]) == (4_501, 4_499)
    texts_df = turns_df.select(
        turn_id(F.col("role"), F.col("text")).alias("turn_id"), "text"
    ).distinct()
    assert collect_tuples(
        nodes_df.join(texts_df, "turn_id").filter("depth = 1235"), "text"
    ) == [("1234",)]


def test_common_prefix_does_not_skew_range_partitions(spark, monkeypatch):
    stored_dfs = {}
    monkeypatch.setattr(
        conversations,
        "stored",
        lambda df, label: stored_dfs.setdefault(label, stored(df, label)),
    )
    text_expr = "if(id % 3 < 2 OR id < 9000, 'Be brief.', string(id))"
    turns_df = spark.range(27_000).selectExpr(
        "id div 3 conv_id", "id % 3 turn", "'user' role", f"{text_expr} text"
    )
    nodes_df = build_prefix_trie(turns_df, range_turns=1_500).nodes
    assert collect_tuples(
        nodes_df.filter("depth = 2"), "n_convs", "n_children", "saved_tokens"
    ) == [(9_000, 6_001, 23_996)]
    assert (
        max(
            size
            for _, size in collect_tuples(
                stored_dfs["path-ranges"].groupBy("range").count()
            )
        )
        < 600
    )


@pytest.mark.parametrize("segment_turns", [1, 3])
def test_conversations_can_branch_or_end_at_any_segment_offset(spark, segment_turns):
    rng, chats = random.Random(segment_turns), [[]]
    for _ in range(250):
        base_chat = rng.choice(chats)
        prefix_length = rng.choice(
            [len(base_chat), len(base_chat), rng.randint(0, len(base_chat))]
        )
        chats.append(
            base_chat[:prefix_length]
            + rng.choices(["hi", "so what", None], k=rng.randint(0, 5))
        )
    ids = rng.sample(range(-9_000, 9_000), len(chats))
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, chat in zip(ids, chats, strict=True)
        for turn, text in enumerate(chat)
    ]
    rows += [(9_000, None, "user", text) for text in ("so what", "hi", None, "hi") * 3]
    turns_df = spark.createDataFrame(
        pa.table(
            list(zip(*rows, strict=True)), names=["conv_id", "turn", "role", "text"]
        )
    )
    conv_ids_df = spark.createDataFrame(pa.table({"conv_id": ids}))
    trie = build_prefix_trie(
        with_clashing_columns(turns_df),
        conv_ids_df,
        range_turns=15,
        segment_turns=segment_turns,
    )
    assert sorted(collect_tuples(jobs.build_trie_report(trie))) == reference_report(
        dict.fromkeys(ids, ()) | group_ordered_turns(rows)
    )


def test_oversized_conversation_is_split_across_rows_and_ranges(spark, monkeypatch):
    stored_dfs = defaultdict(list)

    def stored_spy(df, label):
        stored_dfs[label].append(stored(df, label))
        return stored_dfs[label][-1]

    for module in (conversations, turn_paths):
        monkeypatch.setattr(module, "stored", stored_spy)
    turns_df = spark.range(60_000).selectExpr(
        "if(id < 20000, 0, id div 2) conv_id", "id turn", "'' role", "'go on' text"
    )
    nodes_df = build_prefix_trie(turns_df, range_turns=2_000, segment_turns=100).nodes
    node_stats = collect_tuples(
        nodes_df.filter("depth IN (0, 2, 3, 20000)").orderBy("depth"),
        "n_convs",
        "n_children",
        "saved_tokens",
    )
    assert node_stats == [
        (20_001, 1, 80_000),
        (20_001, 1, 40_000),
        (1, 1, 0),
        (1, 0, 0),
    ]
    assert collect_tuples(nodes_df.groupBy("n_leaves").count()) == [(1, 20_001)]
    assert collect_tuples(stored_dfs["cut-paths"][0].agg(F.max(F.size("words")))) == [
        (100,)
    ]
    for ranges_df in stored_dfs["path-ranges"]:
        assert (
            max(
                size
                for _, size in collect_tuples(
                    ranges_df.groupBy("range").agg(F.sum(F.size("words")))
                )
            )
            <= 2_100
        )
