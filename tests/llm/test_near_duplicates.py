"""Tests for SuperMinHash against a sequential reference, and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from droughtmart.llm import near_duplicates
from droughtmart.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from droughtmart.llm.components import find_connected_components
from droughtmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from droughtmart.llm.superminhash import build_shingle_sets, compute_signatures
from droughtmart.operators import joins
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    generate_words,
    words_of,
)
from tests.support import collect_tuples


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def assert_matches_all_pairs(
    spark, rows: list[tuple], rule: SimilarityConfig
) -> dict[int, int]:
    shingle_sets = [
        (doc_id, shingles(text, rule.shingle_words)) for doc_id, text in rows
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= rule.percent * len(x | y)
    ]
    roots = connected_components((doc_id for doc_id, _ in rows), edges)
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows)), rule
    )
    assert sorted(collect_tuples(groups_df)) == sorted(
        (doc_id, len(x), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, x in shingle_sets
    )
    return roots


def test_early_stopping_matches_full_permutation_signature():
    signature_size, set_sizes = 16, [1, 0, 3, 200]
    elements = np.random.default_rng(0).integers(0, 2**63, sum(set_sizes), np.uint64)
    offsets = lengths_to_offsets(set_sizes)
    for element_set, signature in zip(
        np.split(elements, offsets[1:-1]),
        compute_signatures(elements, offsets, signature_size),
        strict=True,
    ):
        expected = [2**64 - 1] * signature_size
        for element in element_set:
            slots = list(range(signature_size))
            for rank, bits in enumerate(
                mix64(
                    element
                    + GOLDEN_GAMMA * np.arange(1, signature_size + 1, dtype="u8")
                ).tolist()
            ):
                swap_index = rank + ((bits >> 32) * (signature_size - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 32 | bits & 0xFFFFFFFF
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    union = np.random.default_rng(1).integers(0, 2**63, (1000, 40), np.uint64)
    left, right = (
        compute_signatures(subset.ravel(), lengths_to_offsets([30] * 1000), 128)
        for subset in (union[:, :30], union[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * 0.25 / 128


def test_short_texts_yield_one_shingle_and_only_ascii_is_lowercased():
    texts = ["A b", "a  B", "É", "é", None, "a b c a b c a b c"]
    hashes, offsets = build_shingle_sets(pa.array(texts), 3)
    assert np.diff(offsets).tolist() == [1, 1, 1, 1, 0, 3]
    assert hashes[0] == hashes[1] and hashes[2] != hashes[3]


def test_handles_transitive_matches_exact_threshold_edge_cases_and_long_texts(spark):
    unique_words = [f"w{i}" for i in range(400)]
    long_doc = generate_words(150_000, 1)
    rows = [
        (50 - step, " ".join(unique_words[100 + 8 * step : 200 + 8 * step]))
        for step in range(12)
    ]
    rows += [
        (1, " ".join(unique_words[:11])),
        (2, " ".join(unique_words[:9])),
        (3, " ".join(unique_words[3:11])),
    ]
    rows += [
        (4, "Word"),
        (5, "word "),
        (6, "other"),
        (6, "other"),
        (7, "other"),
        (7, "word"),
    ]
    rows += [
        (2**62, " ".join(long_doc)),
        (-9, " ".join(long_doc[9000:])),
        *enumerate(BLANK_TEXTS * 2, 10),
    ]
    roots = assert_matches_all_pairs(spark, rows, SimilarityConfig(shingle_words=2))
    assert [roots[doc_id] for doc_id in (50, 2, 3, 6, 2**62, 13)] == [
        39,
        1,
        3,
        4,
        -9,
        13,
    ]


def test_skewed_buckets_match_all_pairs_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    rng = random.Random(2)
    boilerplate = generate_text(40, 3)
    original = generate_words(60, 4)
    texts = [
        f"{boilerplate} {generate_text(rng.randrange(3, 25), rng.randrange(40))}"
        for _ in range(160)
    ]
    texts += [
        " ".join(str(i) if rng.random() < 0.06 else word for word in original)
        for i in range(120)
    ]
    rng.shuffle(texts)
    roots = assert_matches_all_pairs(
        spark,
        list(enumerate(texts)),
        SimilarityConfig(2, bands=40, band_rows=4, block_nodes=8),
    )
    assert 20 < len(set(roots.values())) < 200


def test_large_group_is_verified_once_instead_of_per_band(spark, monkeypatch):
    def judge_cells_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_judge_cells(cells_df, *args)

    row_counts = []
    original_judge_cells = near_duplicates._judge_cells
    monkeypatch.setattr(near_duplicates, "_judge_cells", judge_cells_spy)
    rows = [
        (i, f"{generate_text(100, 7)} {generate_text(40, i) if i % 30 == 29 else i}")
        for i in range(300)
    ]
    assert_matches_all_pairs(spark, rows, SimilarityConfig(block_nodes=50))
    assert 0 < row_counts[1] < 2 * len(rows)


def test_connected_components_of_long_chain_and_star_with_small_edge_groups(spark):
    chain = random.Random(5).sample(range(1000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2150)),
        (7000, 7000),
        (8001, 8000),
        (8001, 8000),
    ]
    roots = connected_components({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint"), group_links=100
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(200, 6)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "kept"), key=repr) == [
        (doc_id, "mine") for doc_id in (2, 4, 5, None, None)
    ]
