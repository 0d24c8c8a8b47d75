"""Test exact and approximate inner product search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from droughtmart.llm import exact_search, jobs, vectors
from droughtmart.llm.bit_search import (
    InnerProductEstimator,
    Quantiser,
    build_index,
    find_nearest_neighbours,
)
from droughtmart.llm.exact_search import (
    compute_bound_terms,
    principal_axes,
    top_inner_products,
)
from droughtmart.llm.frames import stored
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_tuples

INVALID_EMBEDDING_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
            2
        )
    )


def random_embedding_rows(count: int, dim: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(count, dim))
        * rng.lognormal(0, 0.5, (count, 1))
        / np.arange(1, dim + 1)
    )
    return list(enumerate(matrix.tolist()))


def brute_force_top_k(queries, rows, k, convert=float) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (
                -np.cumsum([0, *(convert(a) * convert(b) for a, b in zip(query, v))])[
                    -1
                ],
                n,
            )
            for n, v in rows
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def whole(x: float) -> int:
    return math.floor(256 * x)


def test_exact_search_handles_duplicate_vectors_across_shards_and_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "QUERY_BLOCK_BYTES", 2048)
    rows = [
        (n, [0.7] * 6 if n % 3 == 0 else vector)
        for n, vector in random_embedding_rows(400, 6)
    ]
    rows += [(400, [0.0] * 6), (401, []), (402, [5.0]), (402, [5.0])]
    queries = [*rows[:400:10], *rows[400:403]]
    result_df = top_inner_products(
        make_embeddings_df(spark, queries * 2 + INVALID_EMBEDDING_ROWS),
        make_embeddings_df(spark, rows + INVALID_EMBEDDING_ROWS),
        5,
        shard_rows=30,
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        queries, rows, 5, whole
    )


def test_exact_search_is_exact_beyond_double_precision_and_raises_on_overflow(spark):
    rows = [(0, [2.0**21, 1 / 256]), (1, [2.0**21, 1 / 256]), (2, [2.0**21, 2 / 256])]
    result_df = top_inner_products(
        make_embeddings_df(spark, rows[:1]), make_embeddings_df(spark, rows), 5
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 2, 2**58 + 2),
        (0, 2, 1, 2**58 + 1),
    ]
    with pytest.raises(Exception, match="too long"):
        top_inner_products(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, [(1, [1e30])]), 5
        )


def test_upper_bounds_hold_and_prune_most_pairs(monkeypatch):
    matrix = np.floor(
        256 * np.array([vector for _, vector in random_embedding_rows(5000, 24)])
    )
    axes, num_components = principal_axes(matrix.T @ matrix, 0.85)
    terms = compute_bound_terms(matrix[:300], axes, num_components)
    assert (
        num_components < 8 and (terms @ terms.T >= matrix[:300] @ matrix[:300].T).all()
    )

    scored_counts = []
    original_offer = vectors.TopKAccumulator.offer
    monkeypatch.setattr(
        vectors.TopKAccumulator,
        "offer",
        lambda self, q, *args: (
            scored_counts.append(len(q)),
            original_offer(self, q, *args),
        ),
    )
    batch = pa.record_batch(
        {
            "vec_id": range(5000),
            "embedding": list(matrix),
            "norm": np.linalg.norm(matrix, axis=1),
        }
    )
    accumulator = vectors.TopKAccumulator(
        vectors.Queries(np.arange(50), np.int64(matrix[:50]), np.full(50, -np.inf)), 5
    )
    exact_search._scan_batch(batch, [accumulator], axes, num_components)
    assert accumulator.found().num_rows == 250
    assert sum(scored_counts) < 0.05 * 50 * 5000


def test_quantised_estimates_are_unbiased_and_satisfy_error_bound():
    rng = np.random.default_rng(2)
    points = rng.normal(1, 1, (500, 64))
    queries = rng.normal(1, 1, (100, 64))
    quantiser = Quantiser.random(points.mean(axis=0), 64, seed=0)
    encoded = quantiser.encode(points)
    estimate, upper_bound = (
        InnerProductEstimator(quantiser, queries, n).bounds(**encoded).T
        for n in (0, 1.9)
    )
    error = estimate - queries @ points.T
    assert encoded["code"].shape == (500, 8)
    assert abs(error.mean()) < 0.05 * error.std()
    assert 0.95 < (upper_bound >= queries @ points.T).mean() < 0.99


def test_bit_search_has_high_recall_and_exact_scores(spark):
    matrix = np.random.default_rng(3).normal(size=(3000, 32))
    rows = list(enumerate(matrix.tolist()))
    index = build_index(make_embeddings_df(spark, rows), shard_rows=1000)
    actual = collect_tuples(
        find_nearest_neighbours(index, make_embeddings_df(spark, rows[::20]), 20)
    )
    exact_scores = matrix @ matrix.T - np.diag(np.full(3000, np.inf))
    ground_truth = {
        (query, row)
        for query in range(0, 3000, 20)
        for row in np.argsort(-exact_scores[query])[:20]
    }
    assert index.rows.count() == 3000 and len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(query, row) for query, _, row, _ in actual}
    ) >= 0.98 * len(ground_truth)
    assert all(
        math.isclose(score, exact_scores[query, row], rel_tol=1e-12)
        for query, _, row, score in actual
    )


def test_recall_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    exact_scores = matrix @ matrix.T - np.diag(np.full(len(ids), np.inf))
    query_indices = np.flatnonzero(ids % 20 == 0)
    ground_truth = {
        (ids[query], ids[row])
        for query in query_indices
        for row in np.argsort(-exact_scores[query])[:20]
    }
    actual = set(
        collect_tuples(
            jobs.approximate_neighbours(spark, str(data_root / "sf0.1")),
            "query_id",
            "vec_id",
        )
    )
    assert len(actual) == len(ground_truth) and len(
        actual & ground_truth
    ) >= 0.98 * len(ground_truth)


def test_query_batching_preserves_results_without_shuffling_vectors(spark, monkeypatch):
    rows, plans = random_embedding_rows(600, 16), []
    queries_df = make_embeddings_df(spark, rows[::5])
    unsharded_index = build_index(make_embeddings_df(spark, rows[::-1]), bits=16)
    expected = collect_tuples(
        find_nearest_neighbours(unsharded_index, queries_df, 10, errors=0.5)
    )

    def record_plan_and_store(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(vectors, "QUERY_BLOCK_BYTES", 6000)
    monkeypatch.setattr(vectors, "stored", record_plan_and_store)
    sharded_index = build_index(
        make_embeddings_df(spark, rows), bits=16, shard_rows=200
    )
    assert sorted(
        collect_tuples(
            find_nearest_neighbours(sharded_index, queries_df, 10, errors=0.5)
        )
    ) == sorted(expected)
    scan_plans = [
        plan.partition("MapInArrow")[2] for plan in plans if "MapInArrow" in plan
    ]
    assert len(scan_plans) == 3 * 2 and not any(
        "Exchange" in subplan for subplan in scan_plans
    )


def test_bit_search_returns_all_candidates_with_ties_duplicates_and_invalid_rows(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (3, [-1.0]),
        (4, [1.0, 2.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, *INVALID_EMBEDDING_ROWS, (5, [0.0, 0.0]), (6, [])]
    )
    assert sorted(
        collect_tuples(
            find_nearest_neighbours(build_index(embeddings_df), embeddings_df, 20)
        )
    ) == brute_force_top_k(dict(rows).items(), rows, 20)


@pytest.mark.parametrize(
    ("queries", "rows"), [([], [(1, [1.0])]), ([(1, [1.0, 2.0])], [])]
)
def test_empty_queries_or_candidates_return_no_rows(spark, queries, rows):
    assert (
        top_inner_products(
            make_embeddings_df(spark, queries), make_embeddings_df(spark, rows), 5
        ).collect()
        == []
    )
    assert (
        find_nearest_neighbours(
            build_index(make_embeddings_df(spark, rows)),
            make_embeddings_df(spark, queries),
            5,
        ).collect()
        == []
    )
