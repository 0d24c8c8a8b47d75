"""Tests for corpus mixing: source targets, exponentially tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter

import pytest

from droughtmart.llm.frames import stored
from droughtmart.llm.mixing import compute_capped_targets, resample_corpus, plan_mix
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, with_clashing_columns
from tests.support import collect_tuples


def reference_targets(
    sizes: list[int], weights: list[int], scale: float = 1.5, cap: int = 2
) -> list[float]:
    """Allocate targets by weight, repeatedly capping them and redistributing the excess until none remains."""
    targets, excess = [0.0] * len(sizes), scale * sum(sizes)
    while excess > 1e-9:
        active_weights = [
            weight * (target < cap * size)
            for weight, target, size in zip(weights, targets, sizes)
        ]
        uncapped_targets = [
            target + excess * weight / sum(active_weights)
            for target, weight in zip(targets, active_weights)
        ]
        targets = [
            min(target, cap * size) for target, size in zip(uncapped_targets, sizes)
        ]
        excess = sum(uncapped_targets) - sum(targets)
    return targets


def test_targets_match_iterative_reference():
    rng = random.Random(0)
    for n_sources in list(range(1, 12)) * 30:
        sizes = [int(rng.lognormvariate(2, 2)) for _ in range(n_sources)]
        weights = rng.choices([1, 2, 3, 50], k=n_sources)
        assert compute_capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
            reference_targets(sizes, weights)
        )


def test_redistributes_excess_until_targets_are_within_caps():
    assert compute_capped_targets([10, 60, 130, 0], [3, 2, 1, 5], 1.5, 2) == [
        20,
        120,
        160,
        0,
    ]
    assert compute_capped_targets([100, 100, 100], [3, 1, 0], 0.5, 2) == [
        112.5,
        37.5,
        0,
    ]
    assert compute_capped_targets([5, 7], [1, 1], 9, 2) == [10, 14]
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets([1], [-1], 1, 2)


def test_rates_meet_and_copies_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["Z"] * 100 + ["a"] * 600 + ["b"] * 350 + ["é"] * 500 + [None] * 150
    rows = [
        (doc_id, "word " * int(rng.lognormvariate(4, 1)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += (
        [(None, text, None, "a") for text in BLANK_TEXTS]
        + [rows[200]] * 50
        + [(-1, "w " * 20_000, None, "é")]
    )
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    input_dfs = (docs_df, docs_df.repartition(5))
    plan, repartitioned_plan = (
        plan_mix(df, (3, 1, 2), 1.5, group_rows=200).drop("text").collect()
        for df in input_dfs
    )
    assert len(plan) == len(rows) and Counter(plan) == Counter(repartitioned_plan)
    assert all(
        row.copies in (math.floor(row.rate), math.ceil(row.rate))
        and row.group == "mine"
        for row in plan
    )
    assert all(row.copies == 1 for row in plan if row.size == 0)

    rows_by_source = [
        [row for row in plan if row.source == source]
        for source in ("Z", "a", "b", "é", None)
    ]
    sizes = [sum(row.size for row in source_rows) for source_rows in rows_by_source]
    for source_rows, size, target in zip(
        rows_by_source, sizes, reference_targets(sizes, [3, 1, 2, 3, 1]), strict=True
    ):
        assert list({(row.source_size, row.target) for row in source_rows}) == [
            (size, pytest.approx(target, rel=1e-12))
        ]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.005
        )
        shortest = min(
            (row for row in source_rows if row.size), key=lambda row: row.size
        )
        tilt = math.log(shortest.rate) / shortest.size
        assert all(
            row.rate == pytest.approx(math.exp(min(math.log(2), tilt * row.size)))
            for row in source_rows
        )


def test_resampling_duplicates_and_drops_whole_rows(spark):
    rows = [
        (1, "a b", "en", "up"),
        (2, "c", "en", "up"),
        (3, "d e f", "en", "unnamed"),
        (4, None, None, "silent"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    resampled_df = resample_corpus(docs_df, {"up": 1, "silent": 1})
    assert resampled_df.dtypes == docs_df.dtypes
    assert sorted(collect_tuples(resampled_df, "doc_id", "copies")) == [
        (doc_id, "mine") for doc_id in (1, 1, 2, 2, 4)
    ]


def count_words_by_source(df) -> dict[str, int]:
    return dict(
        collect_tuples(
            df.selectExpr("source", "length(text) div 2 AS size")
            .groupBy("source")
            .sum("size")
        )
    )


def test_large_source_meets_target_with_small_rounding_group_and_no_text_shuffle(spark):
    size_expr = "if(id % 5000 = 0, 30000, 1 + pmod(hash(id), 60))"
    docs_df = spark.range(60_000).selectExpr(
        "id doc_id", f"repeat('w ', {size_expr}) text", "string(id % 9 div 7) source"
    )
    docs_df = stored(docs_df, "documents")
    weights = {"0": 3, "1": 1}
    input_sizes = count_words_by_source(docs_df)
    plan_df = plan_mix(docs_df, weights, 1.2, group_rows=1_000)
    assert (
        "Exchange hashpartitioning"
        not in plan_df._jdf.queryExecution().executedPlan().toString()
    )
    sampled_sizes = dict(
        collect_tuples(
            plan_df.selectExpr("source", "copies * size AS taken")
            .groupBy("source")
            .sum("taken")
        )
    )
    targets = dict(
        zip(
            "01",
            reference_targets([input_sizes["0"], input_sizes["1"]], [3, 1], 1.2),
            strict=True,
        )
    )
    assert sampled_sizes == pytest.approx(targets, abs=2)
    assert count_words_by_source(
        resample_corpus(docs_df, weights, 1.2)
    ) == pytest.approx(targets, abs=2)
    means_by_size = collect_tuples(
        plan_df.filter("size < 100").groupBy("size").avg("rate", "copies")
    )
    assert all(
        copies == pytest.approx(rate, abs=0.12) for _, rate, copies in means_by_size
    )


def test_source_of_identical_rows_meets_target(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(7, "w w w ", None, "echo")] * 1_000)
    )
    assert count_words_by_source(resample_corpus(docs_df, {"echo": 1}, 1.5)) == {
        "echo": 4_500
    }
