"""Exact maximum inner product search using a norm-sorted scan with upper-bound pruning (Li et al., SIGMOD 2017)."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.llm.frames import stored
from droughtmart.llm.vectors import (
    SHARD_ROWS,
    TopKAccumulator,
    Queries,
    SearchPlan,
    as_matrix,
    filter_finite_vectors,
    norm,
    search_top_k,
    shape,
    sum_statistic,
    iter_tiles,
)
from droughtmart.operators.keys import number_rows

# Upper bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
# The inner product of two vectors with norms below this limit cannot overflow 64 bits.
_MAX_NORM = 3e9


def _quantise_vectors(rows: DataFrame, scale: float) -> DataFrame:
    quantised = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    overflow_error = F.raise_error(
        F.lit("A vector is too long for 64-bit scores; lower the scale.")
    )
    validated = F.when(
        scale * norm("embedding") >= _MAX_NORM, overflow_error
    ).otherwise(quantised)
    return (
        filter_finite_vectors(rows)
        .withColumn("embedding", validated)
        .withColumn("norm", norm("embedding"))
    )


def principal_axes(gram: np.ndarray, energy_fraction: float) -> tuple[np.ndarray, int]:
    """Return the right singular vectors by descending singular value, and how many capture ``energy_fraction``."""
    eigenvalues, axes = np.linalg.eigh(gram)
    cumulative_energy = np.cumsum(eigenvalues[::-1].clip(0))
    return axes[:, ::-1], 1 + int(
        np.searchsorted(cumulative_energy, energy_fraction * cumulative_energy[-1])
    )


def compute_bound_terms(vectors: np.ndarray, axes: np.ndarray, head: int) -> np.ndarray:
    """Return reduced vectors whose inner products are upper bounds on those of the original vectors.

    The first ``head`` rotated components give a partial inner product. By Cauchy-Schwarz, the remaining components
    contribute at most the product of their norms.
    """
    rotated = vectors @ axes
    residual_norms = np.linalg.norm(rotated[:, head:], axis=1)
    norms = np.linalg.norm(rotated, axis=1)
    return np.column_stack(
        [rotated[:, :head], residual_norms, math.sqrt(_BOUND_TOLERANCE) * norms]
    )


def _max_unit_scores(queries: np.ndarray) -> np.ndarray:
    """Return an upper bound on each query's score against any unit vector."""
    return (1 + _BOUND_TOLERANCE) * np.linalg.norm(queries, axis=1)


def _scan_batch(
    rows: pa.RecordBatch, groups: list[TopKAccumulator], axes: np.ndarray, head: int
) -> None:
    rows = rows.sort_by([("norm", "descending")])
    ids = rows["vec_id"].to_numpy()
    norms = rows["norm"].to_numpy()
    vectors = as_matrix(rows["embedding"], len(axes)).astype(np.int64)
    terms = compute_bound_terms(vectors, axes, head)
    for top_k in groups:
        unit_bounds = _max_unit_scores(top_k.queries)
        query_terms = compute_bound_terms(top_k.queries, axes, head)
        for tile in iter_tiles(len(ids)):
            active = np.flatnonzero(unit_bounds * norms[tile.start] >= top_k.floor)
            if not len(active):
                break
            query_idx, row_idx = np.nonzero(
                query_terms[active] @ terms[tile].T >= top_k.floor[active, None]
            )
            top_k.offer(active[query_idx], tile.start + row_idx, ids, vectors)


def _active_query_mask(queries: Queries, wave: DataFrame) -> np.ndarray:
    return (
        _max_unit_scores(queries.vectors) * wave.agg(F.max("norm")).first()[0]
        >= queries.floor
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: float = 256,
    energy_fraction: float = 0.85,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the top ``k`` inner products for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components are quantised to ``floor(scale * x)``, so scores are exact integers. Vectors are sharded by descending
    norm, and a query terminates early once the remaining norms are too small to reach its k-th score. Until then, a
    pair is scored only if its upper bound, from the SVD axes that capture ``energy_fraction``, reaches that score.

    Ties are broken by the smaller ``vec_id``. Rows with the query's own id are excluded, and if there are fewer than
    ``k`` candidates, all are returned. Rows with null or non-finite values are dropped, short vectors are zero-padded,
    and other columns are ignored. Duplicate candidate rows are ranked separately; queries are deduplicated by id,
    keeping the greatest vector. Empty input returns no rows.
    """
    vectors = _quantise_vectors(vectors, scale)
    num_vectors, num_dims = shape(vectors)
    axes, head = principal_axes(
        sum_statistic(vectors, num_dims, lambda matrix: matrix.T @ matrix),
        energy_fraction,
    )
    numbered = number_rows(
        vectors.withColumn("order", F.struct(-F.col("norm"), "vec_id")),
        "order",
        "place",
    )
    index = stored(
        numbered.selectExpr(
            "vec_id", "embedding", "norm", f"(place - 1) div {shard_rows} shard"
        ),
        "shards",
    )
    scan = partial(_scan_batch, axes=axes, head=head)
    plan = SearchPlan(
        index,
        math.ceil(num_vectors / shard_rows),
        num_dims,
        np.int64,
        scan,
        _active_query_mask,
    )
    return search_top_k(plan, _quantise_vectors(queries, scale), k)
