"""Shared utilities for the two inner-product searches: vector validation, top-k accumulation and index scans."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.llm.arrays import positions_in_segment, find_run_offsets
from droughtmart.llm.frames import hash_bucket, stored
from droughtmart.sources.scratch import new_scratch_path

SHARD_ROWS = 16_384
# The queries are broadcast in blocks of about this size, one block at a time.
QUERY_BLOCK_BYTES = 16 * 2**20

_ROUND_GROWTH_FACTOR = 8
_FIRST_TILE_ROWS = 32
_TILE_ROWS = 1024
_TILE_QUERIES = 256
_VALUES_PER_GATHER = 2**20


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping rows with any null, NaN or infinite value."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & is_finite)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, dim or 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def sum_statistic(
    vectors: DataFrame, dim: int, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``statistic`` to each batch's matrix of vectors and sum the results. Only the total is collected."""
    zero = statistic(np.zeros((0, dim)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (statistic(as_matrix(batch["embedding"], dim)) for batch in batches), zero
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(zero.shape) if cells.num_rows else zero


def iter_tiles(count: int) -> Iterator[slice]:
    """Yield row slices of a shard. Slices start small so that queries get a pruning threshold early."""
    start, size = 0, _FIRST_TILE_ROWS
    while start < count:
        yield slice(start, start + size)
        start = start + size
        size = min(2 * size, _TILE_ROWS)


class Queries(NamedTuple):
    """A batch of queries sorted by id. ``floor`` is each query's pruning threshold: its k-th best score so far."""

    ids: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray

    def part(self, selection: slice | np.ndarray) -> "Queries":
        return Queries(*(column[selection] for column in self))


class TopKAccumulator:
    """Tracks the running top ``k`` vectors for each query in a batch."""

    def __init__(self, queries: Queries, k: int):
        self._query_ids = queries.ids
        self.queries = queries.vectors
        self.floor = queries.floor.copy()
        self._k = k
        self._best = tuple(
            np.empty(0, dtype)
            for dtype in (np.int64, np.int64, *[self.queries.dtype] * 2)
        )

    def offer(
        self,
        query_idx: np.ndarray,
        row: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        bound: np.ndarray | None = None,
    ) -> None:
        """Compute exact scores for candidate pairs of a query and a row of ``vectors``, and update the top k.

        Candidates selected by an approximate upper ``bound`` are ranked by ``min(score, bound)``, output as ``credit``.
        This makes pruning candidates whose bound is below ``floor`` give the same result in any scan order.
        """
        chunk_size = max(1, _VALUES_PER_GATHER // vectors.shape[1])
        candidates = [self._best]
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        ):
            chunk_query_idx = query_idx[chunk]
            vec_id = ids[row[chunk]]
            # Sum left to right so that scores do not depend on how the pairs are batched.
            score = (self.queries[chunk_query_idx] * vectors[row[chunk]]).cumsum(
                axis=1
            )[:, -1]
            rank_score = score if bound is None else np.minimum(score, bound[chunk])
            eligible = (rank_score >= self.floor[chunk_query_idx]) & (
                vec_id != self._query_ids[chunk_query_idx]
            )
            candidates.append(
                (
                    chunk_query_idx[eligible],
                    vec_id[eligible],
                    score[eligible],
                    rank_score[eligible],
                )
            )
        query_idx, vec_id, score, rank_score = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        order = np.lexsort((vec_id, -rank_score, query_idx))
        rank = positions_in_segment(find_run_offsets(query_idx[order]))
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self.floor[query_idx[kth]] = rank_score[kth]
        self._best = (query_idx[top_k], vec_id[top_k], score[top_k], rank_score[top_k])

    def found(self) -> pa.RecordBatch:
        query_idx, *columns = self._best
        return pa.record_batch(
            [self._query_ids[query_idx], *columns],
            ["query_id", "vec_id", "score", "credit"],
        )


class SearchPlan(NamedTuple):
    """Describes how to search an ``index`` stored in ``shard`` order, from 0 to ``shards - 1``.

    ``scan`` feeds one batch of index rows to the top-k accumulators. Vectors have dimension ``width`` and dtype
    ``number``. ``hopeful`` selects the queries whose results can still improve in this round of shards or a later one.
    """

    index: DataFrame
    shards: int
    width: int
    number: type
    scan: Callable[[pa.RecordBatch, list[TopKAccumulator]], None]
    hopeful: Callable[[Queries, DataFrame], np.ndarray | slice] = (
        lambda queries, round_shards: slice(None)
    )

    @property
    def found_schema(self) -> str:
        score_type = "bigint" if self.number is np.int64 else "double"
        return (
            f"query_id bigint, vec_id bigint, score {score_type}, credit {score_type}"
        )


def _rank(score_column: str) -> Column:
    return F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc(score_column), "vec_id")
    )


def _scan_round(
    plan: SearchPlan,
    round_shards: DataFrame,
    queries: Queries,
    top_k: DataFrame,
    k: int,
) -> DataFrame:
    """Scan one round of shards and merge the results into ``top_k``. Queries are broadcast to avoid an index shuffle."""
    broadcast_queries = round_shards.sparkSession.sparkContext.broadcast(tuple(queries))
    scan = plan.scan

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_queries = Queries(*broadcast_queries.value)
        starts = range(0, len(local_queries.ids), _TILE_QUERIES)
        accumulators = [
            TopKAccumulator(local_queries.part(slice(start, start + _TILE_QUERIES)), k)
            for start in starts
        ]
        for batch in batches:
            scan(batch, accumulators)
        yield from map(TopKAccumulator.found, accumulators)

    candidates = round_shards.mapInArrow(scan_partition, plan.found_schema).unionByName(
        top_k.drop("rank")
    )
    top_k = stored(
        candidates.withColumn("rank", _rank("credit")).filter(F.col("rank") <= k),
        "leaders",
    )
    broadcast_queries.destroy()
    return top_k


def _search_block(plan: SearchPlan, block: pa.Table, k: int) -> DataFrame:
    vectors = as_matrix(block["embedding"], plan.width).astype(plan.number, copy=False)
    queries = Queries(
        block["query_id"].to_numpy(), vectors, np.full(len(vectors), -math.inf)
    )
    top_k = plan.index.sparkSession.createDataFrame([], plan.found_schema).limit(0)
    start = 0
    end = 1
    while start < plan.shards:
        round_shards = plan.index.filter(F.col("shard").between(start, end - 1))
        if not len(
            (
                active_queries := (
                    queries.part(plan.hopeful(queries, round_shards))
                    if start
                    else queries
                )
            ).ids
        ):
            break
        top_k = _scan_round(plan, round_shards, active_queries, top_k, k)
        start = end
        end = end * _ROUND_GROWTH_FACTOR
        if start < plan.shards:
            kth = (
                top_k.filter(F.col("rank") == k).select("query_id", "credit").toArrow()
            )
            queries.floor[np.searchsorted(queries.ids, kth["query_id"].to_numpy())] = (
                kth["credit"].to_numpy()
            )
    return top_k


def search_top_k(plan: SearchPlan, queries: DataFrame, k: int) -> DataFrame:
    """Scan the index and return the ranked top ``k`` vectors for each query.

    The index is never shuffled or copied. Queries are broadcast one bounded block at a time while tasks stream the
    index from its files. Each round covers eight times as many shards as the last and prunes with each query's k-th
    best score so far, so a query yields about ``7 * k`` rows per round instead of ``k`` per task.
    """
    spark = queries.sparkSession
    truncated_embedding = F.slice(F.max("embedding"), 1, plan.width).alias("embedding")
    num_blocks = max(
        1, math.ceil(queries.count() * 8 * (plan.width + 2) / QUERY_BLOCK_BYTES)
    )
    bucketed = (
        queries.groupBy(F.col("vec_id").alias("query_id"))
        .agg(truncated_embedding)
        .withColumn("block", hash_bucket(num_blocks, "query_id"))
    )
    if num_blocks > 1:
        bucketed = stored(
            bucketed.repartitionByRange("block").sortWithinPartitions("block"),
            "queries",
        )
    results_path = new_scratch_path(spark, "neighbours")
    for block_id in range(num_blocks):
        block = (
            bucketed.filter(F.col("block") == block_id).toArrow().sort_by("query_id")
        )
        _search_block(plan, block, k).write.parquet(results_path, mode="append")
    results = spark.read.schema(plan.found_schema).parquet(results_path)
    return results.select("query_id", _rank("score").alias("rank"), "vec_id", "score")
