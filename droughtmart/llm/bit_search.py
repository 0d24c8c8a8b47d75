"""Approximate maximum inner product search on randomly rotated one-bit codes (RaBitQ; Gao and Long, SIGMOD 2024)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.llm.frames import hash_bucket, stored
from droughtmart.llm.vectors import (
    SHARD_ROWS,
    TopKAccumulator,
    SearchPlan,
    as_matrix,
    filter_finite_vectors,
    search_top_k,
    shape,
    sum_statistic,
    iter_tiles,
)

_ENCODED_SCHEMA = "vec_id bigint, embedding array<double>, code binary, gain double, spread double, offset double"
_MAX_BITS_FOR_SHORT_SUMS = 2_048


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the signs of its residual from ``centre``, rotated into one dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def random(cls, centre: np.ndarray, bits: int, seed: int) -> "Quantiser":
        """Sample a uniformly random rotation, rounding ``bits`` up to whole bytes and at least the vector dimension."""
        bits = 8 * math.ceil(max(bits, len(centre)) / 8)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centre)))
        )
        return cls(centre, (q * np.sign(np.diag(r))).T)

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return the packed sign bits and three correction factors for each vector.

        ``gain`` scales an inner product with the signs to an unbiased estimate, ``spread`` is that estimate's standard
        error for a query at distance 1 from the centre, and ``offset`` undoes the centring.
        """
        bits = self.rotation.shape[1]
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        gain = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(vectors)), where=l1_norms > 0
        )
        std_error = np.sqrt((bits * gain**2 - squared_norms).clip(0) / (bits - 1))
        code = np.packbits(rotated > 0, axis=1)
        return {
            "code": code,
            "gain": gain,
            "spread": std_error,
            "offset": residuals @ self.centre,
        }


class InnerProductEstimator:
    """Estimates inner products between queries and packed codes, adding a margin of ``errors`` standard errors.

    Each rotated query is quantised to small integers. For each byte of a code, a lookup table holds the query's signed
    sum for all 256 byte values, so an estimate costs one lookup per byte and codes are never unpacked.
    """

    def __init__(self, quantiser: Quantiser, queries: np.ndarray, errors: float):
        residuals = queries - quantiser.centre
        rotated = residuals @ quantiser.rotation
        bits = quantiser.rotation.shape[1]
        dtype = np.int16 if bits <= _MAX_BITS_FOR_SHORT_SUMS else np.int32
        self._unit = np.abs(rotated).sum(axis=1).clip(1e-290) / (
            np.iinfo(dtype).max - bits
        )
        by_bit = (
            np.rint(rotated.T / self._unit)
            .astype(dtype, order="C")
            .reshape(bits // 8, 8, len(queries))
        )
        self._tables = np.zeros((bits // 8, 1, len(queries)), dtype)
        for bit in reversed(range(8)):
            self._tables = np.hstack(
                [
                    self._tables - by_bit[:, bit, None],
                    self._tables + by_bit[:, bit, None],
                ]
            )
        margin = errors * np.linalg.norm(residuals, axis=1)
        self._terms = np.stack(
            [margin, np.ones(len(queries)), queries @ quantiser.centre]
        )

    def bounds(
        self, code: np.ndarray, gain: np.ndarray, spread: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        """Return upper confidence bounds of shape (vectors, queries), using only the output of ``Quantiser.encode``."""
        sums = np.zeros((len(code), len(self._unit)), self._tables.dtype)
        for table, byte in zip(self._tables, code.T, strict=True):
            sums += table.take(byte, axis=0)
        bounds = sums * gain[:, None]
        bounds *= self._unit
        bounds += np.column_stack([spread, offset, np.ones(len(code))]) @ self._terms
        return bounds


@dataclass(frozen=True)
class BitIndex:
    """All valid vectors with their codes, correction factors and shards, materialised in shared storage."""

    quantiser: Quantiser
    rows: DataFrame
    shards: int


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return filter_finite_vectors(rows).filter(F.exists("embedding", lambda x: x != 0))


def build_index(
    vectors: DataFrame, bits: int = 256, seed: int = 0, shard_rows: int = SHARD_ROWS
) -> BitIndex:
    """Build an index by encoding each vector relative to the global mean. Error scales as ``1 / sqrt(bits)``.

    Zero vectors and rows with a null or non-finite value are dropped. Short vectors are zero-padded, and other
    columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    count, dim = shape(vectors)
    quantiser = Quantiser.random(
        sum_statistic(vectors, dim, lambda matrix: matrix.sum(axis=0)) / max(count, 1),
        bits,
        seed,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = quantiser.encode(as_matrix(batch["embedding"], dim))
            encoded["code"] = pa.array(map(bytes, encoded["code"]), pa.binary())
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "embedding": batch["embedding"], **encoded}
            )

    n_shards = max(1, math.ceil(count / shard_rows))
    encoded_df = vectors.mapInArrow(encode_batches, _ENCODED_SCHEMA).withColumn(
        "shard", hash_bucket(n_shards, "vec_id")
    )
    sorted_df = encoded_df.repartition("shard").sortWithinPartitions("shard")
    return BitIndex(quantiser, stored(sorted_df, "bit-codes"), n_shards)


def _scan_batch(
    rows: pa.RecordBatch,
    groups: list[TopKAccumulator],
    quantiser: Quantiser,
    errors: float,
) -> None:
    dim, bits = quantiser.rotation.shape
    ids = rows["vec_id"].to_numpy()
    vectors = as_matrix(rows["embedding"], dim)
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(
        -1, bits // 8
    )
    encoded = [codes, *(rows[name].to_numpy() for name in ("gain", "spread", "offset"))]
    for top_k in groups:
        estimator = InnerProductEstimator(quantiser, top_k.queries, errors)
        for tile in iter_tiles(len(ids)):
            bounds = estimator.bounds(*(column[tile] for column in encoded))
            row_idx, query_idx = np.divmod(
                np.flatnonzero(bounds >= top_k.floor), bounds.shape[1]
            )
            top_k.offer(
                query_idx,
                tile.start + row_idx,
                ids,
                vectors,
                bounds[row_idx, query_idx],
            )


def find_nearest_neighbours(
    index: BitIndex, queries: DataFrame, k: int, errors: float = 1.9
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Every code is scanned. A vector is reranked, exactly and in double precision, only if its estimate plus
    ``errors`` standard errors reaches the query's current k-th best score. Increasing ``errors`` improves recall.

    Ties are broken by the smaller ``vec_id``. Rows with the query's own id are excluded, and if there are fewer than
    ``k`` candidates, all are returned. Queries are filtered like the indexed vectors. Duplicate candidate rows are
    ranked separately; queries are deduplicated by id, keeping the greatest vector. Empty input returns no rows.
    """
    scan = partial(_scan_batch, quantiser=index.quantiser, errors=errors)
    plan = SearchPlan(
        index.rows, index.shards, len(index.quantiser.centre), np.float64, scan
    )
    return search_top_k(plan, _filter_valid_vectors(queries), k)
