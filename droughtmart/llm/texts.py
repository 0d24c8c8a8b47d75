"""Apply vectorized functions to a text column in size-bounded slices, and tokenize those slices into words."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.llm.arrays import lengths_to_offsets, find_run_offsets

SLICE_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20
_IS_NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offsets_buffer, data = (
        strings := texts.fill_null("").cast(pa.large_string())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``texts_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes. Texts are never split, so a long text produces a larger slice."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(starts // limit).tolist())
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes instead of 64 MB, unless the session already configures a size.

    Each Python worker retains several times the memory of its largest batch, outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_unused_memory() -> None:
    """Release unused memory held by the Arrow and libc allocators to the OS.

    Neither allocator reuses the other's free memory, so the two add up in a worker that runs many kinds of task.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_sliced_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``partition_func`` to each partition, passing its rows in slices of about ``limit`` bytes of ``text``."""
    _limit_arrow_batch_size(df.sparkSession)

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _release_unused_memory()
            yield from (
                batch[row_slice] for row_slice in iter_slices(batch["text"], limit)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from partition_func(slice_batches(batches))
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each slice of rows and return the combined output."""
    return map_sliced_partitions(df, partial(map, kernel), schema)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of a text column and any additional columns."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0], limit)
        ]
        _release_unused_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts, stored as concatenated ``codes`` into a ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the whitespace-delimited tokens, a mask of the non-empty ones (words), and each text's word offsets."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens, is_word, lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace. Null texts have no words."""
    tokens, is_word, offsets = _split_on_whitespace(texts)
    encoded = tokens.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def count_words(texts: pa.Array) -> pa.Array:
    """Return the number of words in each text, or 0 for null."""
    return pa.array(np.diff(_split_on_whitespace(texts)[2]))


def remove_word_spans(
    text: bytes, spans: Iterable[tuple[int, int]]
) -> tuple[bytes, int]:
    """Remove the words in ``spans`` and their trailing whitespace. Return the text and the number of words removed."""
    data = np.frombuffer(text, np.uint8)
    starts = np.append(
        np.flatnonzero(
            np.diff(_IS_NON_WHITESPACE[data].view(np.int8), prepend=np.int8(0)) > 0
        ),
        len(data),
    )
    keep_mask = np.ones(len(starts) - 1, bool)
    for start, end in spans:
        keep_mask[start:end] = False
    return text[: starts[0]] + data[starts[0] :][
        np.repeat(keep_mask, np.diff(starts))
    ].tobytes(), int((~keep_mask).sum())
