"""Tokenize documents into chunks of token ids using a ``tokenizers`` tokenizer file."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from droughtmart.llm.arrays import (
    lengths_to_offsets,
    segment_indices,
    positions_in_segment,
)
from droughtmart.llm.texts import hash_strings, map_sliced_partitions, split_words

_SLICE_BYTES = 2 * 2**20
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 100
# A control character that is rare in text, used to delimit words so that many can be encoded in one call.
_SEPARATOR = "\x01"
# ASCII, Latin-1 and basic Cyrillic letters: none is a combining character or has context-dependent casing.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, chain(range(0x80), range(0xC0, 0x100), range(0x410, 0x450))),
    )
)
_PUNCTUATION = ".,;:!?"
_STEM = f"^[{_LETTERS.lower()}]+$"
_VARIANT = f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
_PROBE_TEXT = " ".join(
    f"{letter}an{letter}{mark}" for letter in _LETTERS for mark in ("", *_PUNCTUATION)
)
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    id_lists = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64)
    )


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    return (
        word_list[start : start + _WORDS_PER_CALL]
        for start in range(0, len(word_list), _WORDS_PER_CALL)
    )


class _TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        return _encode_batch(self._tokenizer, texts.fill_null("").to_pylist())


class _WordCache:
    """Caches words and their token ``ids`` in insertion order. Lookups search sorted hashes, then compare strings."""

    def __init__(self):
        self._words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache index of each word, or -1 on a miss."""
        if not len(self._words):
            return np.full(len(words), -1)
        order = np.argsort(hashes)
        indices = np.empty(len(words), np.int32)
        indices[order] = self._places.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        return np.where(
            pc.equal(self._words.take(indices), words).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )

    def add(
        self, words: pa.Array, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Cache new words and return their indices."""
        indices = len(self._words) + np.arange(len(words))
        order = np.argsort(hashes)
        insert_at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_at, hashes[order])
        self._places = np.insert(self._places, insert_at, indices[order])
        self._words = pa.concat_arrays([self._words, words])
        self.ids = pa.concat_arrays(
            [self.ids, pa.LargeListArray.from_arrays(offsets, ids)]
        )
        return indices

    def keep_oldest(self, count: int) -> None:
        """Evict all but the first ``count`` entries, since frequent words tend to be cached early."""
        keep_mask = self._places < count
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]
        self._words, self.ids = self._words[:count], self.ids[:count]


class _WordEncoder(_TextEncoder):
    """Encodes each distinct word once and stores the result in a bounded cache.

    Two fast paths let most words skip expensive normalisation and pre-tokenization. A *stem* (lowercase letters only)
    goes straight to the BPE merges. A *variant* (a stem with capitals or trailing punctuation) reuses the ids of its
    parts. Both are enabled only if the tokenizer has an end-of-word suffix and a probe text encodes to the same ids
    with and without them.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._separator = _encode_batch(self._tokenizer, [_SEPARATOR])[0]
        self._memory = _WordCache()
        self._merges = Tokenizer(self._tokenizer.model)
        self._merges.pre_tokenizer = WhitespaceSplit()
        pre_tokenizer = self._tokenizer.pre_tokenizer or WhitespaceSplit()
        self._spelling = str.maketrans(
            {c: pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS} | {" ": " "}
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )
        self._shortcuts = (
            {_STEM: self._encode_stems, _VARIANT: self._encode_variants}
            if suffix
            else {}
        )
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            self._shortcuts, self._memory = {}, _WordCache()

    def _encode_stems(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = _encode_batch(
            self._merges,
            [
                " ".join(batch).translate(self._spelling)
                for batch in _iter_word_batches(words)
            ],
        )
        return ids, np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)

    def _encode_variants(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stems = pc.ascii_rtrim(pc.utf8_lower(words), _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        ids_by_part = self._ids_of(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return ids_by_part.flatten().to_numpy(), ids_by_part.offsets.to_numpy()[::2]

    def _encode_others(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = _encode_batch(
            self._tokenizer,
            [
                f" {_SEPARATOR} ".join([*batch, ""])
                for batch in _iter_word_batches(words)
            ],
        )
        word_ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(word_ends) != len(words):
            return _encode_batch(self._tokenizer, words.to_pylist())
        return np.delete(ids, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        hashes = hash_strings(words)
        indices = self._memory.find(words, hashes)
        for pattern, encode in (*self._shortcuts.items(), ("", self._encode_others)):
            misses = np.flatnonzero(indices < 0)
            matched = misses[
                pc.match_substring_regex(words.take(misses), pattern).to_numpy(
                    zero_copy_only=False
                )
            ]
            if len(matched):
                new_words = words.take(matched)
                indices[matched] = self._memory.add(
                    new_words, hashes[matched], *encode(new_words)
                )
        return self._memory.ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts.cast(pa.large_string()))
        self._memory.keep_oldest(_REMEMBERED_WORDS)
        ids_by_word = self._ids_of(words.vocabulary).take(words.codes)
        return (
            ids_by_word.flatten().to_numpy(),
            ids_by_word.offsets.to_numpy()[words.bounds],
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
    codec: str | None = None,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it into pieces of at most ``max_length`` tokens.

    Each output row has a ``doc_id``, a zero-based ``piece`` index, its token ``start`` and ``length`` in the document,
    and its ``ids`` as little-endian unsigned 32-bit integers. Executors do not need access to ``tokenizer_path``.

    ``by_word`` is several times faster, but is only valid if the tokenizer drops whitespace and no token spans it.
    If an Arrow ``codec`` is given, each piece's ids are compressed with it.

    A null or empty text yields only the EOS token. Duplicate rows each produce their own pieces, null ids are passed
    through, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or (_WordEncoder if by_word else _TextEncoder)(
                tokenizer_json
            )
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // max_length))
            doc_idx = segment_indices(piece_offsets)
            piece_idx = positions_in_segment(piece_offsets)
            lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_length, max_length
            )
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(lengths)),
                pa.py_buffer(ids),
            ]
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary())
            if codec:
                packed = pa.array(
                    [
                        pa.compress(piece.as_buffer(), codec, asbytes=True)
                        for piece in packed
                    ],
                    pa.binary(),
                )
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * max_length,
                lengths,
                packed,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return map_sliced_partitions(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        tokenize_partition,
        _PIECE_SCHEMA,
        _SLICE_BYTES,
    )
