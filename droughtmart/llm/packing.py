"""Pack document pieces into fixed-length training sequences with minimal padding."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.llm.arrays import lengths_to_offsets, segment_indices, find_run_offsets
from droughtmart.llm.bins import best_fit_decreasing, consolidate_bins
from droughtmart.llm.frames import hash_bucket, spare_name, stored
from droughtmart.llm.texts import make_text_udf
from droughtmart.llm.tokens import tokenize_into_pieces
from droughtmart.operators.joins import join_large

PIECES_PER_GROUP = 8_192

# Sequences below this fill ratio are repacked together with those from other groups.
_TARGET_FILL_RATIO = 0.98
# Run another round only if underfilled sequences hold at most this fraction of the pieces.
_REPACK_THRESHOLD = 0.9
_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
)
_CODEC = "zstd"


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Consolidate a group's existing sequences, or start from best-fit decreasing if the pieces are unassigned.

    Each sequence uses the row id of its first piece as its ``sequence_id``.
    """
    # Sort so that packing is deterministic across task retries.
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("row", "ascending")])
    lengths = pieces["length"].to_pylist()
    sequence_ids = pieces["sequence_id"]
    if sequence_ids.null_count:
        bins = consolidate_bins(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
    else:
        existing_bins = [
            list(range(*bounds))
            for bounds in pairwise(find_run_offsets(sequence_ids.to_numpy()))
        ]
        bins = consolidate_bins(existing_bins, lengths, capacity, gather=True)
    packed = pieces.take(np.concatenate(bins))
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    bin_starts = bin_offsets[segment_indices(bin_offsets)]
    bin_ends = bin_offsets[segment_indices(bin_offsets) + 1]
    token_offsets = lengths_to_offsets(packed["length"].to_numpy())
    placements = {
        "sequence_id": packed["row"].take(bin_starts),
        "offset": token_offsets[:-1] - token_offsets[bin_starts],
    }
    return pa.table(
        {
            "row": packed["row"],
            "length": packed["length"],
            **placements,
            "fill": token_offsets[bin_ends] - token_offsets[bin_starts],
        }
    )


def _places(
    pieces: DataFrame,
    n_pieces: int,
    capacity: int,
    group_pieces: int,
    again: bool = False,
) -> DataFrame:
    """Pack pieces in groups, then recursively repack underfilled sequences while each round makes enough progress.

    Repacking rounds (``again``) hash whole sequences into groups twice as large, giving each more merge candidates.
    """
    partition_key, group_size = (
        ("sequence_id", 2 * group_pieces) if again else ("row", group_pieces)
    )
    groups = pieces.groupBy(
        hash_bucket(max(1, math.ceil(n_pieces / group_size)), partition_key)
    )
    placements = stored(
        groups.applyInArrow(
            lambda group: _pack_group(group, capacity), _PLACEMENT_SCHEMA
        ),
        "places",
    )
    is_filled = F.col("fill") >= _TARGET_FILL_RATIO * capacity
    if (
        n_pieces <= group_size
        or (n_remaining := placements.filter(~is_filled).count())
        > _REPACK_THRESHOLD * n_pieces
    ):
        return placements
    return placements.filter(is_filled).union(
        _places(
            placements.filter(~is_filled),
            n_remaining,
            capacity,
            group_pieces,
            again=True,
        )
    )


def _assign_sequences(
    indexed_pieces: DataFrame, row_id_col: str, capacity: int, group_pieces: int
) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of already materialized pieces, keyed by the unique ``row_id_col``."""
    n_pieces, n_valid = indexed_pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} piece(s) have no length from 1 to {capacity}."
        )
    unassigned = indexed_pieces.selectExpr(
        f"{row_id_col} AS row",
        "bigint(length) AS length",
        "bigint(NULL) AS sequence_id",
    )
    return _places(unassigned, n_pieces, capacity, group_pieces).select(
        F.col("row").alias(row_id_col), "sequence_id", "offset"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Sequences are contiguous and at most ``capacity`` long.

    Pieces are hashed into groups of about ``group_pieces``, so each group reflects the corpus's length distribution.
    Each group is packed by best fit and refined by swaps. Underfilled sequences are then regrouped and repacked to
    recover the efficiency lost to partitioning. Only the lengths are sent to Python workers, not the payload.

    Every row is placed once, and duplicate rows are placed separately. ``length`` must be between 1 and ``capacity``;
    other columns are unrestricted. Empty input returns no rows.
    """
    row_id_col = spare_name(pieces, "row")
    indexed_pieces = stored(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    return join_large(
        indexed_pieces,
        _assign_sequences(indexed_pieces, row_id_col, capacity, group_pieces),
        row_id_col,
    ).drop(row_id_col)


def _decompress(ids: pa.Array, lengths: pa.Array) -> pa.Array:
    pieces = zip(ids.to_pylist(), lengths.to_pylist(), strict=True)
    return pa.array(
        [
            pa.decompress(piece, 4 * length, _CODEC, asbytes=True)
            for piece, length in pieces
        ],
        pa.binary(),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents with ``tokenize_into_pieces`` and pack the result as in ``pack_pieces``.

    ``copy`` is a zero-based index over the input rows that share a ``doc_id``. Token ids are larger than the source
    text, so they stay compressed until they are joined to their placements.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, capacity, eos_token_id, by_word, _CODEC
    )
    indexed_pieces = stored(
        pieces.withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    # Pieces of the same input row have consecutive row ids, so row - piece gives the id of the first piece.
    copy_index = (
        F.dense_rank().over(
            Window.partitionBy("doc_id").orderBy(F.col("row") - F.col("piece"))
        )
        - 1
    )
    placements = _assign_sequences(indexed_pieces, "row", capacity, PIECES_PER_GROUP)
    placements = join_large(
        indexed_pieces.select("row", copy_index.alias("copy")), placements, "row"
    )
    token_ids = make_text_udf(_decompress, "binary")("ids", "length")
    return (
        join_large(indexed_pieces, placements, "row")
        .withColumn("ids", token_ids)
        .drop("row")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and the piece ``offsets`` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
