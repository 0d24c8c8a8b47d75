"""Encode conversations as paths of fixed-width turn ids, segmented so that no task holds an entire long conversation.

A turn id is a 128-bit digest of the turn's role and text. A segment's *path* is an *anchor* followed by the segment's
turn ids, as big-endian bytes. The anchor identifies all preceding turns: it is zero for the first segment and a digest
of the preceding segments otherwise. Two segments therefore share an anchor if and only if they follow the same prefix.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from droughtmart.llm.frames import stored
from droughtmart.llm.texts import count_words, make_text_udf
from droughtmart.operators.joins import join_large, lookup_skewed
from droughtmart.operators.keys import assign_sequential_ids

TURN_ID_BYTES = 16
SEGMENT_TURNS = 1_024

_ID_HALVES = ("high", "low")


def digest(value: Column) -> Column:
    """Return the SHA-256 digest of ``value``, truncated to the width of a turn id."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * TURN_ID_BYTES))


def turn_id(role: Column, text: Column) -> Column:
    """Return the id that identifies a turn in the trie. A null role or text is treated as empty."""
    role, text = (F.coalesce(column, F.lit("")) for column in (role, text))
    return digest(F.concat_ws(":", F.length(role), role, text))


def with_positions(turns: DataFrame, *order: str) -> DataFrame:
    """Add each row's zero-based ``position`` in its conversation, distributing long conversations across tasks."""
    with_row_ids = stored(
        turns.withColumn("place", F.monotonically_increasing_id()), "long-turns"
    )
    numbered = stored(
        assign_sequential_ids(
            with_row_ids, ["conv_id", *order, "place"], "position", 0
        )[0],
        "numbered-turns",
    )
    offsets = stored(
        numbered.groupBy("conv_id").agg(F.min("position").alias("first")), "first-turns"
    )
    position = F.col("position") - F.col("first")
    return (
        lookup_skewed(numbered, offsets, "conv_id")
        .withColumn("position", position)
        .drop("place", "first")
    )


def _build_segments(steps: DataFrame) -> DataFrame:
    """Collect the ordered turn ``ids`` and ``words`` for each ``conv_id`` and ``start``, ignoring null steps."""
    sorted_steps = steps.groupBy("conv_id", "start").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    ids = F.unhex(
        F.array_join(F.transform("steps.id", lambda step_id: F.hex(step_id)), "")
    )
    return sorted_steps.select("conv_id", "start", ids.alias("ids"), "steps.words")


def _build_unsegmented_paths(steps: DataFrame) -> DataFrame:
    path = F.concat(F.lit(bytes(TURN_ID_BYTES)), "ids")
    segments = _build_segments(steps.withColumn("start", F.lit(0).cast("bigint")))
    return stored(
        segments.withColumns(
            {"path": path, "next_id": F.lit(None).cast("binary")}
        ).drop("ids"),
        "paths",
    )


def _build_segmented_paths(steps: DataFrame, segment_turns: int) -> DataFrame:
    turns = with_positions(steps, "step")
    position = F.col("position")
    end_markers = turns.groupBy("conv_id").agg(F.count("*").alias("position"))
    segmented = turns.unionByName(end_markers, allowMissingColumns=True).withColumn(
        "start", position - position % segment_turns
    )
    segments = stored(_build_segments(segmented), "segments")
    window = Window.partitionBy("conv_id").orderBy("start")

    def digest_over(frame: WindowSpec) -> Column:
        halves = (
            F.coalesce(F.bit_xor(half).over(frame), F.lit(0)) for half in _ID_HALVES
        )
        return F.unhex(
            F.concat(*(F.lpad(F.hex(half), TURN_ID_BYTES, "0") for half in halves))
        )

    hashes = segments.select(
        "conv_id",
        "start",
        *(F.xxhash64(F.lit(h), "start", "ids").alias(h) for h in _ID_HALVES),
    )
    anchor = digest_over(window.rowsBetween(Window.unboundedPreceding, -1))
    next_id = digest_over(window)
    anchors = hashes.select(
        "conv_id", "start", anchor.alias("anchor"), next_id.alias("next_id")
    )
    path_columns = {
        "path": F.concat("anchor", "ids"),
        "next_id": F.when(F.size("words") == segment_turns, F.col("next_id")),
    }
    paths = (
        join_large(segments, anchors, ["conv_id", "start"])
        .withColumns(path_columns)
        .drop("anchor", "ids")
    )
    return stored(paths, "cut-paths")


def build_turn_paths(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the paths of conversations shorter than ``segment_turns``, and of the rest (None if there are none).

    Each row is the segment of ``conv_id`` at turn offset ``start``, with its ``path`` and per-turn ``words`` counts. A
    full segment is always followed by another, possibly empty, and stores that segment's anchor in ``next_id``. The
    last segment has a null ``next_id``. Text is shuffled only when needed as a tiebreaker.
    """
    conv_id = F.col("conv_id").cast("bigint")
    is_long = F.col("long").eqNullSafe(True)
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select(conv_id, "turn", role, text).dropna(subset="conv_id")
    tied_or_long = (
        turns.groupBy("conv_id", "turn")
        .count()
        .groupBy("conv_id")
        .agg(
            (F.max("count") > 1).alias("tied"),
            (F.sum("count") >= segment_turns).alias("long"),
        )
        .filter("tied OR long")
        .transform(stored, "unusual-conversations")
    )
    step = F.struct(
        "turn",
        F.when(F.col("tied"), F.struct("role", "text")).alias("tie"),
        turn_id(F.col("role"), F.col("text")).alias("id"),
        make_text_udf(count_words, "bigint")("text").alias("words"),
    )
    flagged = lookup_skewed(turns, tied_or_long, "conv_id", "left")
    long_convs = tied_or_long.filter(is_long)
    short_steps, long_steps = (
        flagged.filter(condition).select("conv_id", step.alias("step"))
        for condition in (~is_long, is_long)
    )
    if conversations is not None:
        short_convs = lookup_skewed(
            conversations.select(conv_id).dropna(), long_convs, "conv_id", "left_anti"
        )
        short_steps = short_steps.unionByName(short_convs, allowMissingColumns=True)
    return _build_unsegmented_paths(short_steps), (
        None
        if long_convs.isEmpty()
        else _build_segmented_paths(long_steps, segment_turns)
    )
