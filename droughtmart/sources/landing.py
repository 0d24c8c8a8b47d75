"""List raw feed files in a landing folder, and read selected files whole or line by line."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from droughtmart.operators.joins import lookup
from droughtmart.sources.scratch import materialise

_BYTE_ORDER_MARK_BYTES = 3


def read_whole_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read UTF-8 files as the landed-files table plus ``file`` metadata, opening them only if ``contenu`` is used."""
    files = spark.read.format("binaryFile").load(list(paths))
    return files.select(
        F.substring_index("path", "/", -1).alias("nom_fichier"),
        F.col("modificationTime").cast("timestamp_ntz").alias("recu_le"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("contenu"),
        F.struct("path", "length", F.col("_metadata.file_path").alias("uri")).alias(
            "file"
        ),
    )


def are_file_backed(files: DataFrame) -> bool:
    """Return whether the rows reference files in a folder rather than storing their contents inline."""
    return "file" in files.columns


def get_file_paths(files: DataFrame) -> list[str]:
    """Collect the glob-escaped paths of file-backed rows. This is safe because the driver already lists the folder."""
    if not are_file_backed(files):
        return []
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
        for row in files.select("file.path").collect()
    ]


def prune_file_scan(files: DataFrame) -> DataFrame:
    """Restrict the scan to these files, since a join or filter on the whole folder would also open the others."""
    if not are_file_backed(files):
        return files
    return (
        read_whole_files(files.sparkSession, *paths)
        if (paths := get_file_paths(files))
        else files.limit(0)
    )


def read_delimited_chunks(
    spark: SparkSession, paths: list[str], delimiter: str
) -> DataFrame:
    """Read the ``text`` between single-byte delimiters, with its file ``uri`` and size in ``bytes`` (delimiter included).

    Spark splits a file of any size into blocks, each read by its own task. Sorting by the ``block`` offset and then by
    ``place`` gives the order of the chunks within a file. Any byte-order mark is dropped.
    """
    return spark.read.text(paths, lineSep=delimiter).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        (F.octet_length("value") + 1).alias("bytes"),
        F.make_valid_utf8("value").alias("text"),
    )


def read_lines(files: DataFrame, paths: list[str]) -> DataFrame:
    """Read each line of the files at ``paths`` as ``texte``, with its 1-based ``numero`` and its ``block`` offset.

    Lines end in LF or CRLF, and any byte-order mark is dropped. Line numbers are derived from the position within the
    block and the line counts of the preceding blocks.
    """
    raw_lines = read_delimited_chunks(files.sparkSession, paths, "\n")
    lines = materialise(raw_lines, "lines")
    file_window = Window.partitionBy("uri")
    line_count = F.col("count")
    blocks = (
        lines.groupBy("uri", "block")
        .agg(
            F.count("*").alias("count"),
            F.min("place").alias("first"),
            F.sum("bytes").alias("bytes"),
        )
        .join(files.select("nom_fichier", "recu_le", "file.uri", "file.length"), "uri")
        .withColumn(
            "shift",
            F.sum(line_count).over(file_window.orderBy("block"))
            - line_count
            - F.col("first")
            + 1,
        )
        .withColumn("unread", F.col("length") - F.sum("bytes").over(file_window))
        .withColumn(
            "cut_off",
            F.when(
                F.col("unread").isin(-1, _BYTE_ORDER_MARK_BYTES - 1),
                F.sum(line_count).over(file_window),
            ),
        )
        .select("uri", "block", "nom_fichier", "recu_le", "shift", "cut_off")
    )
    line = F.col("text")
    line_number = F.col("place") + F.col("shift")
    # A carriage return is part of the line ending only if a line feed follows it.
    is_crlf = line.endswith("\r") & ~line_number.eqNullSafe(F.col("cut_off"))
    text = F.when(is_crlf, F.left(line, F.length(line) - 1)).otherwise(line)
    joined = lookup(lines, materialise(blocks, "line-blocks"), ["uri", "block"])
    return joined.select(
        "nom_fichier",
        "recu_le",
        "block",
        line_number.alias("numero"),
        text.alias("texte"),
    )
