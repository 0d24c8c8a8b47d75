"""Parse files of any size that each contain a single JSON array into one row per element.

A multi-block file is read by one task per block. A task cannot know its starting nesting depth or whether it starts
inside a string, so it summarises each chunk's structure for both string states. Running sums over these summaries then
identify the commas between top-level elements. The file is split at those commas, and each part is wrapped in brackets
to form a subarray. The file is well-formed if and only if every subarray is, so the same parser validates files of
every size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from droughtmart import kernels
from droughtmart.operators.joins import lookup
from droughtmart.schemas import BIGINT, TEXT, columns
from droughtmart.sources import landing
from droughtmart.sources.scratch import materialise

_FILE_COLUMNS = ("nom_fichier", "recu_le")
_CHUNK_KEY = ["uri", "block", "place"]
_PART_KEY = ["uri", "part"]
_ELEMENT_SCHEMA = columns(numero=BIGINT, texte=TEXT, digits=TEXT)
_STRUCTURE_FIELDS = {
    "quotes": BIGINT,
    "nestings": ArrayType(columns(change=BIGINT, lowest=BIGINT, offset=BIGINT)),
}
_CHUNK_SCHEMA = columns(
    uri=TEXT,
    block=BIGINT,
    place=BIGINT,
    bytes=BIGINT,
    text=BinaryType(),
    **_STRUCTURE_FIELDS
)
# Spark reads thousands of values per batch regardless of their length, but never more than one row group. Without
# compression or dictionary encoding, the row group size therefore bounds the memory that a batch uses.
_SMALL_ROW_GROUP_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


def _split_arrays(arrays: DataFrame, field: str) -> DataFrame:
    schema = StructType([*arrays.drop("contenu").schema, *_ELEMENT_SCHEMA])
    return arrays.mapInArrow(partial(kernels.split_arrays, field=field), schema)


def _find_split_points(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Return each chunk's split offset ``cut`` (if any), the 1-based ``part`` it ends in, and its file's total ``parts``.

    Files whose structure shows that they are not arrays are excluded, since they might have no comma to split at. So
    are files with a byte-order mark or a trailing comma, which are the only bytes that the scan drops.
    """
    file_window = Window.partitionBy("uri")
    ordered_window = file_window.orderBy("block", "place")

    def sum_preceding(name: str) -> Column:
        return F.sum(name).over(ordered_window) - F.col(name)

    first_char = F.regexp_extract(
        F.col("text").cast("string"), r"\A,[ \t\r\n]*([^ \t\r\n]?)", 1
    )
    could_be_array = (
        (F.first("opening").over(ordered_window) == "[")
        & (F.sum("quotes").over(file_window) % 2 == 0)
        & (F.sum("nesting.change").over(file_window) == 0)
        & (F.sum("bytes").over(file_window) == F.col("length") + 1)
    )
    chunk_summaries = chunks.withColumn(
        "opening", F.when(F.col("block") == 0, first_char)
    ).drop("text")
    return (
        chunk_summaries.join(files.select("file.uri", "file.length"), "uri")
        .withColumn(
            "nesting", F.col("nestings")[(sum_preceding("quotes") % 2).cast("int")]
        )
        .withColumn(
            "cut",
            F.when(
                sum_preceding("nesting.change") + F.col("nesting.lowest") <= 1,
                F.col("nesting.offset"),
            ),
        )
        .withColumns(
            {
                "part": F.count("cut").over(ordered_window),
                "parts": F.count("cut").over(file_window),
            }
        )
        .withColumn("could_be_array", could_be_array)
        .where("could_be_array")
        .select(*_CHUNK_KEY, F.col("cut").cast("int"), "part", "parts")
    )


def _assemble_subarrays(chunks: DataFrame, split_points: DataFrame) -> DataFrame:
    """Assemble each part into a JSON array string, replacing its boundary commas with brackets."""
    text = F.col("text")
    offset = F.col("cut")
    part = F.col("part")

    def to_fragment(part_number: Column, content: Column) -> Column:
        return F.struct(part_number.alias("part"), content.cast("string").alias("text"))

    halves = F.array(
        to_fragment(part - 1, F.substr(text, F.lit(1), offset)),
        to_fragment(part, F.substr(text, offset + 2)),
    )
    fragments = F.when(offset.isNull(), F.array(to_fragment(part, text))).otherwise(
        halves
    )
    array_body = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "place", "text")))["text"], ""
    )
    array_text = F.concat_ws(
        "", F.when(part > 1, "["), array_body, F.when(part < F.col("parts"), "]")
    )
    exploded = (
        lookup(chunks, split_points, _CHUNK_KEY)
        .select(*_CHUNK_KEY, "parts", F.inline(fragments))
        .where(part > 0)
    )
    return (
        exploded.groupBy(*_PART_KEY, "parts")
        .agg(array_text.alias("contenu"))
        .drop("parts")
    )


def _parse_elements_by_block(
    files: DataFrame, paths: list[str], field: str
) -> DataFrame:
    build_chunks = partial(kernels.json_chunks, schema=to_arrow_schema(_CHUNK_SCHEMA))
    raw_chunks = landing.read_delimited_chunks(files.sparkSession, paths, ",")
    chunks = materialise(
        raw_chunks.mapInArrow(build_chunks, _CHUNK_SCHEMA),
        "chunks",
        **_SMALL_ROW_GROUP_OPTIONS
    )
    split_points = materialise(_find_split_points(chunks, files), "cuts")
    elements = materialise(
        _split_arrays(_assemble_subarrays(chunks, split_points), field),
        "elements",
        **_SMALL_ROW_GROUP_OPTIONS
    )
    file_window = Window.partitionBy("uri")
    element_count = F.col("count")
    # A malformed part has one row with a null ``numero``. A part with no rows is an empty array, which is valid only
    # if it is the file's only part.
    is_valid = F.coalesce(element_count > 0, F.col("parts") == 1)
    parts = (
        split_points.select(*_PART_KEY, "parts")
        .distinct()
        .join(
            elements.groupBy(*_PART_KEY).agg(F.count("numero").alias("count")),
            _PART_KEY,
            "left",
        )
        .withColumn("sound", F.bool_and(is_valid).over(file_window))
        .withColumn(
            "shift",
            F.sum(element_count).over(file_window.orderBy("part")) - element_count,
        )
        .where("sound")
        .join(files.select(*_FILE_COLUMNS, "file.uri"), "uri", "right")
        .select(*_PART_KEY, *_FILE_COLUMNS, "shift")
        .transform(materialise, "sound-parts")
    )
    numbered = lookup(elements, parts, _PART_KEY).withColumn(
        "numero", F.col("numero") + F.col("shift")
    )
    malformed_files = parts.where(F.col("part").isNull()).select(*_FILE_COLUMNS)
    return numbered.select(*_FILE_COLUMNS, *_ELEMENT_SCHEMA.names).unionByName(
        malformed_files, allowMissingColumns=True
    )


def parse_array_elements(files: DataFrame, field: str) -> DataFrame:
    """Return one row per array element, with its 1-based ``numero``, raw ``texte`` and the ``digits`` of ``field``.

    A file that is not a single well-formed array yields one row with a null ``numero``. That row contains the file's
    text, unless the input is file-backed and larger than one block (``spark.sql.files.maxPartitionBytes``), in which
    case the text remains only in the source file.
    """
    if not landing.are_file_backed(files):
        return _split_arrays(files.select(*_FILE_COLUMNS, "contenu"), field)
    is_large = F.col("file.length") > files.sparkSession._jconf.filesMaxPartitionBytes()
    small_files = landing.prune_file_scan(files.where(~is_large))
    large_files = files.where(is_large)
    elements = _split_arrays(small_files.select(*_FILE_COLUMNS, "contenu"), field)
    paths = landing.get_file_paths(large_files)
    return (
        elements.unionByName(_parse_elements_by_block(large_files, paths, field))
        if paths
        else elements
    )
