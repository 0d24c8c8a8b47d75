"""DataFrame size estimation from file metadata, avoiding a Spark job where possible."""

import re
from collections import Counter
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from droughtmart.session import setting

# Input split size for tasks that must buffer all of their output rows.
SMALL_SPLIT_BYTES = 16 * 1024**2
# Below this input size per core, a scan has too few file splits to keep every core busy.
_BYTES_PER_BUSY_CORE = 16 * 1024**2
# Reading up to this many Parquet footers sequentially is faster than running a job to measure the rows.
_MAX_FOOTERS = 8
_ROW_EXPANDING_OPERATORS = re.compile(
    r"\b(Join|Generate|Expand|Union|\w+In(Pandas|Arrow))\b"
)
# Per-row hash table overhead: unused slots, a record header and a copy of the key.
_ROW_OVERHEAD_BYTES = 80
# Each value has a fixed-width slot in its row. Strings and arrays store additional bytes after the slots.
_SLOT_BYTES = 8


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_stored_size(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` in bytes: the source file size, scaled to the columns read."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def _fixed_size(data_type: DataType) -> int:
    fields = data_type.fields if isinstance(data_type, StructType) else ()
    return _SLOT_BYTES + sum(_fixed_size(field.dataType) for field in fields)


def _is_variable_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_is_variable_width(field.dataType) for field in data_type)
    return isinstance(data_type, StringType | BinaryType | ArrayType | MapType)


def _variable_size(value: Column, data_type: DataType) -> Column:
    """Return the variable-width size of a value in bytes, excluding the ``_fixed_size`` of its type."""
    size = F.lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        size += F.octet_length(value)
    elif isinstance(data_type, StructType):
        size = sum(
            (
                _variable_size(value[f.name], f.dataType)
                for f in data_type
                if _is_variable_width(f.dataType)
            ),
            size,
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size = _variable_size(F.map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        size = F.array_size(value).cast("bigint") * _fixed_size(element_type)
        if _is_variable_width(element_type):
            size = F.aggregate(
                value, size, lambda acc, item: acc + _variable_size(item, element_type)
            )
    return F.coalesce(size, F.lit(0))


def fixed_row_size(df: DataFrame) -> int:
    """Return the size of one row in a hash table in bytes, excluding variable-width data."""
    return _fixed_size(df.schema) + _ROW_OVERHEAD_BYTES


def _read_row_group_metadata(df: DataFrame) -> list | None:
    """Read row group metadata from the footers, or return None unless ``df`` reads only a few Parquet files."""
    files, spark = df.inputFiles(), df.sparkSession
    if not 0 < len(files) <= _MAX_FOOTERS or not all(
        name.endswith(".parquet") for name in files
    ):
        return None
    uri_cls, path_cls, input_file_cls, reader_cls = (
        getattr(spark._jvm, name)
        for name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    row_groups = []
    for name in files:
        reader = reader_cls.open(
            input_file_cls.fromPath(
                path_cls(uri_cls(name)), spark._jsc.hadoopConfiguration()
            )
        )
        file_row_groups = reader.getRowGroups()
        row_groups += map(file_row_groups.get, range(file_row_groups.size()))
        reader.close()
    return row_groups


def _size_upper_bound(df: DataFrame) -> int | None:
    """Return an upper bound on the hash table size of ``df``, or None if metadata cannot provide one.

    Parquet footers give a bound if no operator adds rows and every variable-width column is a string read directly
    from the files, since such a value cannot be larger than its column chunk.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    variable_fields = {
        index: field
        for index, field in enumerate(df.schema)
        if _is_variable_width(field.dataType)
    }
    if (max_rows := plan.maxRows()).isDefined() and not (
        variable_fields and max_rows.get()
    ):
        return max_rows.get() * fixed_row_size(df)
    scan_attrs = plan.collectLeaves().head().outputSet()
    output_attrs = plan.output()
    only_source_strings = all(
        f.dataType == StringType() and scan_attrs.contains(output_attrs.apply(i))
        for i, f in variable_fields.items()
    )
    if (
        not only_source_strings
        or _ROW_EXPANDING_OPERATORS.search(plan.toString())
        or (row_groups := _read_row_group_metadata(df)) is None
    ):
        return None
    bound = 0
    for group in row_groups:
        chunks, chunk_sizes = group.getColumns(), Counter()
        for chunk in map(chunks.get, range(chunks.size() if variable_fields else 0)):
            chunk_sizes[
                chunk.getPath().toDotString().lower()
            ] += chunk.getTotalUncompressedSize()
        bound += group.getRowCount() * (
            fixed_row_size(df)
            + sum(chunk_sizes[f.name.lower()] for f in variable_fields.values())
        )
    return bound


def fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` fits within ``max_bytes``, both on disk and in a hash table.

    On-disk size alone is not enough: millions of sorted keys, or long repetitive arrays and strings, compress to a
    few megabytes. If the file footers are inconclusive, a Spark job sums the actual size of every row.
    """
    if estimate_stored_size(df) > max_bytes:
        return False
    if (bound := _size_upper_bound(df)) is not None and bound <= max_bytes:
        return True
    row_size = fixed_row_size(df) + _variable_size(F.struct("*"), df.schema)
    return (
        df.select(row_size.alias("width")).agg(F.sum("width")).collect()[0][0] or 0
    ) <= max_bytes


def input_size(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap input splits at ``SMALL_SPLIT_BYTES`` inside the block. A larger row group is still read by one task."""
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), SMALL_SPLIT_BYTES)
    return setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))


def any_task_exceeds_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether any task produces more than ``max_rows`` rows. Inputs within one small split are not checked.

    Only the columns that determine which rows exist are read, and the scan stops at the first task over the limit.
    """
    # The lower 33 bits of this id are the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    excess_df = df.select(row_index.alias("place")).where(F.col("place") >= max_rows)
    return input_size(df) > SMALL_SPLIT_BYTES and not excess_df.isEmpty()


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *unique_key)
        if input_size(df) < cores * _BYTES_PER_BUSY_CORE
        else df
    )
