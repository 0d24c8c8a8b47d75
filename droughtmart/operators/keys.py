"""Deduplication, key uniqueness checks and surrogate key generation."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.errors import DataQualityError
from droughtmart.operators.joins import lookup, lookup_skewed
from droughtmart.sources.scratch import materialise

_MAX_ID = 2**63 - 1


def get_latest_records(
    rows: DataFrame, key_columns: Sequence[str], *order: str
) -> DataFrame:
    """Return the latest record per key, ranked by the ``order`` columns in descending order.

    Spark keeps one row per key in each task before the shuffle, so heavily duplicated keys do not cause skew.
    """
    window = Window.partitionBy(*key_columns).orderBy(*map(F.desc, order))
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def find_superseded_records(
    rows: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the ID and key of each record superseded by one with the same key and a higher ID.

    When duplicates are rare, removing these is much cheaper than ``get_latest_records``, as no wide rows are shuffled.
    """
    duplicate_keys_df = (
        rows.groupBy(*key_columns)
        .agg(F.max(id_column).alias("_winner"), F.count("*").alias("_rivals"))
        .filter(F.col("_rivals") > 1)
    )
    duplicates_df = lookup_skewed(
        rows, materialise(duplicate_keys_df, "repeated-keys"), list(key_columns)
    )
    return duplicates_df.filter(F.col(id_column) < F.col("_winner")).select(
        id_column, *key_columns
    )


def find_duplicate_keys(rows: DataFrame, key_name: str, *key_columns: str) -> DataFrame:
    """Return each duplicate key as a ``|``-delimited string, with its row count."""
    key_value = F.concat_ws("|", *(F.col(name).cast("string") for name in key_columns))
    return (
        rows.groupBy(*key_columns)
        .agg(F.count("*").alias("nb_lignes"))
        .filter(F.col("nb_lignes") > 1)
        .select(
            F.lit(key_name).alias("key_name"), key_value.alias("key_value"), "nb_lignes"
        )
    )


def require_unique(rows: DataFrame, table_name: str, *keys: Sequence[str]) -> None:
    """Raise ``DataQualityError`` if any of the keys has duplicate values."""
    duplicates_df = reduce(
        DataFrame.union,
        (find_duplicate_keys(rows, ", ".join(key), *key) for key in keys),
    )
    count, example = duplicates_df.agg(
        F.count("*"), F.min(F.concat_ws(" = ", "key_name", "key_value"))
    ).first()
    if count:
        raise DataQualityError(
            f"{table_name} has {count} repeated key value(s), such as {example}"
        )


def highest_id(rows: DataFrame, id_column: str) -> Column:
    """Return the maximum ID, or 0 if there is none, as a scalar subquery."""
    return rows.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()


def assign_sequential_ids(
    rows: DataFrame, order: Sequence[str], id_column: str, max_id: int
) -> tuple[DataFrame, int]:
    """Assign sequential IDs after ``max_id`` in a unique ``order``, and return the rows and the new maximum ID.

    To avoid a single-partition window, rows are range-partitioned and materialised, which keeps the boundaries stable
    on recomputation. Only partition row counts are collected; each partition is then numbered from its own offset.
    """
    partitioned_df = materialise(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    *offsets, new_max_id = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)),
        initial=max_id,
    )
    if new_max_id > _MAX_ID:
        raise DataQualityError(
            f"There is no room for {new_max_id - max_id} more values of {id_column} above {max_id}."
        )
    offset = F.lit(offsets).cast("array<bigint>")[F.col("_range")]
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        partitioned_df.withColumn(id_column, offset + row_number).drop("_range"),
        new_max_id,
    )


def number_rows(rows: DataFrame, order: str, number_column: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by a unique column."""
    return assign_sequential_ids(rows, [order], number_column, 0)[0]


def assign_unused_ids(
    rows: DataFrame, order: str, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Assign ``id_column`` values that are not in ``existing_df``, ordered by a unique column.

    New IDs start after the current maximum. If that would overflow, they start lower and skip existing IDs.
    """
    used_ids_df = materialise(existing_df.select(id_column).distinct(), "ids-in-use")
    numbered_df = number_rows(rows.drop(id_column), order, "_position")
    max_id, used_count = used_ids_df.agg(
        F.greatest(F.max(id_column), F.lit(0)), F.count("*")
    ).first()
    range_size = used_count + numbered_df.count()
    start_id = min(max_id + 1, _MAX_ID - range_size)
    unused_ids_df = lookup(
        rows.sparkSession.range(start_id, start_id + range_size).toDF(id_column),
        used_ids_df,
        id_column,
        "left_anti",
    )
    return lookup(
        numbered_df, number_rows(unused_ids_df, id_column, "_position"), "_position"
    ).drop("_position")
