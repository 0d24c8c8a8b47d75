"""Join strategies for large tables and dimensions. All broadcast hints are applied in this module."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.sizing import fits_size_limit, fixed_row_size, estimate_stored_size
from droughtmart.sources.scratch import materialise

# Session config key and default for the maximum size of a broadcast dimension, in bytes.
BROADCAST_LIMIT_SETTING = "spark.droughtmart.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 16 * 1024**2

# Maximum number of keys to salt. Any other key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def _is_small(dimension: DataFrame, count: int | None = None) -> bool:
    limit = int(
        dimension.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)
        )
    )
    return (
        fits_size_limit(dimension, limit)
        if count is None
        else count * fixed_row_size(dimension) <= limit
    )


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | list[str],
    how: str = "inner",
    count: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a dimension, using a broadcast join if it fits the size limit and a shuffle join otherwise.

    Use this when the dimension does not grow with the data, or ``rows`` is already aggregated to a few rows per key.
    If the dimension has fixed-width columns and is a small subset of its source files, pass its known row ``count``.
    """
    if _is_small(dimension, count):
        return rows.join(F.broadcast(dimension), on, how)
    # Stop Spark from auto-broadcasting highly compressed files. For larger estimates, AQE can still decide at runtime.
    would_auto_broadcast = (
        estimate_stored_size(dimension)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return (
        join_large(rows, dimension, on, how)
        if would_auto_broadcast
        else rows.join(dimension, on, how)
    )


def _hot_keys(rows: DataFrame, key: Column) -> dict[int, int]:
    """Map each key with more rows than an average shuffle partition to the number of partitions it would fill."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = F.call_function("approx_top_k", key, F.lit(_MAX_HOT_KEYS))
    key_counts, total_rows = rows.agg(top_keys, F.count("*")).first()
    return {
        value: math.ceil(count * num_partitions / total_rows)
        for value, count in key_counts
        if count * num_partitions > total_rows
    }


def join_skewed(
    rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run ``join_large`` with salting to handle skewed join keys in ``rows``.

    Hot keys are detected in one scan of the key columns. Their rows are salted by input partition ID, and
    only the matching rows of ``other`` are replicated across salt values. The salt is stable across task
    retries, and the result does not depend on how it is assigned.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_hash = F.xxhash64(*join_keys)
    hot_keys = _hot_keys(rows, key_hash)
    if not hot_keys:
        return join_large(rows, other, on, how)
    is_hot = key_hash.isin(list(hot_keys))
    num_salts = 2 * max(hot_keys.values())
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = other.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return join_large(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_skewed(
    rows: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join unaggregated rows to a growing dimension, broadcasting it if it fits and using ``join_skewed`` otherwise."""
    return (
        rows.join(F.broadcast(dimension), on, how)
        if _is_small(dimension)
        else join_skewed(rows, dimension, on, how)
    )


def lookup_materialised(
    rows: DataFrame, dimension: DataFrame, on: str, count: int | None = None
) -> DataFrame:
    """Join like ``lookup_skewed``, but materialise expensive ``rows`` before salting, which scans them twice."""
    if _is_small(dimension, count):
        return rows.join(F.broadcast(dimension), on)
    return join_skewed(materialise(rows, "rows-to-salt"), dimension, on)


def with_match_flag(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    flag_column: str,
    skewed: bool = False,
) -> DataFrame:
    """Add a non-null ``flag_column`` indicating whether ``key`` exists in the dimension, where it must be unique.

    Set ``skewed`` for unaggregated rows to avoid shuffling them against a large dimension. Only their distinct
    keys are shuffled, and the rows are then joined to the unmatched keys, which are usually few.
    """
    if skewed and not _is_small(dimension):
        unmatched_keys_df = materialise(
            join_large(rows.select(key).distinct(), dimension, key, "left_anti"),
            "unknown-keys",
        )
        flagged_df = lookup_skewed(
            rows, unmatched_keys_df.withColumn(flag_column, F.lit(False)), key, "left"
        )
        return flagged_df.withColumn(
            flag_column, F.coalesce(flag_column, F.col(key).isNotNull())
        )
    flagged_df = lookup(
        rows, dimension.select(key, F.lit(True).alias(flag_column)), key, "left"
    )
    return flagged_df.withColumn(flag_column, F.col(flag_column).isNotNull())


def join_large(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two inputs that grow with the data, so neither is broadcast even if highly compressed.

    Inputs that were just grouped by ``on`` are already co-partitioned and are not shuffled again.
    """
    return left.join(right.hint("merge"), on, how)
