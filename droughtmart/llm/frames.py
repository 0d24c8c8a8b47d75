"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.session import setting
from droughtmart.sources.scratch import materialise

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory and read them back.

    The step's shuffle files are not needed afterwards, so eager shuffle cleanup is enabled. A multi-step operator
    then only needs enough executor disk space for its largest step.
    """
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialise(rows, label)


def spare_name(rows: DataFrame, stem: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while stem in existing_names:
        stem = f"_{stem}"
    return stem


def with_struct_fields(
    rows: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the named fields of a struct as columns."""
    return rows.withColumns({name: struct_col[name] for name in field_names})


def hash_bucket(num_buckets: Column | int, *key_cols: Column | str) -> Column:
    """Hash the key to a bucket in ``[0, num_buckets)``. The assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))


def parts(total_size: Column, max_chunk_size: int) -> Column:
    """Return how many chunks of at most ``max_chunk_size`` cover ``total_size``, with a minimum of one."""
    return F.greatest(F.ceil(total_size / max_chunk_size), F.lit(1)).cast("bigint")
