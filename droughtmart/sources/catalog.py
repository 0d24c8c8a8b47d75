"""Register directories as Spark catalog tables, to expose bucketing metadata and allow lookup by name.

All tables are external, so dropping one does not delete files. Tables registered for reading are immutable and named
after a hash of their definition, so no session can hold a stale file listing.
"""

import hashlib
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.schemas import Table
from droughtmart.sizing import input_size

DATABASE = "droughtmart"

# Each join task sorts one bucket, which takes about ten times its on-disk size. The bucket count therefore scales
# with table size, within the bounds below.
BYTES_PER_BUCKET = 64 * 1024**2
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 2**15
# A Parquet page is the smallest unit a reader can skip. Rows per page scale with write size, within the bounds below.
_BYTES_PER_PAGE_ROW = 2**16
_FEWEST_PAGE_ROWS, _MOST_PAGE_ROWS = 200, 5_000

_ddl_lock = threading.RLock()


def digest(text: str) -> str:
    """Return a truncated SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temporary_table(spark: SparkSession, definition: str) -> Iterator[str]:
    name = f"{DATABASE}.draft_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    spark.sql(f"CREATE TABLE {name} {definition}")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def bucket_count(size: int) -> int:
    """Return the bucket count for a table of ``size`` bytes, always a power of two."""
    return min(
        max(1 << (size // BYTES_PER_BUCKET).bit_length(), _FEWEST_BUCKETS),
        _MOST_BUCKETS,
    )


def write_bucketed(
    df: DataFrame,
    table: Table,
    buckets: int,
    location: str,
    partition_cols: Sequence[str],
) -> None:
    """Append ``df`` to ``location`` as partitioned, bucketed files sorted by ``table.cluster_by``.

    Spark splits a bucket within a partition across several tasks if a skewed key makes it large.
    """
    sort_exprs = {
        f"_order_{index}": F.expr(sql)
        for index, sql in enumerate(table.cluster_by)
        if sql not in df.columns
    }
    sort_cols = [
        sql if sql in df.columns else f"_order_{index}"
        for index, sql in enumerate(table.cluster_by)
    ]
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.hash(table.bucket_by), F.lit(buckets))
    )
    shuffle_keys = (*partition_cols, "_bucket")
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    shuffled_df = (
        bucketed_df.hint("rebalance", *shuffle_keys)
        if aqe_enabled
        else bucketed_df.repartition(*shuffle_keys)
    )
    shuffled_df = shuffled_df.withColumns(sort_exprs).select(
        *df.drop(*partition_cols).columns, *sort_exprs, *partition_cols
    )
    rows_per_page = min(
        max(input_size(df) // _BYTES_PER_PAGE_ROW, _FEWEST_PAGE_ROWS), _MOST_PAGE_ROWS
    )
    definition = f"""({", ".join(map(" ".join, shuffled_df.dtypes))}) USING parquet
        OPTIONS ('parquet.page.row.count.limit' = '{rows_per_page}') PARTITIONED BY ({", ".join(partition_cols)})
        CLUSTERED BY ({table.bucket_by}) SORTED BY ({", ".join(sort_cols)}) INTO {buckets} BUCKETS
        LOCATION {_quote_sql_string(location)}"""
    with _temporary_table(df.sparkSession, definition) as staging_table:
        shuffled_df.write.insertInto(staging_table)


def register_external_table(
    spark: SparkSession,
    table: Table,
    location: str,
    partitions: Sequence[str] = (),
    buckets: int | None = None,
) -> str:
    """Register an external table over ``location`` if it does not exist, and return its name.

    If ``partitions`` is given, the table includes only those ``write=<id>/<column>=<value>`` paths.
    """
    column_types = {
        name: data_type.simpleString() for name, data_type in table.types().items()
    }
    partition_types = (
        {"write": "string", **dict.fromkeys(table.partition_by, "bigint")}
        if partitions
        else {}
    )
    definition = f"({', '.join(map(' '.join, (partition_types | column_types).items()))}) USING parquet LOCATION {_quote_sql_string(location)}"
    if partition_types:
        definition += f" PARTITIONED BY ({', '.join(partition_types)})"
    if buckets:
        definition += f" CLUSTERED BY ({table.bucket_by}) INTO {buckets} BUCKETS"
    partition_specs = " ".join(
        "PARTITION ({}')".format(name.replace("=", "='").replace("/", "', "))
        for name in partitions
    )
    name = f"{DATABASE}.{table.name}_{digest(definition + partition_specs)}"
    with _ddl_lock:
        if not spark.catalog.tableExists(name):
            with _temporary_table(spark, definition) as staging_table:
                if partitions:
                    spark.sql(f"ALTER TABLE {staging_table} ADD {partition_specs}")
                    spark.sql(
                        f"ANALYZE TABLE {staging_table} COMPUTE STATISTICS NOSCAN"
                    )
                spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
    return name


def define_view(spark: SparkSession, name: str, statement: str) -> None:
    """Create or alter a permanent view. CREATE OR REPLACE is avoided because it briefly drops the view."""
    with _ddl_lock:
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {statement}"
        )
