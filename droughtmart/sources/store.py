"""A versioned table store that uses write-audit-publish, so readers never see partial writes.

Each write goes to its own folder. A small, numbered JSON manifest then lists the folders that make up
each table, and the manifest with the highest number is the current version::

    <root>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_versions/0000000007.json

Commits are atomic across tables: a job that fails or stops before writing its manifest has no visible effect.
Files are never overwritten or deleted, so a reader of an older version can always finish. A long series
of appends publishes incremental manifests, which readers replay on top of the last full manifest.
"""

import copy
import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from droughtmart.errors import ConcurrentChangeError
from droughtmart.schemas import Table
from droughtmart.sizing import any_task_exceeds_rows, input_size, small_splits
from droughtmart.sources import catalog, formats, names
from droughtmart.sources.filesystem import Folder
from droughtmart.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Writes above this size are first rebalanced by partition, splitting large partitions across several tasks.
# Otherwise every task could write a small file to every partition.
GATHER_ABOVE_BYTES = 1024**3
# Spark never splits a single shuffle block, so rows that could overload a task are salted into this many slices.
_SLICES_PER_PARTITION = 16
# A partition is eligible for compaction once appends have spread it over more than this many folders.
MAX_FOLDERS_PER_PARTITION = 16

# Per-session temporary views to refresh when their store publishes: view name -> (store location, view builder).
_views: WeakKeyDictionary[
    SparkSession, dict[str, tuple[str, Callable[[], DataFrame]]]
] = WeakKeyDictionary()


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _get_write_prefix(folder: str) -> str:
    """Return the ``<table>/write=<id>`` prefix of a folder path."""
    return "/".join(folder.split("/")[:2])


def _get_partition_path(folder: str) -> str:
    """Return the partition path that follows ``<table>/write=<id>/`` in a folder path."""
    return "/".join(folder.split("/")[2:])


def _levels(table: Table) -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in table.partition_by.items()}


def _needs_shuffle(table: Table, df: DataFrame) -> bool:
    """Return whether ``df`` must be shuffled by the table's partition columns before writing.

    Small input splits do not divide a large row group or a join partition, so either can still overload a task.
    """
    if not table.partition_by:
        return False
    max_rows = table.rows_per_task
    return input_size(df) > GATHER_ABOVE_BYTES or (
        max_rows is not None and any_task_exceeds_rows(df, max_rows)
    )


def _rebalance_by_partition(
    table: Table, df: DataFrame, partition_columns: list[str]
) -> DataFrame:
    if not table.rows_per_task:
        return df.hint("rebalance", *partition_columns)
    salted_df = df.withColumn(
        "_slice", F.pmod(F.xxhash64(*df.columns), F.lit(_SLICES_PER_PARTITION))
    )
    return salted_df.hint("rebalance", *partition_columns, "_slice").drop("_slice")


def partition_name(table: Table) -> Column:
    """Build a row's partition name, such as ``annee=2024/mois=9``, from the partition columns of ``table``."""
    return F.format_string(
        "/".join(f"{name}=%d" for name in table.partition_by), *table.partition_by
    )


def get_affected_partitions(table: Table, df: DataFrame) -> set[str]:
    """Collect the names of the partitions of ``table`` that ``df`` has rows for: at most one per calendar day."""
    partitions = df.withColumns(_levels(table)).select(*table.partition_by).distinct()
    return {name for (name,) in partitions.select(partition_name(table)).collect()}


class Version:
    """A snapshot of a store's tables, with the job metadata (``notes``) published alongside them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        number: int,
        tables: dict,
        notes: dict,
    ):
        self.spark = spark
        self.folder = folder
        self.number = number
        self.tables = tables
        self.notes = notes

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.tables

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's data folders."""
        return [self.folder.path(name) for name in self._folders(table)]

    def partitions(self, table: Table) -> set[str]:
        """Return the names of the table's partitions."""
        return {_get_partition_path(name) for name in self._folders(table)}

    def read(self, table: Table, partitions: set[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A missing table with a declared schema reads as empty."""
        schema = (
            StructType.fromJson(self.tables[table.name]["schema"])
            if self.has(table)
            else table.schema
        )
        if schema is None:
            raise KeyError(f"{self.folder.root} has no table {table.name}")
        if partitions is None and self._buckets(table):
            return self.spark.table(self.catalog_table(table)).select(*schema.names)
        folders = [
            name
            for name in self._folders(table)
            if partitions is None or _get_partition_path(name) in partitions
        ]
        return self._load(table, schema, folders)

    def read_appended(self, table: Table, folder_offset: int) -> DataFrame:
        """Read an append-only table with a declared schema incrementally, skipping ``folder_offset`` of its ``paths``."""
        return self._load(table, table.schema, self._folders(table)[folder_offset:])

    def catalog_table(self, table: Table) -> str:
        """Register this version of a non-empty table with a declared schema in the catalog, and return its name."""
        partitions = [name.partition("/")[2] for name in self._folders(table)]
        location = f"{self.folder.location()}/{table.name}"
        return catalog.register_external_table(
            self.spark, table, location, partitions, self._buckets(table)
        )

    def highest_id(self, table: Table) -> int:
        """Return the table's high-water mark, an upper bound on the ids in use. Scan the ids if no mark is stored."""
        if (
            high_water_mark := self.tables.get(table.name, {}).get("highest_id")
        ) is not None:
            return high_water_mark
        return self.read(table).agg(F.max(table.schema.names[0])).first()[0] or 0

    def _buckets(self, table: Table) -> int | None:
        return self.tables[table.name].get("buckets") if self._folders(table) else None

    def _folders(self, table: Table) -> list[str]:
        return self.tables[table.name]["folders"] if self.has(table) else []

    def _load(self, table: Table, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return formats.create_empty_df(self.spark, schema)
        reader = formats.build_reader(self.spark, schema, table.file_format)
        if table.partition_by:
            reader = reader.option("basePath", self.folder.path(table.name))
        return reader.load([self.folder.path(name) for name in folders]).select(
            *schema.names
        )


def read_affected_partitions(
    version: Version, table: Table, df: DataFrame
) -> DataFrame:
    """Read only the stored partitions that ``df`` has rows for, avoiding a full table scan."""
    return version.read(
        table, get_affected_partitions(table, df) if version.paths(table) else None
    )


class Transaction(Version):
    """The next, uncommitted version. It reads its own writes, which are invisible to other readers.

    Each write returns the written rows, read back from their files. ``extra_columns`` are carried through
    the write into that result without becoming part of the table.
    """

    def __init__(self, base: Version):
        super().__init__(
            base.spark,
            base.folder,
            base.number + 1,
            copy.deepcopy(base.tables),
            dict(base.notes),
        )
        self.run_id = uuid.uuid4().hex
        self.started_at = datetime.now()

    def truncate(self, *tables: Table) -> None:
        """Truncate the tables, creating any that do not exist."""
        for table in tables:
            self._point(table, table.schema, [])

    def replace(self, table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        self.drop_partitions(table, self.partitions(table))
        return self.append(table, df, *extra_columns)

    def append(self, table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Append ``df`` to the table, matching columns by name."""
        return self._put(
            table, df, extra_columns, lambda new_folders: self._folders(table)
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Overwrite only the partitions that ``df`` has rows for (dynamic partition overwrite)."""
        return self._put(
            table,
            df,
            extra_columns,
            lambda new_folders: self._outside(
                table, set(map(_get_partition_path, new_folders))
            ),
        )

    def drop_partitions(self, table: Table, partitions: set[str]) -> None:
        """Remove the given partitions from the table."""
        if self.has(table):
            self.tables[table.name]["folders"] = self._outside(table, partitions)

    def mark_ids(self, table: Table, high_water_mark: int) -> None:
        """Store the table's high-water mark. Any later write clears it, since that write may contain arbitrary ids."""
        self.tables[table.name]["highest_id"] = high_water_mark

    def compact(
        self, table: Table, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the newer folders of partitions that have too many, applying ``transform`` to their rows.

        Compaction is size-tiered: a folder larger than all newer ones combined is skipped, so a row is rewritten only
        when its partition doubles in size. A table that has far too few buckets is fully rewritten with more.
        """
        by_partition = defaultdict(list)
        for name in self._folders(table):
            by_partition[_get_partition_path(name)].append(name)
        fragmented = (
            folders
            for folders in by_partition.values()
            if len(folders) > MAX_FOLDERS_PER_PARTITION
        )
        if not (
            folders_to_compact := {
                name for folders in fragmented for name in self._newer_tier(folders)
            }
        ):
            return
        entry = self.tables[table.name]
        num_buckets = self._buckets(table)
        if (
            num_buckets
            and catalog.bucket_count(sum(map(self.folder.size, entry["folders"])))
            > 2 * num_buckets
        ):
            folders_to_compact = set(entry["folders"])
        df = self._load(
            table, StructType.fromJson(entry["schema"]), sorted(folders_to_compact)
        )
        entry["folders"] = [
            name for name in entry["folders"] if name not in folders_to_compact
        ]
        self.append(
            table, transform(df) if table.bucket_by else transform(df).hint("rebalance")
        )
        if "highest_id" in entry:
            self.mark_ids(table, entry["highest_id"])

    def stage(
        self, table: Table, df: DataFrame, batch_id: Column
    ) -> dict[str, list[str]]:
        """Write ``df`` in one pass without adding it to the table, and return the staged folders by ``batch_id``.

        Batch ids consist of digits. This transaction can then ``adopt`` one batch, and ``Store.extend`` publish the rest.
        """
        prefix = f"{uuid.uuid4().hex}-"
        partition_columns = list(table.partition_by)
        staged_df = formats.conform_to_schema(
            df.withColumn("write", F.concat(F.lit(prefix), batch_id)), table, "write"
        )
        num_buckets = self._save(
            table, staged_df, table.name, ["write", *partition_columns], gather=True
        )
        self._point(table, table.schema, self._folders(table), num_buckets)
        folders_by_batch = defaultdict(list)
        for name in self.folder.glob(
            "/".join(
                [
                    f"{table.name}/write={prefix}*",
                    *(f"{column}=*" for column in partition_columns),
                ]
            )
        ):
            folders_by_batch[_get_write_prefix(name).rpartition("-")[2]].append(name)
        return folders_by_batch

    def adopt(self, table: Table, folders: list[str]) -> None:
        """Add folders already written by this transaction to a table with a declared schema."""
        self._point(
            table,
            table.schema,
            self._folders(table) + folders,
            self.tables.get(table.name, {}).get("buckets"),
        )

    def split(
        self,
        df: DataFrame,
        is_valid: Column,
        accepted_table: Table,
        rejected_table: Table,
    ) -> list[DataFrame]:
        """Append to two unpartitioned tables with declared schemas in one pass. ``df`` must have the columns of both."""
        target = f"{accepted_table.name}/write={uuid.uuid4().hex}"
        routed_df = df.withColumn(
            "_table",
            F.when(is_valid, accepted_table.name).otherwise(rejected_table.name),
        )
        routed_df.write.partitionBy("_table").parquet(self.folder.path(target))
        appended_dfs = []
        for table in (accepted_table, rejected_table):
            new_folders = self.folder.glob(f"{target}/_table={table.name}")
            self.adopt(table, new_folders)
            appended_dfs.append(self._load(table, table.schema, new_folders))
        return appended_dfs

    def note(self, **metadata: object) -> None:
        """Log small JSON metadata values and publish them with the tables. They persist until overwritten."""
        log.info("run %s: %s", self.run_id, metadata)
        self.notes.update(metadata)

    def _outside(self, table: Table, partitions: set[str]) -> list[str]:
        return [
            name
            for name in self._folders(table)
            if _get_partition_path(name) not in partitions
        ]

    def _newer_tier(self, folders: list[str]) -> list[str]:
        sizes = list(map(self.folder.size, folders))
        while len(sizes) > 2 and sizes[0] > sum(sizes[1:]):
            sizes = sizes[1:]
        return folders[-len(sizes) :]

    def _point(
        self,
        table: Table,
        schema: StructType,
        folders: list[str],
        num_buckets: int | None = None,
    ) -> None:
        if self.has(table) and self.tables[table.name]["format"] != table.file_format:
            raise ValueError(
                f"{self.folder.root} holds {table.name} in another format; export to a folder of its own."
            )
        layout = {
            "format": table.file_format,
            "schema": (table.schema or schema).jsonValue(),
            "buckets": num_buckets,
        }
        self.tables[table.name] = {**layout, "folders": folders}

    def _put(
        self,
        table: Table,
        df: DataFrame,
        extra_columns: tuple[str, ...],
        get_retained_folders: Callable[[list], list],
    ) -> DataFrame:
        """Write ``df`` and point the table at the new folders plus those returned by ``get_retained_folders``."""
        if table.schema:
            df = formats.conform_to_schema(df, table, *extra_columns)
        target = f"{table.name}/write={uuid.uuid4().hex}"
        partition_columns = list(table.partition_by)
        with small_splits(self.spark) if table.rows_per_task else nullcontext():
            num_buckets = self._save(
                table, df, target, partition_columns, gather=_needs_shuffle(table, df)
            )
        new_folders = self.folder.glob(
            "/".join([target, *(f"{name}=*" for name in partition_columns)])
        )
        self._point(
            table,
            df.schema,
            get_retained_folders(new_folders) + new_folders,
            num_buckets,
        )
        return self._load(table, df.schema, new_folders)

    def _save(
        self,
        table: Table,
        df: DataFrame,
        target: str,
        partition_columns: list[str],
        gather: bool,
    ) -> int | None:
        """Write files under ``target`` and return their bucket count, which matches the table's existing files, if any."""
        prepared_df = df.withColumns(_levels(table))
        num_buckets = self._buckets(table)
        if table.bucket_by and not self._folders(table):
            num_buckets = catalog.bucket_count(input_size(df))
        if num_buckets:
            catalog.write_bucketed(
                prepared_df,
                table,
                num_buckets,
                f"{self.folder.location()}/{target}",
                partition_columns,
            )
        else:
            output_df = (
                _rebalance_by_partition(table, prepared_df, partition_columns)
                if gather
                else prepared_df
            )
            if table.cluster_by:
                output_df = output_df.sortWithinPartitions(
                    *partition_columns, *map(F.expr, table.cluster_by)
                )
            writer = formats.build_writer(output_df, table.file_format)
            writer.save(
                self.folder.path(target),
                mode="append",
                partitionBy=partition_columns or None,
            )
        return num_buckets


class Store:
    """A single-writer store of published tables. If ``root`` is omitted, a new scratch folder is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "store"))

    def current(self) -> Version:
        """Return the latest published version."""
        name = self.folder.last("_versions/*.json")
        if name is None:
            return Version(self.spark, self.folder, 0, tables={}, notes={})
        number = int(name.removesuffix(".json"))
        increments = []
        while "added" in (
            manifest := json.loads(
                self.folder.read_text(_version_file(number - len(increments)))
            )
        ):
            increments.append(manifest["added"])
        for increment in reversed(increments):
            for table, folders in increment.items():
                manifest["tables"][table]["folders"] += folders
        return Version(self.spark, self.folder, number, **manifest)

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of the table."""
        return self.current().read(table)

    def offer_view(self, name: str, build_view: Callable[[], DataFrame]) -> DataFrame:
        """Register a temporary view and return its DataFrame. It is rebuilt when this session publishes to the store."""
        df = build_view()
        df.createOrReplaceTempView(name)
        views = _views.setdefault(self.spark, {})
        # Views are rebuilt in registration order, so a view may depend on earlier ones.
        views.pop(name, None)
        views[name] = (self.folder.location(), build_view)
        return df

    def withdraw_view(self, name: str) -> None:
        """Drop the session's temporary view with this name so that it does not shadow a permanent view."""
        _views.get(self.spark, {}).pop(name, None)
        self.spark.catalog.dropTempView(name)

    def stale_folders(self) -> list[str]:
        """List folders the current version does not reference: those of older versions and failed or running writes."""
        referenced = {
            name
            for table in self.current().tables.values()
            for name in table["folders"]
        }
        live_prefixes = set(map(_get_write_prefix, referenced))
        patterns = {re.sub("=[^/]*", "=*", name) for name in referenced}
        candidates = {
            name
            for pattern in patterns
            for name in self.folder.glob(pattern)
            if _get_write_prefix(name) in live_prefixes
        }
        stale = (set(self.folder.glob("*/write=*")) - live_prefixes) | (
            candidates - referenced
        )
        return sorted(map(self.folder.path, stale))

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that publishes all of its writes atomically on exit, or none if the block raises."""
        base = self.current()
        txn = Transaction(base)
        yield txn
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            self.publish(txn)

    def publish(self, txn: Transaction) -> None:
        """Commit a transaction; raise ``ConcurrentChangeError`` if another job has published since it began."""
        self._create_version(
            txn.number, {"tables": txn.tables, "notes": txn.notes}, txn.run_id
        )
        self._update_views(txn)

    def extend(
        self, published_txn: Transaction, increments: Iterable[dict[str, list[str]]]
    ) -> None:
        """Publish one version per increment, each mapping table names to folders staged by ``published_txn``.

        Each version writes one small manifest, regardless of history length. Views are refreshed once, at the end.
        """
        try:
            for number, increment in enumerate(
                increments, start=published_txn.number + 1
            ):
                self._create_version(number, {"added": increment}, published_txn.run_id)
        finally:
            self._update_views(self.current())

    def _create_version(self, number: int, manifest: dict, run_id: str) -> None:
        try:
            self.folder.create_text(
                _version_file(number), json.dumps(manifest, default=str)
            )
        except FileExistsError as exc:
            raise ConcurrentChangeError(
                f"{self.folder.root} changed during run {run_id}"
            ) from exc
        log.info("run %s: published version %d of %s", run_id, number, self.folder.root)

    def _update_views(self, version: Version) -> None:
        names.refresh_store_views(version)
        for name, (location, build_view) in list(_views.get(self.spark, {}).items()):
            if location == self.folder.location():
                build_view().createOrReplaceTempView(name)
