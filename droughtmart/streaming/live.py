"""Run live tables with exactly-once micro-batch processing."""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.operators.keys import get_latest_records
from droughtmart.schemas import BIGINT, Table, columns
from droughtmart.session import run_concurrently
from droughtmart.sources.filesystem import Folder
from droughtmart.sources.formats import conform_to_schema
from droughtmart.sources.scratch import new_scratch_path
from droughtmart.sources.store import Transaction, Store, Version

# Cap the micro-batch size per feed to limit reprocessing after a failure during a backlog.
MAX_BATCH_BYTES = 64 * 1024**3
_POLL_SECONDS = 0.05


def define_feed(table: Table, *column_names: str) -> Table:
    """Define a stream's schema as the subset of feed columns that a live table reads."""
    return Table(table.name, columns(**table.types(*column_names)))


def daily_partitioning(column: str) -> dict[str, str]:
    """Return a spec that partitions by day on the given date or timestamp column."""
    return {
        "periode": f"year({column}) * 10000 + month({column}) * 100 + day({column})"
    }


def define_status_table(name: str, **column_types: DataType) -> Table:
    """Define a ``StationStatus`` table: station key, status columns and the store version that wrote the row."""
    return Table(name, columns(**column_types, version=BIGINT))


class LiveTable(ABC):
    """A persisted table that is updated incrementally from one or more feeds.

    If ``relay`` is set, ``condense`` first pre-aggregates each micro-batch of the single feed into that staging table,
    which the streaming query then reads. Spark does not allow an aggregation before a stateful operator in one query.
    """

    feeds: tuple[Table, ...]
    table: Table
    relay: Table | None = None

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Return the ``relay`` staging rows for one micro-batch of the feed."""
        return batch_df

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from one input stream per feed."""

    @abstractmethod
    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Apply one micro-batch of the query's output to the persisted tables."""

    def read(self, version: Version) -> DataFrame:
        """Return the user-facing view of the table."""
        return version.read(self.table)


class StationStatus(LiveTable):
    """A live table with one row per station, whose query keeps per-station state in Spark's state store.

    Each micro-batch updates state only for the stations it contains, and appends their new rows. Reads return the
    latest row per station, and compaction removes the superseded rows.
    """

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(self.table, batch_df.withColumn("version", F.lit(txn.number)))
        txn.compact(self.table, self._current)

    def read(self, version: Version) -> DataFrame:
        return self._current(version.read(self.table)).drop("version")

    def _current(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.table.schema.names[:1], "version")


class StreamingQueryGroup:
    """The streaming queries of one live table, ordered from upstream to downstream and managed as a unit."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def catch_up(self) -> None:
        """Block until all files that have landed so far are reflected in the table."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def wait(self) -> None:
        """Block until any query terminates, then stop the rest and raise any query failure."""
        while all(query.isActive for query in self.queries):
            time.sleep(_POLL_SECONDS)
        self.stop()
        for query in self.queries:
            query.awaitTermination()


def _read_file_stream(spark: SparkSession, table: Table, inbox_dir: str) -> DataFrame:
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MAX_BATCH_BYTES}
    return (
        spark.readStream.schema(table.schema)
        .options(**options)
        .parquet(f"{inbox_dir}/{table.name}")
    )


def _start_query(
    df: DataFrame, sink: Callable, table: Table, store: Store, every: str | None
) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(sink)
        .outputMode("update")
        .option("checkpointLocation", store.folder.path(f"_checkpoints/{table.name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def start(
    live_table: LiveTable, inbox_dir: str, store: Store, every: str | None = None
) -> StreamingQueryGroup:
    """Stream the Parquet files that land under ``<inbox_dir>/<feed name>``, resuming from the last checkpoint.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the run processes the available data
    and stops. The batch ID is committed together with the batch's rows, so writes are idempotent when Spark
    retries a batch after a crash. Each running live table needs its own store.
    """
    spark, folder = store.spark, store.folder
    last_batch_key = f"last_batch_of_{live_table.table.name}"

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        temp_dir, target_dir = (
            f"_relays/{live_table.relay.name}/{name}"
            for name in (f"_{uuid.uuid4().hex}", batch_id)
        )
        if not folder.exists(target_dir):
            conform_to_schema(
                live_table.condense(batch_df), live_table.relay
            ).write.parquet(folder.path(temp_dir))
            folder.rename(temp_dir, target_dir)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                live_table.update(txn, batch_df)
                txn.note(**{last_batch_key: batch_id})
            else:
                # Force evaluation: the state store is only updated when the batch's rows are computed.
                batch_df.write.format("noop").mode("append").save()

    streams = [_read_file_stream(spark, table, inbox_dir) for table in live_table.feeds]
    queries = []
    if live_table.relay:
        folder.make(f"_relays/{live_table.relay.name}")
        queries.append(
            _start_query(*streams, stage_batch, live_table.relay, store, every)
        )
        if not every:
            queries.pop().awaitTermination()
        streams = [_read_file_stream(spark, live_table.relay, folder.path("_relays"))]
    return StreamingQueryGroup(
        [
            *queries,
            _start_query(
                live_table.transform(*streams),
                commit_batch,
                live_table.table,
                store,
                every,
            ),
        ]
    )


def _build_arrival_filters(df: DataFrame, num_intervals: int) -> list[Column]:
    """Build filters that split the arrival time range of ``df`` evenly, with the first and last open-ended."""
    arrival_time = F.col("recu_le")
    min_time, max_time = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    boundaries = (
        [
            timestamp_ntz_literal(min_time + (max_time - min_time) * i / num_intervals)
            for i in range(1, num_intervals)
        ]
        if min_time
        else []
    )
    lower_bounds = [F.lit(True), *(arrival_time >= boundary for boundary in boundaries)]
    upper_bounds = [*(arrival_time < boundary for boundary in boundaries), F.lit(True)]
    return [
        lower & upper for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def replay(live_table: LiveTable, *feed_dfs: DataFrame, batches: int = 3) -> DataFrame:
    """Replay historical feed data into a new store and return the resulting live table.

    The feeds are split into ``batches`` intervals by arrival time. For each one, the stream starts, processes the
    available data and stops, as it would under a scheduler, so every later batch restarts from the checkpoint.
    """
    spark = feed_dfs[0].sparkSession
    store = Store(spark)
    inbox = Folder(spark, new_scratch_path(spark, "inbox"))
    arrival_filters = _build_arrival_filters(feed_dfs[0], batches)
    # Spark ignores directories prefixed with an underscore, so a batch only becomes visible once it is renamed.
    run_concurrently(
        spark,
        *(
            partial(
                df.filter(arrival_filter).select(*table.schema.names).write.parquet,
                inbox.path(f"{table.name}/_{batch_index}"),
            )
            for batch_index, arrival_filter in enumerate(arrival_filters)
            for table, df in zip(live_table.feeds, feed_dfs, strict=True)
        ),
    )
    for batch_index in range(len(arrival_filters)):
        for table in live_table.feeds:
            inbox.rename(f"{table.name}/_{batch_index}", f"{table.name}/{batch_index}")
        start(live_table, inbox.root, store).wait()
    return live_table.read(store.current())
