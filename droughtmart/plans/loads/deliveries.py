"""Append and upsert loads for delivered fact and station lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.errors import DataQualityError
from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.functions.numeric import total
from droughtmart.operators import deliveries
from droughtmart.operators.deliveries import FACT_GRAIN, REJECTED_LINES
from droughtmart.operators.joins import lookup
from droughtmart.operators.keys import (
    assign_sequential_ids,
    find_duplicate_keys,
    require_unique,
    find_superseded_records,
)
from droughtmart.operators.stations import (
    REJECTED_STATIONS,
    validate_station_lines,
    merge_stations,
)
from droughtmart.operators.validation import has_no_violations
from droughtmart.plans.loads.steps import get_new_rejected_lines, quarantine
from droughtmart.schemas import FACTS, STATIONS, TEXT, TIMESTAMP_NTZ, Table, columns
from droughtmart.session import run_concurrently
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import (
    Transaction,
    Store,
    Version,
    get_affected_partitions,
)
from droughtmart.sources.tables import Tables, open_tables

FINISHED_DELIVERIES = Table(
    "livraisons_chargees", columns(recu_le=TIMESTAMP_NTZ, run_id=TEXT)
)

_APPEND_TABLES = (FACTS, REJECTED_LINES, FINISHED_DELIVERIES)


def checked_lines(lines: DataFrame, dimensions: Tables) -> DataFrame:
    """Validate the lines against all fact rules and materialise the result, so they are parsed only once."""
    validated = deliveries.validate_lines(
        lines,
        deliveries.ALL_RULES,
        id_temps=dimensions.calendar,
        id_region=dimensions.regions,
        id_station=dimensions.stations,
    )
    return materialise(validated, "checked-lines")


def _build_new_facts(version: Version, validated: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid lines as facts with sequential ids in delivery order, and the new high-water mark."""
    valid_lines = validated.filter(has_no_violations()).drop("texte", "violations")
    numbered, max_id = assign_sequential_ids(
        valid_lines, ["recu_le", "id_ligne"], "id_releve", version.highest_id(FACTS)
    )
    return deliveries.lines_to_facts(numbered, F.col("id_releve")), max_id


def _append_backlog(
    store: Store, transaction: Transaction, validated: DataFrame
) -> int:
    """Stage a backlog's facts, rejected lines and completion records concurrently, then publish them per delivery."""
    # Stripping non-digits from the timestamp gives a key that sorts chronologically.
    delivery_key = F.regexp_replace(F.col("recu_le").cast("string"), r"\D", "")
    facts, max_id = _build_new_facts(transaction, validated)
    rejected = get_new_rejected_lines(transaction, REJECTED_LINES, validated)
    finished = validated.select(
        "recu_le", F.lit(transaction.run_id).alias("run_id")
    ).distinct()
    outputs = zip(_APPEND_TABLES, (facts, rejected, finished), strict=True)
    staged = run_concurrently(
        store.spark,
        *(
            partial(transaction.stage, table, rows, delivery_key)
            for table, rows in outputs
        ),
    )
    backlog = [
        {
            table.name: folders[name]
            for table, folders in zip(_APPEND_TABLES, staged, strict=True)
        }
        for name in sorted(staged[-1])
    ]
    if backlog:
        for table in _APPEND_TABLES:
            transaction.adopt(table, backlog[0][table.name])
        # The first commit reserves ids for the whole backlog, so an interrupted run leaves gaps but no duplicates.
        transaction.mark_ids(FACTS, max_id)
        store.publish(transaction)
        store.extend(transaction, backlog[1:])
    return len(backlog)


def append_deliveries(
    store: Store, tables: Tables, strict: bool = False, stop_after: int | None = None
) -> int:
    """Append pending deliveries one at a time, oldest first, and return the number completed.

    A delivery is all lines with the same ``recu_le``. Its facts, rejected lines and completion record
    are published atomically, so a run can stop at any point and the next one neither loses nor duplicates
    a line. A backlog is parsed and written in one pass, however many deliveries it has. The cost of publishing
    a delivery is independent of how many precede it, and the run ends by compacting the accumulated small folders.

    If ``strict``, an invalid line fails its whole delivery: earlier deliveries are kept, and the run raises.
    """
    transaction = Transaction(store.current())
    lines = tables.delivered_facts
    delivery_times = lines.select("recu_le").dropna().distinct()
    pending = lookup(
        delivery_times, transaction.read(FINISHED_DELIVERIES), "recu_le", "left_anti"
    )
    batch = materialise(
        pending if stop_after is None else pending.orderBy("recu_le").limit(stop_after),
        "deliveries",
    )
    if batch.isEmpty():
        return 0
    validated = checked_lines(lookup(lines, batch, "recu_le"), tables)
    first_failed_delivery = (
        validated.filter(~has_no_violations()).agg(F.min("recu_le")).first()[0]
        if strict
        else None
    )
    lines_to_load = (
        validated.filter(
            F.col("recu_le") < timestamp_ntz_literal(first_failed_delivery)
        )
        if first_failed_delivery
        else validated
    )
    count = _append_backlog(store, transaction, lines_to_load)
    with store.change() as change:
        run_concurrently(
            store.spark, *(partial(change.compact, table) for table in _APPEND_TABLES)
        )
    if first_failed_delivery:
        raise DataQualityError(
            f"The delivery of {first_failed_delivery} has lines that break the fact rules."
        )
    return count


def delivery_report(version: Version) -> DataFrame:
    """Return the stored fact count, rejected line count and total rainfall for each finished delivery."""
    loaded = (
        version.read(FACTS)
        .groupBy(F.col("date_chargement").alias("recu_le"))
        .agg(
            F.count("*").alias("nb_charges"),
            total(F.col("precipitations_jour")).alias("pluie_totale"),
        )
    )
    rejected = (
        version.read(REJECTED_LINES)
        .groupBy("recu_le")
        .agg(F.count("*").alias("nb_rejets"))
    )
    return (
        version.read(FINISHED_DELIVERIES)
        .join(loaded, "recu_le", "left")
        .join(rejected, "recu_le", "left")
        .fillna(0, ["nb_charges", "nb_rejets"])
        .select("recu_le", "nb_charges", "nb_rejets", "pluie_totale")
    )


def append_facts_resumable(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the delivered fact lines, quarantine invalid ones, and report what was stored for each delivery.

    The first run stops after the oldest delivery. A second run loads the rest, resuming only from
    the state that the first one published.
    """
    tables = open_tables(spark, data_dir)
    initial_store = Store(spark, warehouse_dir)
    append_deliveries(initial_store, tables, strict, stop_after=1)
    resumed_store = Store(spark, initial_store.folder.root)
    append_deliveries(resumed_store, tables, strict)
    return delivery_report(resumed_store.current())


def copy_facts_if_empty(change: Transaction, facts: DataFrame) -> None:
    """Seed an empty fact table with the most recently loaded fact for each station-day."""
    if change.read(FACTS).isEmpty():
        superseded_ids = materialise(
            find_superseded_records(facts, FACT_GRAIN, "id_releve").select("id_releve"),
            "superseded-facts",
        )
        change.replace(FACTS, lookup(facts, superseded_ids, "id_releve", "left_anti"))


def merge_lines(store: Store, validated: DataFrame) -> DataFrame:
    """Merge the valid rows from ``checked_lines`` into the stored facts, quarantine the rest, and return all facts."""
    with store.change() as change:
        affected_partitions = get_affected_partitions(
            FACTS, validated.filter(has_no_violations())
        )
        unaffected_facts = change.read(
            FACTS, change.partitions(FACTS) - affected_partitions
        )
        new_facts, max_id = _build_new_facts(change, validated)
        merged = deliveries.merge_facts(
            change.read(FACTS, affected_partitions), new_facts
        )
        rewritten, _ = run_concurrently(
            store.spark,
            partial(change.replace_partitions, FACTS, merged, "action"),
            partial(quarantine, change, REJECTED_LINES, validated),
        )
        change.mark_ids(FACTS, max_id)
    return rewritten.union(unaffected_facts.withColumn("action", F.lit("kept")))


def upsert_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new days into the stored facts, and return all facts with the action taken.

    An empty fact table is first seeded with the most recently loaded fact per station-day. Invalid lines are
    quarantined. Only partitions affected by valid lines are rewritten, and a failed merge publishes nothing.
    """
    tables = open_tables(spark, data_dir)
    store = Store(spark, warehouse_dir)
    with store.change() as change:
        _, validated = run_concurrently(
            spark,
            partial(copy_facts_if_empty, change, tables.facts),
            partial(checked_lines, tables.delivered_facts, tables),
        )
    return merge_lines(store, validated)


def merge_station_lines(
    change: Transaction, target: DataFrame, validated: DataFrame
) -> DataFrame:
    """Overwrite the stations with ``target`` merged with the valid lines, quarantine the rest, and check unique keys."""
    merged, _ = run_concurrently(
        change.spark,
        lambda: change.replace(
            STATIONS,
            merge_stations(target, validated.filter(has_no_violations())),
            "action",
        ),
        partial(quarantine, change, REJECTED_STATIONS, validated),
    )
    # Skip codes that were already duplicated in the target before this merge; the dimension audit reports them.
    existing_duplicates = find_duplicate_keys(target, "code", "code_station").select(
        F.col("key_value").alias("code_station")
    )
    rows_to_check = merged.join(existing_duplicates, "code_station", "left_anti")
    require_unique(rows_to_check, STATIONS.name, ["id_station"], ["code_station"])
    return merged


def upsert_stations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert delivered station lines by standardised code, and return the whole dimension with the action taken.

    The target is the warehouse's dimension, or the input dimension if the warehouse has no stations yet.
    Invalid lines are quarantined, and the merge is published only if ids and codes are still unique.
    """
    tables = open_tables(spark, data_dir)
    validated = materialise(
        validate_station_lines(tables.delivered_stations), "checked-stations"
    )
    with Store(spark, warehouse_dir).change() as change:
        stored = change.read(STATIONS)
        return merge_station_lines(
            change, tables.stations if stored.isEmpty() else stored, validated
        )
