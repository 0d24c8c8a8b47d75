"""Update the station dimension of a loaded warehouse and propagate the changes to the facts and dashboard."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.errors import DataQualityError
from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.operators import stations
from droughtmart.operators.joins import join_large, lookup, lookup_skewed
from droughtmart.operators.keys import get_latest_records
from droughtmart.plans.loads.dashboard import (
    propagate_dimension_changes,
    store_dashboard,
)
from droughtmart.plans.loads.deliveries import merge_station_lines
from droughtmart.plans.loads.steps import fill_those_empty
from droughtmart.schemas import (
    BIGINT,
    DASHBOARD,
    FACTS,
    STAR_TABLES,
    STATIONS,
    TIMESTAMP_NTZ,
    Table,
    columns,
)
from droughtmart.session import run_concurrently
from droughtmart.sources import audit
from droughtmart.sources.formats import create_empty_df
from droughtmart.sources.scratch import new_scratch_path, materialise
from droughtmart.sources.store import Transaction, Store, get_affected_partitions
from droughtmart.sources.tables import Tables, open_tables
from droughtmart.sources.views import register_views

MERGED_STATIONS = Table(
    "stations_fusionnees",
    columns(**STATIONS.types("id_station", "code_station"), id_survivant=BIGINT),
)

_VISIBLE_KEY_TYPES = DASHBOARD.types("annee", "mois", *stations.STATION_MATCH_KEY)
_COUNT_DIFF_SCHEMA = columns(
    recu_le=TIMESTAMP_NTZ, **_VISIBLE_KEY_TYPES, nb_avant=BIGINT, nb_apres=BIGINT
)


def copy_star_if_empty(store: Store, source: Tables) -> None:
    """Seed each empty table from ``source`` without validation, and build the dashboard if needed."""
    with store.change() as change:
        was_seeded = fill_those_empty(
            change, *((table, source.read(table)) for table in STAR_TABLES)
        )
        if was_seeded or not change.has(DASHBOARD):
            store_dashboard(change, Tables(change.read).star)


def _reassign_facts(change: Transaction, members: DataFrame) -> DataFrame:
    """Assign each group's last loaded fact per day to the surviving station, audit the rest and return all facts."""
    survivor_mapping = members.select("id_station", "id_survivant")
    original_id = F.col("id_station")
    group_facts = materialise(
        lookup_skewed(change.read(FACTS), survivor_mapping, "id_station"),
        "shared-facts",
    )
    latest_facts = materialise(
        get_latest_records(group_facts, ["id_survivant", "id_temps"], "id_releve"),
        "moved-facts",
    )
    superseded = join_large(
        group_facts, latest_facts.select("id_releve"), "id_releve", "left_anti"
    ).select(
        "id_releve",
        F.lit("unique").alias("rule"),
        F.lit("id_temps|id_station").alias("column_name"),
        F.concat_ws("|", "id_temps", "id_station").alias("bad_value"),
    )
    affected_partitions = get_affected_partitions(FACTS, group_facts)
    other_partition_facts = change.read(
        FACTS, change.partitions(FACTS) - affected_partitions
    )
    other_station_facts = lookup_skewed(
        change.read(FACTS, affected_partitions),
        survivor_mapping,
        "id_station",
        "left_anti",
    )
    merged = other_station_facts.unionByName(
        latest_facts, allowMissingColumns=True
    ).withColumns(
        {
            "id_station_origine": original_id,
            "id_station": F.coalesce("id_survivant", original_id),
        }
    )
    rewritten, _ = run_concurrently(
        change.spark,
        partial(change.replace_partitions, FACTS, merged, "id_station_origine"),
        partial(
            audit.record,
            change,
            audit.build_audit_entries(FACTS, superseded, "displaced"),
        ),
    )
    return rewritten.union(
        other_partition_facts.withColumn("id_station_origine", original_id)
    )


def merge_duplicates(store: Store) -> DataFrame:
    """Deduplicate stored stations by name, town and zone, and return all facts with their original station ID."""
    with store.change() as change:
        members = materialise(
            stations.find_duplicate_stations(change.read(STATIONS)),
            "duplicate-stations",
        )
        if members.isEmpty():
            return change.read(FACTS).withColumn(
                "id_station_origine", F.col("id_station")
            )
        removed = change.append(
            MERGED_STATIONS, members.filter("id_station != id_survivant")
        ).select("id_station")
        max_fact_id = change.highest_id(FACTS)
        facts, _ = run_concurrently(
            store.spark,
            partial(_reassign_facts, change, members),
            partial(
                change.replace,
                STATIONS,
                lookup(change.read(STATIONS), removed, "id_station", "left_anti"),
            ),
        )
        change.mark_ids(FACTS, max_fact_id)
        if orphan := lookup(
            facts.select("id_station").distinct(), removed, "id_station"
        ).first():
            raise DataQualityError(
                f"Some facts still refer to the removed station {orphan.id_station}."
            )
        reassigned_facts = lookup(
            change.read(FACTS), members.select("id_station"), "id_station", "left_semi"
        )
        propagate_dimension_changes(change, changed_facts=reassigned_facts)
    return facts


def merge_duplicate_stations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge duplicate stations and reassign their facts to the surviving station.

    Stations are duplicates if their name, town and zone match exactly; the lowest ID survives. Each group keeps its
    last loaded fact per calendar ID, and the dropped facts are recorded in the audit log. ``stations_fusionnees`` maps
    each removed ID and code to its survivor. Stations, facts and dashboard are committed atomically, and only
    partitions containing a duplicate group's facts are rewritten. An empty star schema is first seeded from the source.
    """
    store = Store(spark, warehouse_dir)
    copy_star_if_empty(store, open_tables(spark, data_dir))
    return merge_duplicates(store)


def apply_station_delivery(
    store: Store, validated: DataFrame, received_at: datetime
) -> None:
    """Atomically merge one delivery of validated station lines and rewrite the affected dashboard months."""
    with store.change() as change:
        merge_station_lines(
            change,
            change.read(STATIONS),
            validated.filter(F.col("recu_le") == timestamp_ntz_literal(received_at)),
        )
        propagate_dimension_changes(change)
        change.note(stations_delivered_until=received_at.isoformat())


def _snapshot_dashboard_counts(
    spark: SparkSession, reader_session: SparkSession
) -> DataFrame:
    """Snapshot the dashboard view's row counts by month and station in ``reader_session``, for use in ``spark``."""
    counts = reader_session.table(DASHBOARD.name).groupBy(*_VISIBLE_KEY_TYPES).count()
    path = new_scratch_path(spark, "rows-seen")
    counts.write.parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def _diff_row_counts(
    received_at: datetime, before: DataFrame, after: DataFrame
) -> DataFrame:
    return (
        before.selectExpr(*_VISIBLE_KEY_TYPES, "count AS nb_avant", "0L AS nb_apres")
        .union(after.selectExpr(*_VISIBLE_KEY_TYPES, "0L", "count"))
        .groupBy(
            timestamp_ntz_literal(received_at).alias("recu_le"), *_VISIBLE_KEY_TYPES
        )
        .agg(*(F.sum(name).alias(name) for name in ("nb_avant", "nb_apres")))
        .filter("nb_avant != nb_apres")
    )


def propagate_station_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate each delivery of renamed, moved and new stations to the dashboard, and report the visible changes.

    Deliveries are merged oldest first, starting from the last one applied (the watermark). Facts and unaffected months
    are not rewritten. A second session queries the dashboard view before and after each delivery. Returns the months
    and stations whose row counts changed in that session. An empty star schema is first seeded from the source.
    """
    source = open_tables(spark, data_dir)
    store = Store(spark, warehouse_dir)
    copy_star_if_empty(store, source)
    register_views(spark, store.folder.root)
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    validated = materialise(
        stations.validate_station_lines(source.delivered_stations), "checked-stations"
    )
    watermark = datetime.fromisoformat(
        store.current().notes.get("stations_delivered_until", "0001-01-01")
    )
    delivery_times = sorted(
        received_at
        for (received_at,) in validated.select("recu_le").dropna().distinct().collect()
    )
    count_diffs = [create_empty_df(spark, _COUNT_DIFF_SCHEMA)]
    after = _snapshot_dashboard_counts(spark, reader_session)
    for received_at in (
        received_at for received_at in delivery_times if received_at >= watermark
    ):
        apply_station_delivery(store, validated, received_at)
        before = after
        after = _snapshot_dashboard_counts(spark, reader_session)
        count_diffs.append(_diff_row_counts(received_at, before, after))
    return reduce(DataFrame.union, count_diffs)
