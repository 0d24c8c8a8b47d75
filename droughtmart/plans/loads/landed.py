"""Incremental loads from raw feed files in the landing zone."""

from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.operators import landed
from droughtmart.operators.calendar import FIRST_DAY, LAST_DAY
from droughtmart.operators.changes import diff_rows
from droughtmart.operators.facts import unusable_readings
from droughtmart.operators.joins import lookup
from droughtmart.operators.star import STATION_DAY
from droughtmart.operators.validation import VIOLATIONS_TYPE
from droughtmart.plans.loads.dashboard import (
    propagate_dimension_changes,
    store_dashboard,
)
from droughtmart.plans.loads.steps import (
    audit_dimensions,
    check_integrity,
    fill_those_empty,
)
from droughtmart.plans.loads.upkeep import (
    DAILY_NOTICES,
    DAILY_READINGS,
    MONTH_END_SNAPSHOTS,
    absorb,
    update_facts,
    delete_station_facts,
)
from droughtmart.rules import Rule
from droughtmart.schemas import (
    ALERTS,
    CALENDAR,
    DASHBOARD,
    FACTS,
    REGIONS,
    STAR_TABLES,
    STATIONS,
    Table,
    columns,
)
from droughtmart.session import run_concurrently
from droughtmart.sources import catalog, landing
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import Transaction, Store
from droughtmart.sources.tables import Tables, open_tables

DISCARDED_READINGS = Table(
    "releves_recus_ecartes",
    columns(**landed.LANDED_READINGS.types(), violations=VIOLATIONS_TYPE),
)

DEFAULT_FIRST_RUN = datetime(2025, 3, 1)

_OUTSIDE_CALENDAR = Rule(
    "range",
    "horodatage",
    f"year(horodatage) NOT BETWEEN {FIRST_DAY.year} AND {LAST_DAY.year}",
)


def _ingest_new_files(
    change: Transaction, files: DataFrame, *feeds: landed.Feed
) -> dict[str, DataFrame]:
    """Ingest files that no previous run has processed, and return the appended rows by table name.

    Files are identified by name only, so a redelivered file is skipped even if its contents have changed.
    """
    feed_files = landed.filter_by_suffix(files, *(feed.ending for feed in feeds))
    new_files = lookup(
        feed_files,
        change.read(landed.INGESTED_FILES).select("nom_fichier"),
        "nom_fichier",
        "left_anti",
    )
    if new_files.isEmpty():
        return {}
    new_files, is_valid = landing.prune_file_scan(new_files), F.col("motif").isNull()
    ingested_files, *records = run_concurrently(
        change.spark,
        partial(change.append, landed.INGESTED_FILES, new_files),
        *(
            partial(
                change.split,
                feed.parse(new_files),
                is_valid,
                feed.accepted,
                feed.rejected,
            )
            for feed in feeds
        ),
    )
    appended = {landed.INGESTED_FILES.name: ingested_files}
    for feed, (accepted, rejected) in zip(feeds, records, strict=True):
        appended |= {feed.accepted.name: accepted, feed.rejected.name: rejected}
    return appended


def _ingest_feed(store: Store, files: DataFrame, feed: landed.Feed) -> DataFrame:
    """Ingest one feed's new files and return all of its accepted records to date."""
    with store.change() as change:
        _ingest_new_files(change, files, feed)
    return change.read(feed.accepted).drop("recu_le")


def ingest_readings_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest readings from new CSV files for downstream loads, quarantining invalid lines and files."""
    return _ingest_feed(
        Store(spark, warehouse_dir),
        open_tables(spark, data_dir).landed_files,
        landed.READINGS_FILES,
    )


def ingest_notifications_json(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest notifications from new JSON files for downstream loads, quarantining invalid records and files."""
    return _ingest_feed(
        Store(spark, warehouse_dir),
        open_tables(spark, data_dir).landed_files,
        landed.NOTICE_FILES,
    )


def _fingerprint_tables(change: Transaction, *tables: Table) -> str:
    """Hash the tables' folder lists. Each run saves the hash so that the next can detect writes by other jobs."""
    return catalog.digest(
        str([change.tables.get(table.name, {}).get("folders") for table in tables])
    )


class _StationChanges(NamedTuple):
    """The stations that need a full recompute (``renewed``) and the facts of removed stations (``withdrawn``).

    ``is_reset`` means the fact table was truncated, because the region or alert dimension was just seeded or
    another job modified the star schema.
    """

    renewed: DataFrame
    withdrawn: DataFrame | None = None
    is_reset: bool = False


def _update_dimensions(
    change: Transaction, given: Tables, strict: bool
) -> _StationChanges:
    """Overwrite the station dimension if the source differs, and delete the facts of removed stations."""
    is_externally_modified = change.notes.get("landed_star") != _fingerprint_tables(
        change, *STAR_TABLES
    )
    existing = change.read(STATIONS)
    incoming = given.stations
    was_seeded, is_unchanged = run_concurrently(
        change.spark,
        partial(
            fill_those_empty, change, (REGIONS, given.regions), (ALERTS, given.alerts)
        ),
        diff_rows(existing, incoming).isEmpty,
    )
    stations = (
        existing
        if is_unchanged and change.has(STATIONS)
        else change.replace(STATIONS, incoming)
    )
    is_reset = is_externally_modified or was_seeded
    if is_reset or strict or not is_unchanged:
        audit_dimensions(change, strict)
    if is_reset:
        change.truncate(
            FACTS, MONTH_END_SNAPSHOTS, *([] if change.has(CALENDAR) else [CALENDAR])
        )
        return _StationChanges(stations.select("id_station"), is_reset=True)
    if is_unchanged:
        return _StationChanges(stations.select("id_station").limit(0))
    removed = lookup(
        existing.select("id_station"),
        stations.select("id_station"),
        "id_station",
        "left_anti",
    )
    deleted_facts = (
        None
        if removed.isEmpty()
        else delete_station_facts(change, materialise(removed, "gone-stations"))
    )
    zones = (
        version.select("id_station", "zone_geo") for version in (existing, stations)
    )
    return _StationChanges(diff_rows(*zones).select("id_station"), deleted_facts)


def _validate_and_refresh(
    change: Transaction,
    new_facts: DataFrame | None,
    station_changes: _StationChanges,
    strict: bool,
) -> None:
    """Check the referential integrity of the newly written facts, then refresh the dashboard."""
    warehouse = Tables(change.read)
    star = warehouse.dimensions
    check_integrity(
        change, star if new_facts is None else star._replace(facts=new_facts), strict
    )
    if station_changes.is_reset or change.notes[
        "landed_dashboard"
    ] != _fingerprint_tables(change, DASHBOARD):
        store_dashboard(change, warehouse.star)
    else:
        dates = [
            facts.select("id_temps")
            for facts in (new_facts, station_changes.withdrawn)
            if facts is not None
        ]
        propagate_dimension_changes(
            change, reduce(DataFrame.union, dates) if dates else None
        )


def _record_row_counts(
    change: Transaction, written: dict[str, DataFrame | None]
) -> None:
    counts = (
        df.agg(F.lit(name), F.count("*"))
        for name, df in written.items()
        if df is not None
    )
    change.note(
        rows_written=dict.fromkeys(written, 0)
        | dict(reduce(DataFrame.union, counts).collect())
    )


def load_new_files(
    store: Store, given: Tables, files: DataFrame, strict: bool = False
) -> DataFrame:
    """Run one incremental load: ingest any new ``files``, update the star schema and return the stored dashboard.

    Previously ingested files and records are not reread. A late-arriving record corrects its own day and the dry
    spell that follows. Only fact and dashboard partitions with changed values are rewritten, so a run without new
    data rewrites none. IDs are stable. A station that is new or has changed zone is recomputed over its full history.
    A removed station's facts are deleted, and partitions that contain none of them are left untouched.

    The records, ingested file log, star schema and dashboard are committed atomically. A failed run therefore
    ingests nothing, and the next run neither loses nor duplicates records.
    """
    spark = store.spark
    with store.change() as change:
        run = change.notes.get("landed_runs", 0) + 1
        old_dashboard_paths = set(change.paths(DASHBOARD))
        ingested, station_changes = run_concurrently(
            spark,
            partial(
                _ingest_new_files,
                change,
                files,
                landed.READINGS_FILES,
                landed.NOTICE_FILES,
            ),
            partial(_update_dimensions, change, given, strict),
        )
        (readings, totals), (_, notices) = run_concurrently(
            spark,
            partial(absorb, change, DAILY_READINGS),
            partial(absorb, change, DAILY_NOTICES),
        )
        changed_days = (
            totals,
            notices,
            station_changes.renewed.withColumn("date_complete", F.lit(FIRST_DAY)),
        )
        find_unusable = partial(
            unusable_readings,
            readings,
            totals,
            change.read(STATIONS),
            _OUTSIDE_CALENDAR,
        )
        facts, discarded = run_concurrently(
            spark,
            partial(
                update_facts,
                change,
                reduce(
                    DataFrame.union, (df.select(*STATION_DAY) for df in changed_days)
                ),
                run,
            ),
            lambda: (
                None
                if readings.isEmpty()
                else change.append(DISCARDED_READINGS, find_unusable())
            ),
        )
        _validate_and_refresh(change, facts, station_changes, strict)
        refreshed = change.read_appended(
            DASHBOARD, len(old_dashboard_paths.intersection(change.paths(DASHBOARD)))
        )
        daily = {DAILY_READINGS.table.name: totals, DAILY_NOTICES.table.name: notices}
        _record_row_counts(
            change,
            ingested
            | daily
            | {
                DISCARDED_READINGS.name: discarded,
                FACTS.name: facts,
                DASHBOARD.name: refreshed,
            },
        )
        fingerprints = {
            "landed_star": _fingerprint_tables(change, *STAR_TABLES),
            "landed_dashboard": _fingerprint_tables(change, DASHBOARD),
        }
        change.note(landed_runs=run, **fingerprints)
    return change.read(DASHBOARD)


def load_landed_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run: datetime = DEFAULT_FIRST_RUN,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load the landed CSV and JSON files end to end, and return the dashboard.

    If the warehouse has no ingested files, an initial run loads those that landed before ``first_run``. All files
    are then processed, skipping names already ingested. Invalid files and records are quarantined, as are readings
    from unknown stations or outside the years 2000 to 2100. ``strict`` behaves as in ``load_warehouse``.
    """
    source = open_tables(spark, data_dir)
    store = Store(spark, warehouse_dir)
    if not store.current().has(landed.INGESTED_FILES):
        load_new_files(
            store,
            source,
            source.landed_files.filter(
                F.col("recu_le") < timestamp_ntz_literal(first_run)
            ),
            strict,
        )
    return load_new_files(store, source, source.landed_files, strict)
