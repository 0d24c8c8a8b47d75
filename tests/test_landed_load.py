"""End-to-end tests for incremental loads from landed files to the dashboard. All files are synthetic."""

import json
from datetime import date

import pytest

from droughtmart.errors import DataQualityError
from droughtmart.operators import landed
from droughtmart.operators.star import with_date
from droughtmart.operators.validation import explode_violations
from droughtmart.plans import loads
from droughtmart.plans.loads.landed import DISCARDED_READINGS, load_new_files
from droughtmart.plans.loads.upkeep import (
    MAX_IN_LIST_STATIONS,
    MONTH_END_SNAPSHOTS,
    station_pushdown_filter,
)
from droughtmart.schemas import CALENDAR, DASHBOARD, FACTS
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables
from tests.builders import day, region, station
from tests.support import assert_same_rows, collect_tuples


def readings_file(name: str, *lines: str, landed_at: str = "2025-01-05 00:00") -> dict:
    return {
        "nom_fichier": name,
        "recu_le": landed_at,
        "contenu": "\n".join([landed.READINGS_HEADER, *lines]),
    }


def rain_file(
    name: str,
    rain_by_date: dict[str, float],
    landed_at: str = "2025-01-05 00:00",
    **fields,
) -> dict:
    notifications = [
        {"date": day, "station_code": 1, "precip_mm": rain, **fields}
        for day, rain in rain_by_date.items()
    ]
    return {
        "nom_fichier": name,
        "recu_le": landed_at,
        "contenu": json.dumps(notifications),
    }


def run_once(store, data_dir: str, strict: bool = False):
    source_tables = open_tables(store.spark, data_dir)
    return load_new_files(store, source_tables, source_tables.landed_files, strict)


def test_late_notification_updates_its_day_and_subsequent_dry_day_counts(
    spark, data, store
):
    days = ["2025-01-01", "2025-01-02", "2025-01-03"]
    invalid_lines = [
        "1999-12-31 23:59:59,1,20,,",
        "2101-01-01 00:00:00,1,20,,",
        "2025-01-09 12:00:00,9,20,,",
        "broken",
    ]
    files = [
        readings_file(
            "a.csv", *(f"{day} 12:00:00,1,20,50,4" for day in days), *invalid_lines
        ),
        rain_file("a.json", dict.fromkeys(days, 0)),
        rain_file(
            "b.json",
            {days[1]: 20},
            "2025-03-01 00:00",
            type_precip="Pluie",
            severity_index="Jaune",
        ),
        readings_file("a.txt", "2025-01-01 12:00:00,1,45,50,4"),
    ]
    dashboard_df = loads.load_landed_files(
        spark, data(fichiers_sources=files), store.folder.root
    )
    scores = collect_tuples(
        dashboard_df.orderBy("date_complete"), "score_risque", "code_couleur"
    )
    assert scores == [(8.7, None), (0, "YELLOW"), (8.7, None)]
    assert collect_tuples(
        store.read(FACTS).orderBy("id_temps"), "jours_sans_pluie"
    ) == [(1,), (0,), (1,)]
    assert sorted(collect_tuples(store.read(CALENDAR), "date_complete")) == [
        (date.fromisoformat(day),) for day in days
    ]
    violations = collect_tuples(
        explode_violations(store.read(DISCARDED_READINGS), "nom_fichier"),
        "nom_fichier",
        "rule",
    )
    assert sorted(violations) == [
        ("a.csv", "range"),
        ("a.csv", "range"),
        ("a.csv", "reference"),
    ]
    assert collect_tuples(store.read(landed.REJECTED_READING_LINES), "texte") == [
        ("broken",)
    ]
    row_counts = store.current().notes["rows_written"]
    assert (
        row_counts["fichiers_ingeres"],
        row_counts["releves_recus"],
        row_counts["notifications_recues"],
    ) == (1, 0, 1)


def test_files_are_deduplicated_by_name_and_failed_run_ingests_nothing(
    spark, data, store
):
    cool_reading = "2025-01-01 06:00:00,1,10,,"
    hot_reading = "2025-01-01 14:00:00,1,40,,"
    loads.ingest_readings_csv(
        spark,
        data(fichiers_sources=[readings_file("a.csv", cool_reading)]),
        store.folder.root,
    )
    files = [readings_file(name, hot_reading) for name in ("a.csv", "b.csv", "c.csv")]
    with pytest.raises(DataQualityError):
        run_once(store, data(fichiers_sources=files, dim_region=[]), strict=True)
    assert collect_tuples(store.read(landed.INGESTED_FILES), "nom_fichier") == [
        ("a.csv",)
    ]
    data_dir = data(fichiers_sources=files)
    for _ in range(2):
        assert collect_tuples(run_once(store, data_dir), "temperature_moy") == [(30,)]
        assert store.read(landed.LANDED_READINGS).count() == 3


def noon_readings_file(name: str, day_numbers, *station_ids: int) -> dict:
    return readings_file(
        name,
        *(
            f"{day(n)} 12:00:00,{station_id},30,50,4"
            for n in day_numbers
            for station_id in station_ids
        ),
    )


def read_dated_facts(store):
    return with_date(store.read(FACTS), store.read(CALENDAR))


def assert_matches_full_rebuild(store, data_dir: str) -> None:
    rebuilt_store = Store(store.spark)
    for job in (
        loads.ingest_readings_csv,
        loads.ingest_notifications_json,
        loads.load_warehouse,
    ):
        job(store.spark, data_dir, rebuilt_store.folder.root)
    load_specific_cols = ("id_releve", "id_temps", "date_chargement", "date_maj")
    assert_same_rows(
        read_dated_facts(store).drop(*load_specific_cols),
        read_dated_facts(rebuilt_store).drop(*load_specific_cols),
    )
    assert_same_rows(store.read(DASHBOARD), rebuilt_store.read(DASHBOARD))


def load_and_list_written_partitions(store, data_dir: str) -> list[list[str]]:
    """Run one load and return the fact and dashboard partitions that received new files."""
    previous_snapshot = store.current()
    run_once(store, data_dir)
    new_paths = (
        set(store.current().paths(table)) - set(previous_snapshot.paths(table))
        for table in (FACTS, DASHBOARD)
    )
    return [sorted(path.rpartition("/")[2] for path in paths) for paths in new_paths]


def test_incremental_load_rewrites_only_affected_partitions_and_preserves_ids(
    data, store
):
    def load_files(*new_files: dict) -> list[list[str]]:
        files.extend(new_files)
        return load_and_list_written_partitions(store, data(fichiers_sources=files))

    def collect_ids() -> set[tuple]:
        stable_cols = (
            "id_station",
            "date_complete",
            "id_temps",
            "id_releve",
            "date_chargement",
        )
        return set(collect_tuples(read_dated_facts(store), *stable_cols))

    rain_by_date = {str(day(n)): 5 * (n == 100) for n in range(1, 181)}
    files = [
        noon_readings_file("a.csv", range(1, 181), 1, 2),
        rain_file("a.json", rain_by_date),
    ]
    load_files()
    initial_ids = collect_ids()
    assert load_files() == [[], []]
    loads.refresh_dashboard(store.spark, store.folder.root, store.folder.root)
    assert load_files()[0] == []
    late_rain_file = rain_file("b.json", {str(day(70)): 1})
    assert load_files(late_rain_file) == [
        ["bloc_temps=2", "bloc_temps=3"],
        ["mois=3", "mois=4"],
    ]
    assert store.current().notes["rows_written"][FACTS.name] == 30
    assert store.read(FACTS).filter("date_maj > date_chargement").count() == 30
    assert load_files(noon_readings_file("c.csv", [-40], 2)) == [
        ["bloc_temps=5"],
        ["mois=11"],
    ]
    assert [row[:4] for row in collect_ids() ^ initial_ids] == [(2, day(-40), 181, 361)]
    assert_matches_full_rebuild(store, data(fichiers_sources=files))


def test_dry_day_count_continues_across_outage_and_station_changes_propagate_to_facts(
    data, store
):
    dry_days = {str(day(n)): 0 for n in (1, 2, 200)}
    files = [
        noon_readings_file("a.csv", [1, 2], 1, 2, 3),
        rain_file("a.json", dry_days),
        noon_readings_file("b.csv", [200], 1),
    ]
    regions = [region(1, "Varzane"), region(2, "Oumbrel")]
    run_once(store, data(fichiers_sources=files[:2], dim_region=regions))
    stations = [station(1), station(2, zone_geo="Oumbrel"), station(3)]
    run_once(
        store, data(fichiers_sources=files, dim_region=regions, dim_station=stations)
    )
    expected = [
        (1, 1, 1, 1),
        (2, 2, 2, 0),
        (3, 1, 1, 2),
        (4, 2, 2, 0),
        (5, 3, 1, 0),
        (6, 3, 1, 0),
        (7, 1, 1, 3),
    ]
    columns = ("id_releve", "id_station", "id_region", "jours_sans_pluie")
    assert sorted(collect_tuples(store.read(FACTS), *columns)) == expected
    reduced_data_dir = data(
        fichiers_sources=files, dim_region=regions, dim_station=stations[::2]
    )
    run_once(store, reduced_data_dir)
    assert sorted(collect_tuples(store.read(FACTS), *columns)) == [
        row for row in expected if row[1] != 2
    ]
    assert_matches_full_rebuild(store, reduced_data_dir)


def test_removing_and_restoring_station_rewrites_only_its_partitions_and_preserves_ids(
    data, store
):
    def collect_facts() -> set[tuple]:
        return set(
            collect_tuples(
                read_dated_facts(store),
                "id_station",
                "date_complete",
                "id_releve",
                "jours_sans_pluie",
            )
        )

    def count_dashboard_rows_by_month() -> set[tuple]:
        return set(collect_tuples(store.read(DASHBOARD).groupBy("mois").count()))

    station_1_days = [40, 41, 200]
    dry_days_file = rain_file("a.json", {str(day(n)): 0 for n in station_1_days})
    files = [
        noon_readings_file("a.csv", range(1, 101), 2),
        noon_readings_file("b.csv", station_1_days, 1),
        dry_days_file,
    ]
    full_data_dir = data(fichiers_sources=files)
    reduced_data_dir = data(fichiers_sources=files, dim_station=[station(2)])
    run_once(store, full_data_dir)
    initial_facts = collect_facts()
    initial_month_counts = count_dashboard_rows_by_month()
    assert initial_month_counts == {(1, 31), (2, 31), (3, 31), (4, 9), (7, 1)}
    # Station 1's days have calendar IDs 40, 41 and 101, in two of the four fact partitions. July has no other station.
    affected_partitions = ["bloc_temps=1", "bloc_temps=3"]
    assert load_and_list_written_partitions(store, reduced_data_dir) == [
        affected_partitions,
        ["mois=2"],
    ]
    assert collect_facts() == {row for row in initial_facts if row[0] == 2}
    assert count_dashboard_rows_by_month() == {(1, 31), (2, 29), (3, 31), (4, 9)}
    assert load_and_list_written_partitions(store, full_data_dir) == [
        affected_partitions,
        ["mois=2", "mois=7"],
    ]
    assert (collect_facts(), count_dashboard_rows_by_month()) == (
        initial_facts,
        initial_month_counts,
    )
    assert (
        run_once(store, data(fichiers_sources=files, dim_station=[])).isEmpty()
        and not collect_facts()
    )


@pytest.mark.parametrize(
    "ids", [[], [7, 399_000], range(90_000, 90_001 + MAX_IN_LIST_STATIONS)]
)
def test_station_pushdown_filter_skips_most_non_matching_rows(
    spark, store, settings, ids
):
    settings({"spark.sql.adaptive.enabled": "false"})
    row_count = 400_000
    unsorted_df = spark.range(row_count, numPartitions=1).selectExpr(
        f"id * 7919 % {row_count} AS id_station",
        "DATE '2024-01-01' AS date_complete",
        "1 AS jours_sans_pluie",
    )
    with store.change() as transaction:
        transaction.replace(MONTH_END_SNAPSHOTS, unsorted_df)
    stations_df = spark.createDataFrame(
        [(station_id,) for station_id in ids], "id_station bigint"
    )
    filtered_df = store.read(MONTH_END_SNAPSHOTS).filter(
        station_pushdown_filter(stations_df)
    )
    assert sorted(filtered_df.toArrow()["id_station"].to_pylist()) == list(ids)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= row_count / 8
