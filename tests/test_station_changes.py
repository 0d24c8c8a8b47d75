"""Tests for propagating dimension changes to the fact table and the dashboard."""

import pytest

from droughtmart.operators.stations import REJECTED_STATIONS
from droughtmart.plans import loads, reports
from droughtmart.plans.loads.stations import MERGED_STATIONS, copy_star_if_empty
from droughtmart.schemas import AUDIT, DASHBOARD, FACTS, STATIONS
from droughtmart.sources.filesystem import Folder
from droughtmart.sources.tables import open_tables
from tests.awkward import calendar_row
from tests.builders import calendar, day, fact, region, station
from tests.support import assert_same_rows, collect_tuples


def delivered_station(line_id: int, station_id: int, week: int, **overrides) -> dict:
    attributes = {
        name: value
        for name, value in station(station_id).items()
        if name not in ("id_station", "actif")
    }
    return {
        **attributes,
        "id_ligne": line_id,
        "recu_le": f"2024-10-{7 * week:02d} 04:00",
        **overrides,
    }


def parse_partition_months(paths) -> list[int]:
    return sorted({int(path.rpartition("=")[2]) for path in paths})


@pytest.mark.parametrize(
    ("changes", "rewritten"),
    [
        ({"dim_station": [station(1), station(2, nom_station="Renommée")]}, [2, 3]),
        ({"dim_station": [station(1, altitude=900), station(2)]}, []),
        ({"dim_station": [station(1), station(3)]}, [2, 3, 4]),
        (
            {
                "dim_alerte": [],
                "dim_temps": [*calendar()[1:], calendar_row(1, day(366 + 150))],
            },
            [1, 3, 5],
        ),
        ({"dim_region": [region(1, "Varzane")]}, [1, 2, 3]),
    ],
)
def test_incremental_refresh_rewrites_only_affected_month_partitions(
    spark, data, store, changes, rewritten
):
    facts = [
        fact(1, 1),
        fact(40, 1),
        fact(41, 2),
        fact(70, 2, id_alerte=7),
        fact(100, 3),
        fact(200, 2, id_region=9),
    ]
    loads.refresh_dashboard(
        spark, data(fait_releves_climatiques=facts), store.folder.root
    )
    paths_before = set(store.current().paths(DASHBOARD))
    updated_dir = data(fait_releves_climatiques=facts, **changes)
    loads.refresh_dashboard_incremental(spark, updated_dir, store.folder.root)
    assert_same_rows(store.read(DASHBOARD), reports.dashboard_kpis(spark, updated_dir))
    assert (
        parse_partition_months(paths_before ^ set(store.current().paths(DASHBOARD)))
        == rewritten
    )


def test_station_changes_propagate_without_rewriting_facts_or_unaffected_partitions(
    spark, data, store
):
    delivered_rows = [
        delivered_station(1, 2, 1, ville="Tiflet"),
        delivered_station(2, 1, 1, ville=None),
        delivered_station(3, 8, 2),
        delivered_station(4, 1, 2),
    ]
    data_dir = data(
        fait_releves_climatiques=[fact(1, 1), fact(40, 2), fact(40, 2), fact(70, 3)],
        stations_livrees=delivered_rows,
    )
    copy_star_if_empty(store, open_tables(spark, data_dir))
    old_version = store.current()
    result_df = loads.propagate_station_changes(spark, data_dir, store.folder.root)
    assert sorted(
        collect_tuples(
            result_df.selectExpr(
                "day(recu_le)", "mois", "nom_station", "ville", "nb_avant", "nb_apres"
            )
        )
    ) == [
        (7, 2, "Station 2", "Aïn Var", 2, 0),
        (7, 2, "Station 2", "Tiflet", 0, 2),
        (14, 3, "Station 8", "Aïn Var", 0, 1),
    ]
    new_version = store.current()
    assert new_version.paths(FACTS) == old_version.paths(FACTS)
    assert parse_partition_months(
        set(new_version.paths(DASHBOARD)) & set(old_version.paths(DASHBOARD))
    ) == [1]
    assert_same_rows(
        new_version.read(DASHBOARD), reports.dashboard_kpis(spark, store.folder.root)
    )
    assert loads.propagate_station_changes(spark, data_dir, store.folder.root).isEmpty()
    assert store.current().paths(DASHBOARD) == new_version.paths(DASHBOARD)
    assert collect_tuples(store.read(REJECTED_STATIONS), "id_ligne") == [(2,)]


def test_propagation_refreshes_dashboard_left_stale_by_earlier_upsert(
    spark, data, store
):
    data_dir = data(
        fait_releves_climatiques=[fact(1, 1)],
        stations_livrees=[delivered_station(1, 1, 1, ville="Tiflet")],
    )
    copy_star_if_empty(store, open_tables(spark, data_dir))
    loads.upsert_stations(spark, data_dir, store.folder.root)
    assert (
        loads.propagate_station_changes(spark, data_dir, store.folder.root).count() == 2
    )
    assert collect_tuples(store.read(DASHBOARD), "ville") == [("Tiflet",)]


def test_merge_duplicate_stations_is_atomic_and_idempotent(
    spark, data, store, monkeypatch
):
    stations = [
        station(1),
        station(2, nom_station="Station 1", actif=False),
        station(3, nom_station="station 1"),
    ]
    keys = [(1, 1), (1, 2), (2, 2), (2, 1), (999, 2), (200, 3), (200, 3), (200, 9)]
    facts = [fact(*key, id_releve=fact_id) for fact_id, key in enumerate(keys, start=1)]
    data_dir = data(fait_releves_climatiques=facts, dim_station=stations)
    root = store.folder.root
    copy_star_if_empty(store, open_tables(spark, data_dir))
    old_version = store.current()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        loads.merge_duplicate_stations(spark, data_dir, root)
    assert (store.read(FACTS).count(), store.read(STATIONS).count()) == (8, 3)

    merged_df = loads.merge_duplicate_stations(spark, data_dir, root)
    expected = [(2, 1, 2), (4, 1, 1), (5, 1, 2), (6, 3, 3), (7, 3, 3), (8, 9, 9)]
    assert (
        sorted(
            collect_tuples(merged_df, "id_releve", "id_station", "id_station_origine")
        )
        == expected
    )
    new_version = store.current()
    assert collect_tuples(new_version.read(MERGED_STATIONS)) == [(2, "STN_VAR_002", 1)]
    assert sorted(
        collect_tuples(new_version.read(STATIONS), "id_station", "actif")
    ) == [(1, True), (3, True)]
    assert sorted(collect_tuples(new_version.read(AUDIT), "row_key", "action")) == [
        ("1", "displaced"),
        ("3", "displaced"),
    ]
    assert_same_rows(new_version.read(DASHBOARD), reports.dashboard_kpis(spark, root))
    assert [
        len(set(new_version.paths(table)) & set(old_version.paths(table)))
        for table in (FACTS, DASHBOARD)
    ] == [1, 1]
    assert loads.merge_duplicate_stations(spark, data_dir, root).count() == 6
    assert store.current().number == new_version.number
