"""Tests for load side outputs and load behaviour on rerun, interruption and failure."""

import json
from datetime import datetime

import pytest

from droughtmart import seeds
from droughtmart.errors import DataQualityError
from droughtmart.operators import landed
from droughtmart.operators.deliveries import REJECTED_LINES
from droughtmart.operators.facts import REJECTED_READINGS
from droughtmart.operators.keys import number_rows
from droughtmart.operators.stations import REJECTED_STATIONS
from droughtmart.operators.validation import explode_violations
from droughtmart.plans import loads, reports
from droughtmart.plans.loads.deliveries import (
    FINISHED_DELIVERIES,
    append_deliveries,
    delivery_report,
)
from droughtmart.plans.loads.feeds import DOCUMENTED_KPIS
from droughtmart.plans.loads.setup import set_up
from droughtmart.schemas import (
    ALERTS,
    AUDIT,
    CALENDAR,
    DASHBOARD,
    FACTS,
    REGIONS,
    STATIONS,
)
from droughtmart.sources.filesystem import Folder
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables
from tests.builders import (
    calendar,
    day,
    fact,
    delivered_fact,
    notification,
    reading,
    station,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that makes a job fail after writing all its files, just before it publishes."""

    def raise_connection_error(*_):
        raise ConnectionError

    def run(job, *args, **kwargs):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Folder, "rename", raise_connection_error)
            job(*args, **kwargs)

    return run


def test_setup_falls_back_to_seed_data_and_is_idempotent(spark, store):
    set_up(store)
    set_up(store)
    assert store.current().number == 1
    assert collect_tuples(
        store.read(REGIONS).filter("id_region = 3"), "zone_geo", "superficie_ha"
    ) == [("Souss-Massa", 700_000)]
    assert store.read(ALERTS).count() == 5
    assert collect_tuples(seeds.stations(spark), "actif") == [(True,)] * 3


def test_new_star_schema_has_empty_dashboard_and_alert_views(spark, data):
    loads.create_star(spark, data())
    assert (
        len(spark.table("mv_dashboard_kpis").columns),
        spark.table("mv_dashboard_kpis").count(),
    ) == (22, 0)
    assert (
        len(spark.table("v_alertes_urgentes").columns),
        spark.table("v_alertes_urgentes").count(),
    ) == (11, 0)


def test_views_reflect_only_loads_into_their_own_warehouse(
    spark, small_data, data, store
):
    loads.create_star(spark, small_data, store.folder.root)
    count = loads.load_warehouse(
        spark, small_data, f"file://{store.folder.root}/"
    ).count()
    loads.load_warehouse(spark, data())
    views = ("v_alertes_urgentes", "mv_dashboard_kpis", "fait_releves_climatiques")
    assert count > 0 and [spark.table(name).count() for name in views] == [count] * 3
    assert (
        spark.table("v_alertes_urgentes").collect()
        == reports.alert_priorities(spark, store.folder.root).collect()
    )


def test_extended_calendar_preserves_existing_ids_and_is_complete(spark, data, store):
    data_dir = data()
    loads.extend_calendar(spark, data_dir, store.folder.root)
    assert loads.extend_calendar(spark, data_dir, store.folder.root).isEmpty()
    assert store.read(CALENDAR).count() == 36_890
    assert_same_rows(
        store.read(CALENDAR).filter("annee = 2024"),
        open_tables(spark, data_dir).calendar,
    )


def test_calendar_with_duplicate_date_is_not_published(spark, data, store):
    data_dir = data(dim_temps=[*calendar(1), {**calendar(1)[0], "id_temps": 9}])
    with pytest.raises(DataQualityError, match="date_complete = 2024-01-01"):
        loads.extend_calendar(spark, data_dir, store.folder.root)
    assert store.current().number == 0


def test_warehouse_load_writes_all_tables_atomically_and_can_be_rerun(
    spark, data, store, crashing
):
    readings = [
        reading(1, "2024-03-01 10:00", 30),
        reading(1, "2024-03-04 10:00", 41),
        reading(2, "2024-03-04 10:00"),
    ]
    readings += [
        reading(9, "2024-03-05 10:00", 20),
        reading(1, None, 20),
        reading(None, "2024-03-01 10:00", 20),
    ]
    notifications = [
        notification(1, "2024-03-01", 20, type_precip="Pluie", severity_index="Jaune"),
        notification(1, "2024-03-04", 0),
    ]
    data_dir = data(releves_meteo=readings, notifications=notifications)
    root = store.folder.root
    loads.load_warehouse(spark, data_dir, root)
    initial_facts = store.read(FACTS).orderBy("id_releve")
    assert collect_tuples(initial_facts, "id_releve", "id_temps", "id_alerte") == [
        (1, 1, 7),
        (4, 4, None),
        (8, 4, None),
    ]
    assert initial_facts.filter("date_chargement IS NULL OR date_maj IS NULL").isEmpty()
    assert sorted(
        collect_tuples(
            explode_violations(store.read(REJECTED_READINGS)), "rule", "column_name"
        )
    ) == [
        ("reference", "st_id"),
        ("required", "horodatage"),
        ("required", "st_id"),
    ]
    notes = store.current().notes
    assert (
        notes["integrity"]["integre"]
        and notes["statistics"].items() >= {"dates": 2, "releves": 3}.items()
    )
    assert store.read(DASHBOARD).count() == 3
    assert collect_tuples(reports.urgent_alerts(spark, root), "temperature_max") == [
        (41,)
    ]

    other_data_dir = data(
        releves_meteo=readings[:1],
        dim_station=[station(1)],
        dim_region=[],
        dim_alerte=[],
    )
    crashing(loads.load_warehouse, spark, other_data_dir, root)
    assert_same_rows(store.read(FACTS), initial_facts)
    loads.load_warehouse(spark, other_data_dir, root)
    assert [
        store.read(table).count()
        for table in (FACTS, DASHBOARD, CALENDAR, STATIONS, REGIONS, ALERTS)
    ] == [1] * 6
    loads.load_warehouse(spark, data_dir, root)
    assert_same_rows(
        *(
            facts.drop("date_chargement", "date_maj")
            for facts in (store.read(FACTS), initial_facts)
        )
    )


def test_warehouse_load_accepts_any_station_id_and_stores_only_dates_with_facts(
    spark, data, store
):
    readings = [
        reading(2**62, "2024-03-01 10:00", 30),
        reading(-(2**62), "1999-12-31 10:00", 5),
    ]
    stations = [
        station(2**62, code_station="STN_VAR_001"),
        station(-(2**62), code_station="STN_VAR_002"),
    ]
    data_dir = data(
        releves_meteo=[*readings, reading(9, "1900-01-01 10:00", 5)],
        dim_station=stations,
    )
    loads.load_warehouse(spark, data_dir, store.folder.root)
    assert sorted(collect_tuples(store.read(FACTS), "id_releve", "id_station")) == [
        (1, -(2**62)),
        (2 * 8828, 2**62),
    ]
    assert sorted(collect_tuples(store.read(CALENDAR), "id_temps", "annee")) == [
        (1, 1999),
        (8828, 2024),
    ]
    assert collect_tuples(
        store.read(AUDIT), "table_name", "column_name", "bad_value"
    ) == [("dim_temps", "annee", "1999")]
    with pytest.raises(DataQualityError, match="annee = 1999"):
        loads.load_warehouse(spark, data_dir, strict=True)


def test_reports_on_recent_days_prune_older_partitions(spark, data, store):
    readings = [reading(1, f"2024-{month:02d}-10 10:00", 30) for month in range(1, 10)]
    loads.load_warehouse(spark, data(releves_meteo=readings), store.folder.root)
    for report in (reports.recent_dashboard, reports.water_deficit_by_zone):
        result = report(spark, store.folder.root)
        assert (
            result.count()
            == len([file for file in result.inputFiles() if FACTS.name in file])
            == 1
        )


def test_strict_warehouse_load_fails_when_default_region_is_missing(spark, data, store):
    data_dir = data(releves_meteo=[reading(1, "2024-03-01 10:00", 30)], dim_region=[])
    with pytest.raises(DataQualityError, match="'erreurs_region': 1"):
        loads.load_warehouse(spark, data_dir, store.folder.root, strict=True)
    assert store.current().number == 0


def test_documented_kpis_load_overwrites_table_and_warns_above_500_mm(
    spark, data, store
):
    data_dir = data(
        releves_meteo=[reading(1, f"{day(day_num)} 12:00", 30) for day_num in (5, 6)],
        notifications=[notification(1, day(day_num), 0) for day_num in range(1, 7)],
        et0_journalier=[
            {"id_station": 1, "date_et0": day(day_num), "et0_mm": 100}
            for day_num in range(1, 7)
        ],
    )
    for _ in range(2):
        loads.load_documented_kpis(spark, data_dir, store.folder.root)
    assert sorted(collect_tuples(store.read(DOCUMENTED_KPIS), "idhc_30j")) == [
        (500,),
        (600,),
    ]
    assert (
        collect_tuples(store.read(AUDIT), "row_key", "rule", "bad_value")
        == [("1|2024-01-06", "warning", "600.00")] * 2
    )
    assert store.read(AUDIT).select("run_id").distinct().count() == 2


def test_dashboard_publish_audits_dropped_duplicates_and_is_atomic(
    spark, data, store, crashing
):
    root = store.folder.root
    previous_dashboard = loads.refresh_dashboard(
        spark, data(fait_releves_climatiques=[fact(99, idhc_30j=1)]), root
    )
    facts = [
        fact(1, 1, idhc_30j=2),
        fact(1, 2, idhc_30j=3),
        fact(1, 2, idhc_30j=4, id_region=9),
    ]
    duplicates_dir = data(
        fait_releves_climatiques=facts,
        dim_station=[station(1), station(2, nom_station="Station 1")],
    )
    crashing(loads.publish_dashboard_concurrent, spark, duplicates_dir, root)
    assert collect_tuples(store.read(DASHBOARD), "idhc_30j") == [(1,)]
    assert collect_tuples(
        loads.publish_dashboard_concurrent(spark, duplicates_dir, root), "idhc_30j"
    ) == [(3,)]
    assert collect_tuples(previous_dashboard, "idhc_30j") == [(1,)]
    assert collect_tuples(store.read(AUDIT), "row_key", "bad_value", "action") == [
        (str(facts[0]["id_releve"]), "2024-01-01|Station 1", "displaced")
    ]


def test_incremental_refresh_rewrites_only_affected_partitions_and_matches_full_refresh(
    spark, data, store
):
    old_facts = [fact(1), fact(40, date_chargement="2024-09-09 23:59:59")]
    new_facts = [
        fact(41, date_chargement="2024-09-10 00:00"),
        fact(250, date_chargement="2024-09-11 00:00"),
    ]
    orphan = fact(2, 9, date_chargement="2024-09-11 00:00")
    root = store.folder.root
    data_dir = data(fait_releves_climatiques=[*old_facts, *new_facts, orphan])
    files_before = set(
        loads.refresh_dashboard(
            spark, data(fait_releves_climatiques=old_facts), root
        ).inputFiles()
    )
    for _ in range(2):
        loads.refresh_dashboard_incremental(spark, data_dir, root)
        assert_same_rows(store.read(DASHBOARD), reports.dashboard_kpis(spark, data_dir))
    (unchanged_file,) = files_before & set(store.read(DASHBOARD).inputFiles())
    assert "mois=1/" in unchanged_file


def test_incremental_refresh_can_include_corrections(spark, data):
    facts = [
        fact(day_num, idhc_30j=1, date_chargement="2024-03-01 00:00")
        for day_num in (1, 40)
    ]
    data_dir = data(
        fait_releves_climatiques=facts,
        faits_livres=[delivered_fact(40, idhc_30j="120")],
    )
    loads.refresh_dashboard(spark, data_dir, data_dir)
    loads.upsert_facts(spark, data_dir, data_dir)
    report = loads.refresh_dashboard_incremental(
        spark, data_dir, data_dir, corrections=True
    )
    assert sorted(collect_tuples(report, "mois", "reecrit")) == [(1, False), (2, True)]
    assert_same_rows(
        Store(spark, data_dir).read(DASHBOARD), reports.dashboard_kpis(spark, data_dir)
    )


@pytest.fixture
def three_deliveries(spark, data):
    lines = [
        delivered_fact(1, recu_le="2024-10-04 05:00", precipitations_jour="4"),
        delivered_fact(1, recu_le="2024-10-02 05:00", precipitations_jour="1"),
        delivered_fact(1, recu_le="2024-10-03 05:00", precipitations_jour="2"),
        delivered_fact(
            2, recu_le="2024-10-03 05:00", precipitations_jour="2,5", id_region=9
        ),
    ]
    return open_tables(spark, data(faits_livres=lines))


def test_append_resumes_after_stop_or_crash_and_stores_each_line_exactly_once(
    store, three_deliveries, crashing
):
    assert append_deliveries(store, three_deliveries, stop_after=1) == 1
    assert collect_tuples(store.read(FINISHED_DELIVERIES), "recu_le") == [
        (datetime(2024, 10, 2, 5),)
    ]
    crashing(append_deliveries, store, three_deliveries)
    assert append_deliveries(store, three_deliveries) == 2
    assert append_deliveries(store, three_deliveries) == 0
    report = delivery_report(store.current()).orderBy("recu_le")
    assert collect_tuples(report, "nb_charges", "nb_rejets", "pluie_totale") == [
        (1, 0, 1),
        (1, 1, 2),
        (1, 0, 4),
    ]
    assert sorted(
        collect_tuples(store.read(FACTS), "id_releve", "precipitations_jour")
    ) == [(1, 1), (2, 2), (3, 4)]
    assert collect_tuples(
        store.read(REJECTED_LINES), "texte.precipitations_jour", "violations.rule"
    ) == [("2,5", ["format", "reference"])]


def test_crash_mid_backlog_leaves_only_earlier_deliveries_committed(
    store, three_deliveries, monkeypatch
):
    def fail_after_two_commits(*args):
        if store.current().number == 2:
            raise ConnectionError
        create_text(*args)

    create_text = Folder.create_text
    monkeypatch.setattr(Folder, "create_text", fail_after_two_commits)
    with pytest.raises(ConnectionError):
        append_deliveries(store, three_deliveries)
    report = delivery_report(store.current()).orderBy("recu_le")
    assert collect_tuples(report) == [
        (datetime(2024, 10, 2, 5), 1, 0, 1),
        (datetime(2024, 10, 3, 5), 1, 1, 2),
    ]
    assert store.read(FACTS).count() == 2


def test_strict_append_stops_at_first_delivery_with_invalid_line(
    store, three_deliveries
):
    with pytest.raises(DataQualityError, match="2024-10-03"):
        append_deliveries(store, three_deliveries, strict=True)
    assert collect_tuples(delivery_report(store.current())) == [
        (datetime(2024, 10, 2, 5), 1, 0, 1)
    ]
    assert store.read(FACTS).count() == 1


def test_fact_upsert_is_idempotent_and_atomic(spark, data, store, crashing):
    facts = [
        fact(1, idhc_30j=1),
        fact(1, idhc_30j=2, id_alerte=7, score_risque=5),
        fact(300, idhc_30j=3),
    ]
    lines = [
        delivered_fact(1, idhc_30j="8"),
        delivered_fact(1, idhc_30j="9"),
        delivered_fact(1, idhc_30j="-1"),
        delivered_fact(2, idhc_30j="4"),
    ]
    root = store.folder.root
    data_dir = data(fait_releves_climatiques=facts, faits_livres=lines)
    merged = loads.upsert_facts(spark, data_dir, root).orderBy("id_temps")
    assert collect_tuples(
        merged, "idhc_30j", "id_alerte", "score_risque", "action"
    ) == [
        (9, 7, None, "updated"),
        (4, None, None, "inserted"),
        (3, None, None, "kept"),
    ]
    files_before = set(store.read(FACTS).inputFiles())
    crashing(loads.upsert_facts, spark, data(faits_livres=[delivered_fact(300)]), root)
    loads.upsert_facts(spark, data_dir, root)
    assert_same_rows(store.read(FACTS), merged.drop("action"))
    assert len(files_before & set(store.read(FACTS).inputFiles())) == 1
    assert collect_tuples(explode_violations(store.read(REJECTED_LINES))) == [
        ("range", "idhc_30j", "-1.00")
    ]


def test_station_upsert_is_idempotent(spark, data, store):
    def make_delivered_station(line_id, code, **overrides):
        attributes = {
            name: value
            for name, value in station(0).items()
            if name not in ("id_station", "actif")
        }
        return {
            **attributes,
            "id_ligne": line_id,
            "recu_le": "2024-10-01 04:00",
            "code_station": code,
            **overrides,
        }

    lines = [
        make_delivered_station(1, "stn zéb 1"),
        make_delivered_station(2, "STN-ZOU-1"),
        make_delivered_station(3, "stn_var_2"),
    ]
    lines.append(make_delivered_station(4, "stn var 1", ville=None))
    root = store.folder.root
    data_dir = data(stations_livrees=lines)
    merged = loads.upsert_stations(spark, data_dir, root)
    assert sorted(collect_tuples(merged, "id_station", "code_station", "action")) == [
        (1, "STN_VAR_001", "kept"),
        (2, "STN_VAR_002", "updated"),
        (3, "STN_ZOU_001", "inserted"),
        (4, "STN_ZÉB_001", "inserted"),
    ]
    loads.upsert_stations(spark, data_dir, root)
    assert_same_rows(store.read(STATIONS), merged.drop("action"))
    assert collect_tuples(
        explode_violations(store.read(REJECTED_STATIONS), "code_station")
    ) == [("stn var 1", "required", "ville", None)]


def test_rows_are_numbered_in_order_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = number_rows(
        spark.range(1000).selectExpr("id * 7 % 1000 AS key"), "key", "number"
    )
    assert sorted(collect_tuples(numbered)) == [(key, key + 1) for key in range(1000)]


def test_csv_load_repairs_values_audits_violations_and_reconciles_line_counts(
    spark, data, store
):
    lines = [
        delivered_fact(1, temperature_max="55"),
        delivered_fact(1, temperature_max="10"),
        delivered_fact(2, temperature_max="14", flag_alerte_temperature="True"),
        delivered_fact(3, temperature_max="99"),
        delivered_fact(4),
        delivered_fact(1, 2, temperature_max="20", score_risque="101"),
        delivered_fact(5, temperature_max="n/d"),
    ]
    stations = [
        station(1, code_station="stn var 1"),
        station(2),
        station(3, zone_geo="Ailleurs"),
    ]
    facts = loads.load_star_from_csv(
        spark, data(faits_livres=lines, dim_station=stations), store.folder.root
    )
    assert collect_tuples(facts.orderBy("id_temps"), "temperature_max") == [
        (10,),
        (14,),
        (12,),
        (14.67,),
    ]
    assert sorted(
        collect_tuples(store.read(AUDIT), "action", "rule", "column_name")
    ) == [
        ("imputed", "missing", "temperature_max"),
        ("kept", "mismatch", "flag_alerte_temperature"),
        ("kept", "reference", "zone_geo"),
        ("rejected", "format", "temperature_max"),
        ("rejected", "range", "score_risque"),
        ("replaced", "range", "temperature_max"),
    ]
    expected_counts = {
        "read": 7,
        "rejected_on_reading": 1,
        "superseded": 1,
        "rejected_after_repair": 1,
        "stored": 4,
    }
    assert store.current().notes["lines"] == expected_counts
    assert min(collect_tuples(store.read(STATIONS), "code_station")) == ("STN_VAR_001",)
    assert store.read(DASHBOARD).count() == 4


def test_csv_load_fails_on_duplicate_station_id(spark, data, store):
    with pytest.raises(DataQualityError, match="id_station = 1"):
        loads.load_star_from_csv(
            spark, data(dim_station=[station(1), station(1)]), store.folder.root
        )
    assert store.current().number == 0


def test_strict_csv_load_fails_on_duplicate_station_code(spark, data, store):
    data_dir = data(dim_station=[station(1), station(2, code_station="stn var 1")])
    with pytest.raises(DataQualityError, match="code_station = STN_VAR_001"):
        loads.load_star_from_csv(spark, data_dir, store.folder.root, strict=True)
    assert store.current().number == 0


def landed_files(contents: dict[str, str]) -> list[dict]:
    return [
        {"nom_fichier": name, "recu_le": "2025-01-01 00:00", "contenu": text}
        for name, text in contents.items()
    ]


def test_malformed_reading_lines_and_files_are_quarantined_with_reason(
    spark, data, store
):
    # Synthetic files, deliberately malformed.
    lines = [
        landed.READINGS_HEADER,
        '"2025-01-01 10:00:00,1,2,3,4',
        "",
        '2025-01-01 10:00:00,1,"2.005",NaN,',
        "x,y",
    ]
    data_dir = data(
        fichiers_sources=landed_files(
            {"a.csv": "\r\n".join(lines), "b.csv": "st_id\n1", "c.csv": ""}
        )
    )
    accepted = loads.ingest_readings_csv(spark, data_dir, store.folder.root)
    assert collect_tuples(accepted) == [
        ("a.csv", datetime(2025, 1, 1, 10), 1, 2.01, None, None)
    ]
    assert sorted(collect_tuples(store.read(landed.REJECTED_READING_LINES))) == [
        ("a.csv", 2, "timestamp", lines[1]),
        ("a.csv", 5, "field count", "x,y"),
        ("b.csv", None, "header", "st_id\n1"),
        ("c.csv", None, "header", ""),
    ]


def test_malformed_notifications_and_files_are_quarantined_with_reason(
    spark, data, store
):
    # Synthetic files, deliberately malformed.
    valid = '{"date": "2025-01-01", "station_code": 1, "precip_mm": 1e1}'
    bad_records = ["7", valid.replace(" 1,", ' "1",'), valid.replace("1e1", '"10"')]
    bad_files = [
        valid,
        f"[{valid}",
        f"[{valid},]",
        f"[{valid}] x",
        f"[{valid},NaN]",
        f"[{valid},'a']",
        f"[{valid}],[]",
        "",
    ]
    contents = {"a.json": f"[{','.join([*bad_records, valid])}]", "none.json": "[]"}
    contents |= {f"bad-{index}.json": text for index, text in enumerate(bad_files)}
    accepted = loads.ingest_notifications_json(
        spark, data(fichiers_sources=landed_files(contents)), store.folder.root
    )
    assert collect_tuples(
        accepted, "nom_fichier", "station_code", "precip_mm", "alert_msg"
    ) == [("a.json", 1, 10, None)]
    rejected = store.read(landed.REJECTED_NOTICES).orderBy("nom_fichier", "numero")
    assert [row.motif for row in rejected.collect()] == [
        "date",
        "station_code",
        "precip_mm",
        *["not a JSON array"] * 8,
    ]


def test_landed_files_can_be_ingested_from_plain_directory(spark, tmp_path):
    (tmp_path / "fichiers_sources").mkdir()
    text = f"{landed.READINGS_HEADER}\n2025-01-01 10:00:00,1,2,3,4\n"
    (tmp_path / "fichiers_sources" / "jour 1.csv").write_bytes(
        text.encode("utf-8-sig") + b"\xff\n"
    )
    assert collect_tuples(
        loads.ingest_readings_csv(spark, str(tmp_path)), "nom_fichier", "wind_speed"
    ) == [("jour 1.csv", 4)]


def test_notification_must_be_json_object_and_precipitation_is_rounded_once(
    spark, data
):
    # Synthetic records; the last has a duplicate key.
    precise_record = (
        '{"date": "2025-01-01", "station_code": 1, "precip_mm": 1.00499999999999999999}'
    )
    records = [
        json.dumps(precise_record),
        precise_record,
        precise_record.replace("499999999999999999", "5"),
        '{"date": 1, "date": 2}',
    ]
    data_dir = data(fichiers_sources=landed_files({"a.json": f"[{','.join(records)}]"}))
    assert sorted(
        collect_tuples(loads.ingest_notifications_json(spark, data_dir), "precip_mm")
    ) == [(1.0,), (1.01,)]


def test_landed_files_are_ingested_incrementally_exactly_once_and_reach_dashboard(
    spark, data, store
):
    first_batch = {
        "a.csv": f"{landed.READINGS_HEADER}\n2025-01-01 10:00:00,1,20,50,4\nbroken"
    }
    second_batch = {
        "b.csv": f"{landed.READINGS_HEADER}\n2025-01-01 14:00:00,1,41,50,4",
        "a.json": '[{"date": "2025-01-01", "station_code": 1, "precip_mm": 2.5}]',
    }
    for files in (first_batch, first_batch | second_batch):
        data_dir = data(fichiers_sources=landed_files(files))
        loads.ingest_readings_csv(spark, data_dir, store.folder.root)
        loads.ingest_notifications_json(spark, data_dir, store.folder.root)
    loads.load_warehouse(spark, data_dir, store.folder.root)
    dashboard_rows = collect_tuples(
        store.read(DASHBOARD),
        "temperature_moy",
        "statut_temperature",
        "precipitations_jour",
    )
    assert dashboard_rows == [(30.5, "Alerte", 2.5)]
    assert store.read(landed.REJECTED_READING_LINES).count() == 1
