"""Test which rows the star schema constraints reject and which rows are published."""

import pytest

from droughtmart.errors import DataQualityError
from droughtmart.operators.keys import assign_unused_ids
from droughtmart.plans import loads
from droughtmart.schemas import AUDIT, DASHBOARD, FACTS, STATIONS
from tests.builders import calendar, fact, region, station
from tests.support import collect_tuples


def delivered_station(row_id: int, code: str | None, **overrides) -> dict:
    defaults = {
        "nom_station": "Neuve",
        "ville": "Aïn Var",
        "zone_geo": "Varzane",
        "capteur_type": "Digital",
    }
    return {
        "id_ligne": row_id,
        "recu_le": "2024-10-01 00:00",
        "code_station": code,
        **defaults,
        **overrides,
    }


def test_reports_first_violation_per_row_and_cascades_rejections_to_facts(
    spark, data, store
):
    first_day, second_day = calendar(2)
    cases_by_table = {
        "dim_temps": [
            (first_day, "stored"),
            ({**second_day, "annee": 1999}, "range"),
            ({**first_day, "id_temps": 3}, "unique"),
        ],
        "dim_region": [
            (region(0, "Varzane", superficie_ha=0), "range"),
            (region(1, "Varzane"), "stored"),
            (region(2, "Varzane"), "unique"),
        ],
        "dim_station": [
            (station(1), "stored"),
            (station(2, altitude=5001, capteur_type="digital"), "range"),
            (station(3, code_station="stn var 1"), "unique"),
        ],
        "stations_livrees": [
            (delivered_station(0, " stn-var-1 "), "unique"),
            (delivered_station(1, "stn var " + "0" * 20 + "2"), "stored"),
            (delivered_station(2, "STN_VAR_002"), "unique"),
            (delivered_station(3, None, ville="v" * 51), "required"),
            (delivered_station(4, "no code"), "stored"),
        ],
        "fait_releves_climatiques": [
            (fact(1, temperature_max=60, id_alerte=7), "stored"),
            (fact(1), "stored"),
            (fact(1, source_donnee="s" * 31, score_risque=101), "length"),
            (fact(1, temperature_min=61, temperature_max=20), "range"),
            (fact(9, qualite_donnee="q" * 21), "label"),
            (fact(9, temperature_moy=5, temperature_min=6), "order"),
            *(
                (row, "reference")
                for row in (fact(2), fact(1, 2), fact(1, 4), fact(1, id_alerte=8))
            ),
        ],
    }
    data_dir = data(
        **{name: [row for row, _ in cases] for name, cases in cases_by_table.items()}
    )
    expected = [
        (name, next(iter(row.values())), status)
        for name, cases in cases_by_table.items()
        for row, status in cases
    ]
    outcomes_df = loads.load_star_constrained(spark, data_dir, store.folder.root)
    assert sorted(collect_tuples(outcomes_df)) == sorted(
        [*expected, ("dim_alerte", 7, "stored")]
    )
    stations = collect_tuples(
        store.read(STATIONS), "id_station", "code_station", "actif"
    )
    assert sorted(stations) == [
        (1, "STN_VAR_001", True),
        (5, "STN_VAR_002", True),
        (6, "no code", True),
    ]
    rejected = [
        (name, str(row_id), status)
        for name, row_id, status in expected
        if status != "stored"
    ]
    assert sorted(
        collect_tuples(store.read(AUDIT), "table_name", "row_key", "rule")
    ) == sorted(rejected)
    assert store.read(DASHBOARD).count() == 2


def test_strict_load_fails_on_rejected_row_and_preserves_previous_version(
    spark, data, store
):
    warehouse_dir = store.folder.root
    loads.load_star_constrained(
        spark,
        data(fait_releves_climatiques=[fact(1, score_risque=5)]),
        warehouse_dir,
        strict=True,
    )
    published_version = store.current().number
    for invalid_input in (
        {"fait_releves_climatiques": [fact(1, 9)]},
        {"stations_livrees": [delivered_station(1, "STN_VAR_001")]},
    ):
        with pytest.raises(DataQualityError, match=next(iter(invalid_input))):
            loads.load_star_constrained(
                spark, data(**invalid_input), warehouse_dir, strict=True
            )
    assert store.current().number == published_version
    assert collect_tuples(store.read(FACTS), "score_risque") == [(5,)]


def test_new_ids_do_not_overflow_when_max_bigint_is_in_use(spark):
    existing_ids = {1, 2**63 - 4, 2**63 - 1}
    existing_ids_df = spark.createDataFrame(
        [(value,) for value in existing_ids], "id_station bigint"
    )
    new_ids = {
        row.id_station
        for row in assign_unused_ids(
            spark.range(3), "id", existing_ids_df, "id_station"
        ).collect()
    }
    assert len(new_ids - existing_ids) == 3
