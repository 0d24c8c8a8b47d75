"""Tests for the side outputs of the data quality jobs."""

import pytest

from droughtmart.errors import DataQualityError
from droughtmart.operators import repair
from droughtmart.operators.deliveries import TYPED_LINES, UNPARSEABLE_LINES
from droughtmart.plans import feeds, quality, stations
from droughtmart.schemas import AUDIT, FACTS
from tests.builders import calendar, dimensions, fact, delivered_fact, reading, station
from tests.support import make_df, collect_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path, store):
    """Return a function that runs a job on valid dimensions plus any given tables, publishing to the test store."""

    def run_job(job, options=None, **tables):
        data_dir = write_tables(tmp_path / "data", {**dimensions(), **tables})
        return job(spark, data_dir, store.folder.root, **(options or {}))

    return run_job


def read_audit_entries(store):
    return sorted(
        collect_tuples(
            store.read(AUDIT),
            "table_name",
            "row_key",
            "rule",
            "column_name",
            "bad_value",
            "action",
        )
    )


def test_fact_audit_passes_with_warnings_and_nulls(run, store):
    facts = [fact(1), fact(1, id_releve=0, idhc_30j=501)]
    run(quality.audit_fact_rules, {"strict": True}, fait_releves_climatiques=facts)
    assert store.current().notes == {"fact_rules_passed": True}
    assert read_audit_entries(store) == [
        ("fait_releves_climatiques", "0", "warning", "idhc_30j", "501.00", "kept")
    ]
    assert store.read(AUDIT).filter("run_id IS NULL OR logged_at IS NULL").isEmpty()


def test_strict_fact_audit_publishes_log_before_raising(run, store):
    with pytest.raises(DataQualityError):
        run(
            quality.audit_fact_rules,
            {"strict": True},
            fait_releves_climatiques=[fact(1, wind_speed_max=-0.5)],
        )
    assert store.current().notes == {"fact_rules_passed": False}
    assert collect_tuples(store.read(AUDIT), "bad_value") == [("-0.50",)]


def test_dimension_audit_detects_nulls_invalid_labels_and_duplicate_codes(run):
    violations_df = run(
        quality.audit_dimension_rules,
        dim_temps=[{**calendar(1)[0], "saison": "Été", "jour": None}],
        dim_station=[station(1), station(2, code_station="STN_VAR_001", ville=None)],
    )
    assert sorted(
        collect_tuples(violations_df, "table_name", "rule", "column_name")
    ) == [
        ("dim_station", "required", "ville"),
        ("dim_station", "unique", "code_station"),
        ("dim_temps", "label", "saison"),
        ("dim_temps", "required", "jour"),
    ]


def test_audits_append_to_one_table(run, store):
    attributes = {
        name: value
        for name, value in station(1).items()
        if name not in ("id_station", "actif")
    }
    delivered_rows = [
        {**attributes, "id_ligne": 5, "code_station": "???", "latitude": 0}
    ]
    run(quality.audit_station_rules, stations_livrees=delivered_rows)
    run(stations.standardise_codes, stations_livrees=delivered_rows)
    misclassified_fact = fact(
        1, id_releve=6, score_risque=10, niveau_stress_hydrique="Élevé"
    )
    run(quality.verify_kpis, fait_releves_climatiques=[misclassified_fact])
    run(feeds.daily_rollup, releves_meteo=[reading(None, "2024-01-01 10:00", 99.9)])
    reading_key = "|2024-01-01 10:00:00|2025-01-01 00:00:00"
    assert read_audit_entries(store) == [
        (
            "fait_releves_climatiques",
            "6",
            "mismatch",
            "niveau_stress_hydrique",
            "Élevé",
            "kept",
        ),
        ("releves_meteo", reading_key, "range", "temp_c", "99.90", "ignored"),
        ("releves_meteo", reading_key, "required", "st_id", None, "ignored"),
        ("stations_livrees", "5", "format", "code_station", "???", "kept"),
        ("stations_livrees", "5", "range", "latitude", "0.000000", "kept"),
    ]


def test_conform_types_stores_typed_rows_and_quarantines_unparseable_rows_intact(
    run, store
):
    delivered_rows = [
        delivered_fact(1, temperature_max=" 99.995 "),
        delivered_fact(2, temperature_max="1000", score_risque="12"),
    ]
    run(quality.conform_types, faits_livres=delivered_rows)
    assert store.read(TYPED_LINES).schema == TYPED_LINES.schema
    assert collect_tuples(store.read(TYPED_LINES), "id_temps", "temperature_max") == [
        (1, 100)
    ]
    assert collect_tuples(
        store.read(UNPARSEABLE_LINES), "texte.score_risque", "violations.rule"
    ) == [("12", ["overflow"])]


def test_outlier_replacements_are_stored_and_not_derived_from_other_outliers(
    run, store
):
    series = [
        (1, 50),
        (2, 10),
        (8, 14),
        (9, 77),
        (9, 99),
        (10, 88),
        (11, None),
        (30, 61),
        (999, 62),
    ]
    facts = [
        fact(day_number, temperature_max=temperature, wind_speed_max=3)
        for day_number, temperature in series
    ]
    run(quality.replace_outliers, fait_releves_climatiques=facts)
    stored_rows = collect_tuples(
        store.read(FACTS).orderBy("id_releve"), "temperature_max", "wind_speed_max"
    )
    assert stored_rows == [
        (temperature, 3) for temperature in (50, 10, 14, 77, 12, 14, None, None, 62)
    ]
    assert sorted(collect_tuples(store.read(AUDIT), "bad_value", "action")) == [
        (f"{n}.00", "replaced") for n in (61, 88, 99)
    ]


def test_imputed_facts_are_stored_with_orphans_and_outliers_unchanged(run, store):
    series = [
        (1, 1, 10),
        (2, 1, 14),
        (3, 1, 99),
        (1, 2, 20),
        (4, 1, None),
        (4, 9, None),
        (200, 1, None),
    ]
    facts = [
        fact(day_number, station_id, temperature_max=temperature)
        for day_number, station_id, temperature in series
    ]
    run(quality.impute_zone_season, fait_releves_climatiques=facts)
    stored_rows = collect_tuples(
        store.read(FACTS).orderBy("id_releve"), "temperature_max"
    )
    assert stored_rows == [
        (temperature,) for temperature in (10, 14, 99, 20, 14.67, None, None)
    ]


def test_estimate_temperatures_with_fact_file_offsets(spark):
    facts_df = make_df(spark, FACTS, [fact(1, temperature_max=5.05)])
    estimated_df = repair.estimate_temperatures(facts_df, repair.FACT_FILE_OFFSETS)
    assert collect_tuples(
        estimated_df, "temperature_moy", "temperature_min", "coherent"
    ) == [(0.1, -5, True)]
