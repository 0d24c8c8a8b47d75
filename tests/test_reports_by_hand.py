"""Tests for reports and indicators against hand-computed results, covering thresholds, ties and nulls."""

from datetime import date

from pytest import approx

from droughtmart.plans import indicators, reports
from tests.builders import calendar, day, fact, notification, region, station
from tests.support import collect_tuples

STATIONS_IN_TWO_ZONES = [station(1), station(2, zone_geo="Zébrouk")]


def facts(column: str, values: list, first_day: int = 1, **overrides) -> list[dict]:
    """Build fact rows for consecutive days, setting `column` to each of `values` in turn."""
    return [
        fact(day_number, **{column: value}, **overrides)
        for day_number, value in enumerate(values, first_day)
    ]


def test_water_deficit_by_zone(spark, data):
    rows = facts("idhc_30j", [400, 49.99, 50, 100, 100.21, None], first_day=228) + [
        fact(300, 2),
        fact(300, 9),
    ]
    result_df = reports.water_deficit_by_zone(
        spark, data(fait_releves_climatiques=rows, dim_station=STATIONS_IN_TWO_ZONES)
    )
    assert collect_tuples(result_df) == [
        ("Zébrouk", None, 0, 0, 0, 1),
        ("Varzane", 75.1, 1, 2, 1, 5),
    ]


def test_extreme_heat_by_station(spark, data):
    rows = facts("temperature_max", [40, 45, None]) + facts(
        "temperature_max", [45.01, 30.19], id_station=2
    )
    stations = [station(1), station(2, nom_station="Station 1"), station(3)]
    data_dir = data(
        fait_releves_climatiques=[*rows, fact(1, 3, temperature_max=40)],
        dim_station=stations,
    )
    (row,) = collect_tuples(reports.extreme_heat_by_station(spark, data_dir))
    assert row == ("Station 1", "Aïn Var", "Varzane", 45.01, 2, 1, 40.1)


def test_drought_by_zone(spark, data):
    rows = [
        *facts("jours_sans_pluie", [10, 20, 21, 2, None]),
        fact(1, 2),
        fact(1, 9, jours_sans_pluie=99),
    ]
    result_df = reports.drought_by_zone(
        spark, data(fait_releves_climatiques=rows, dim_station=STATIONS_IN_TWO_ZONES)
    )
    assert collect_tuples(result_df) == [
        ("Zébrouk", None, 0, 0, None),
        ("Varzane", 13.3, 2, 1, 21),
    ]


def test_kpi_summary(spark, data):
    rows = [
        fact(1, idhc_30j=100, temperature_max=40),
        fact(1, 9, idhc_30j=100.1, temperature_max=-40.1),
        fact(2),
    ]
    assert sorted(
        collect_tuples(reports.kpi_summary(spark, data(fait_releves_climatiques=rows)))
    ) == [
        ("KPI 1 - IDHC", 3, 100.1, 1),
        ("KPI 2 - Température", 3, -0.1, 0),
        ("KPI 5 - Score Risque", 3, None, 0),
    ]


def test_latest_readings(spark, data):
    rows = facts("score_risque", [24.99] * 9) + [
        fact(20, 2),
        fact(20, score_risque=25),
        fact(20, score_risque=75),
    ]
    result_df = reports.latest_readings(
        spark, data(fait_releves_climatiques=[*rows, fact(30, id_region=9)])
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, day(20), "Station 1", None, 75, "Critique", 12),
        (2, day(20), "Station 1", None, 25, "Modéré", 12),
        (3, day(20), "Station 2", None, None, "Critique", 12),
        *(
            (rank, day(13 - rank), "Station 1", None, 24.99, "Faible", 12)
            for rank in range(4, 11)
        ),
    ]


def test_alert_frequency(spark, data):
    red_alert = notification(1, day(1), severity_index="Rouge")
    rows = [red_alert, {**red_alert, "recu_le": "2025-02-02 00:00"}]
    rows += [
        notification(2, day(1), rainfall, severity_index="RAS")
        for rainfall in (0, 1, 99)
    ]
    rows += [
        notification(1, day(2), severity_index="rouge"),
        notification(1, day(2)),
        {**red_alert, "date_notif": None},
    ]
    result_df = reports.alert_frequency(spark, data(notifications=rows))
    assert sorted(collect_tuples(result_df)) == [
        ("Varzane", 2024, 1, "RAS", 3, 0.75),
        ("Varzane", 2024, 1, "Rouge", 1, 0.25),
    ]


def test_regional_kpi_rollup(spark, data):
    rows = [
        fact(1, idhc_30j=10, temperature_max=40, jours_sans_pluie=21),
        fact(1, idhc_30j=-1, temperature_max=99.9, score_risque=101),
        fact(
            2,
            id_region=2,
            idhc_30j=20,
            temperature_max=41,
            jours_sans_pluie=20,
            score_risque=50,
        ),
    ]
    data_dir = data(
        fait_releves_climatiques=rows,
        dim_region=[region(1, "Varzane"), region(2, "Zébrouk")],
    )
    assert sorted(
        row[2:] for row in collect_tuples(reports.regional_kpi_rollup(spark, data_dir))
    ) == [
        ("region", "Oumbrel", "*", 3, 1, 15, 50, 41, 1, 1),
        ("total", "*", "*", 3, 1, 15, 50, 41, 1, 1),
        ("zone", "Oumbrel", "Varzane", 2, 1, 10, None, 40, 0, 1),
        ("zone", "Oumbrel", "Zébrouk", 1, 1, 20, 50, 41, 1, 0),
    ]


def test_top_risk_stations(spark, data):
    rows = [
        fact(1, station_id, score_risque=50.04 if station_id % 2 else 49.95)
        for station_id in range(1, 13)
    ]
    rows += [
        fact(1, 12, score_risque=50.05),
        fact(2, 12, score_risque=100.01),
        fact(1, 1),
    ]
    data_dir = data(
        fait_releves_climatiques=rows,
        dim_station=[station(station_id) for station_id in range(1, 13)],
    )
    actual = collect_tuples(
        reports.top_risk_stations(spark, data_dir),
        "rang",
        "id_station",
        "score_moyen",
        "nb_jours",
    )
    assert sorted(actual) == [
        (1, 12, 50.1, 1),
        *((rank, rank, 50, 1) for rank in range(2, 11)),
    ]


def test_station_current_status(spark, data):
    rows = [
        fact(259, temperature_max=50),
        fact(259, temperature_max=40),
        fact(260),
        fact(250, 2, idhc_30j=100.01),
    ]
    data_dir = data(
        fait_releves_climatiques=rows,
        dim_station=[station(1), station(2), station(3, actif=False)],
    )
    assert sorted(collect_tuples(reports.station_current_status(spark, data_dir))) == [
        (1, date(2024, 9, 15), 0, 40, None, None, None, "SURVEILLANCE"),
        (2, date(2024, 9, 6), 9, None, 100.01, None, None, "URGENT"),
        (3, *[None] * 7),
    ]


def test_year_over_year(spark, data):
    rows = [
        fact(1, temperature_max=5),
        *facts("temperature_max", [60, 11, 60.01]),
        fact(367, precipitations_jour=0),
    ]
    data_dir = data(
        fait_releves_climatiques=[*rows, fact(368, precipitations_jour=-1)],
        dim_temps=calendar(400),
    )
    assert sorted(collect_tuples(reports.year_over_year(spark, data_dir))) == [
        (1, 2024, 1, 3, 35.5, None, None, None, None),
        (1, 2025, 1, 2, None, 0, 3, 35.5, None),
    ]


def test_weekly_area_at_risk(spark, data):
    rows = [*facts("score_risque", [76, 80]), fact(7, 2, score_risque=75), fact(8)]
    data_dir = data(
        fait_releves_climatiques=rows,
        dim_region=[region(1, "Varzane", superficie_ha=301)],
    )
    assert sorted(collect_tuples(reports.weekly_area_at_risk(spark, data_dir))) == [
        ("Varzane", day(1), 2, 1, 0.5, 150.5, None),
        ("Varzane", day(8), 1, 0, 0, 0, None),
    ]
