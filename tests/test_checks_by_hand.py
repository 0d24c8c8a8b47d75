"""Test feed, station and quality jobs against hand-computed results covering thresholds, ties and nulls."""

from pytest import approx

from droughtmart.plans import feeds, loads, quality, stations
from tests.builders import day, fact, notification, reading, region, station
from tests.support import collect_tuples

NOON = "2024-01-01 12:00"


def delivered_stations(*codes: str | None, **overrides) -> list[dict]:
    return [
        {"id_ligne": n, "recu_le": NOON, "code_station": code, **overrides}
        for n, code in enumerate(codes, 1)
    ]


def test_deduplicate_readings(spark, data):
    rows = [
        reading(1, NOON, 50, recu_le=NOON),
        reading(1, NOON, hum_pct=9),
        reading(1, NOON, -3),
    ]
    rows += [
        *[reading(2, NOON)] * 2,
        reading(3, NOON),
        reading(3, NOON, 0),
        reading(None, NOON),
        reading(1, None),
    ]
    result_df = feeds.deduplicate_readings(spark, data(releves_meteo=rows))
    actual = collect_tuples(
        result_df, "st_id", "temp_c", "hum_pct", "nb_copies", "conflit"
    )
    assert sorted(actual) == [
        (1, -3, None, 3, True),
        (2, None, None, 2, False),
        (3, 0, None, 2, True),
    ]


def test_resolve_feed_keys(spark, data):
    data_dir = data(
        releves_meteo=[
            *[reading(1, NOON)] * 2,
            reading(2, "2023-12-31 23:59"),
            reading(9, NOON),
            reading(None, NOON),
        ],
        dim_station=[station(1), station(2, zone_geo="varzane")],
        dim_region=[region(5, "Varzane")],
    )
    assert sorted(collect_tuples(feeds.resolve_feed_keys(spark, data_dir))) == [
        (1, day(1), 1, "STN_VAR_001", 5, False, 2),
        (2, day(0), None, "STN_VAR_002", 1, True, 1),
        (9, day(1), 1, None, None, False, 1),
    ]


def test_alert_lookup(spark, data):
    def make_alert_notification(station_code, precipitation, precip_type, severity):
        return notification(
            station_code,
            day(1),
            precipitation,
            type_precip=precip_type,
            severity_index=severity,
        )

    rows = [
        make_alert_notification(1, 90, "Pluie", "rouge"),
        make_alert_notification(1, None, "Neige", "Jaune"),
        make_alert_notification(1, 2, "Pluie", "Jaune"),
    ]
    rows += [
        make_alert_notification(9, 2, precip_type, "Jaune")
        for precip_type in (None, "Pluie", "Grêle")
    ]
    assert sorted(
        collect_tuples(feeds.alert_lookup(spark, data(notifications=rows)))
    ) == [
        (1, day(1), 2, "Pluie", "Jaune", 7, 3),
        (9, day(1), 2, "Grêle", "Jaune", None, 3),
    ]


def test_monitor_feed(spark, data):
    rows = [
        reading(1, "2024-12-31 00:00", 60, hum_pct=100, wind_speed=0),
        reading(1, "2024-12-30 23:59:59", 60.01, hum_pct=1, wind_speed=1),
        reading(9, "2025-01-01 00:00:01"),
        reading(None, None, wind_speed=-1),
    ]
    assert collect_tuples(feeds.monitor_feed(spark, data(releves_meteo=rows))) == [
        (day(367), 4, 1, 1, 2, 2, 1, 1, 2)
    ]


def test_reconcile_feed_with_facts(spark, data):
    temperature_by_day = {2: 18, 3: 22.01, 4: 99.9, 6: 20, 7: None, 8: 20}
    data_dir = data(
        fait_releves_climatiques=[
            fact(day_number, temperature_max=20) for day_number in (1, 2, 3, 4, 5, 7)
        ],
        releves_meteo=[
            reading(1, f"{day(day_number)} 12:00", temperature)
            for day_number, temperature in temperature_by_day.items()
        ],
    )
    assert sorted(
        row[1:]
        for row in collect_tuples(feeds.reconcile_feed_with_facts(spark, data_dir))
    ) == [
        (day(2), 20, 18, 2, "conforme"),
        (day(3), 20, 22.01, -2.01, "ecart"),
        (day(4), 20, None, None, "incomparable"),
        (day(5), 20, None, None, "fait_seul"),
        (day(6), None, 20, None, "flux_seul"),
        (day(7), 20, None, None, "incomparable"),
    ]


def test_approx_temperature_quantiles(spark, data):
    rows = [
        reading(1, NOON, temperature)
        for temperature in [-50] * 20
        + [21] * 160
        + [40] * 15
        + [60] * 5
        + [60.01, None]
    ]
    result_df = feeds.approx_temperature_quantiles(
        spark, data(releves_meteo=[*rows, reading(9, NOON, 1)])
    )
    assert collect_tuples(result_df) == [("Varzane", 2024, 1, 200, -50, 21, 40, 60)]


def test_zone_from_code(spark, data):
    data_dir = data(
        stations_livrees=delivered_stations(
            "xZÉBVAR", "STN_ZÉB_1", "stn_var_1", None, zone_geo="Varzane"
        ),
        dim_region=[region(1, "Varzane"), region(2, "Zébrouk"), region(3, "Oued")],
    )
    assert sorted(collect_tuples(stations.zone_from_code(spark, data_dir))) == [
        (1, 1, "Varzane", False, True),
        (2, 2, "Zébrouk", False, False),
        (3, 3, "Oued", True, False),
        (4, 3, "Oued", True, False),
    ]


def test_number_new_stations(spark, data):
    data_dir = data(
        dim_station=[station(998), station(2, code_station="stn_var_5000")],
        dim_region=[region(2, "Varbel"), region(1, "Varzane"), region(3, "Zébrouk")],
    )
    actual = sorted(
        collect_tuples(stations.number_new_stations(spark, data_dir)),
        key=lambda row: row[-1],
    )
    assert [row[-1] for row in actual] == [1, 2, 3, *range(999, 1005)]
    assert actual[::3] == [
        ("STN_ZÉB_001", "Station Zébrouk 1", "Zébrouk", 1),
        ("STN_VAR_999", "Station Varzane 999", "Varzane", 999),
        ("STN_VAR_1002", "Station Varbel 1002", "Varbel", 1002),
    ]


def test_verify_notifications(spark, data):
    reported = [
        (0, "Aucune", "RAS"),
        (15, "Pluie", "RAS"),
        (15.01, "Pluie", "RAS"),
        (50, None, "Orange"),
    ]
    reported += [(60, "Grêle", "RAS"), (-1, None, None), (None, None, None)]
    rows = [
        notification(
            None, None, precipitation, type_precip=precip_type, severity_index=severity
        )
        for precipitation, precip_type, severity in reported
    ]
    assert sorted(
        row[2:]
        for row in collect_tuples(
            quality.verify_notifications(spark, data(notifications=rows))
        )
    ) == [
        (15.01, "Pluie", "RAS", "Pluie", "Jaune"),
        (50, None, "Orange", "Pluie", "Orange"),
    ]


def test_check_unique_keys(spark, data):
    data_dir = data(
        fait_releves_climatiques=[fact(3), fact(3, id_region=9), fact(3, 2)],
        dim_station=[station(1), station(2, nom_station="Station 1")],
        stations_livrees=delivered_stations("A", "A", "a", None, None),
    )
    assert sorted(collect_tuples(quality.check_unique_keys(spark, data_dir))) == [
        ("dashboard", "2024-01-03|Station 1", 2),
        ("delivered_code", "A", 2),
        ("station_day", "1|3", 2),
        ("station_name", "Station 1", 2),
    ]


def test_check_reference_complete(spark, data):
    unmatched_stations = [
        station(station_id, zone_geo="Varzane ", actif=None) for station_id in (1, 2)
    ]
    result_df = quality.check_reference_complete(
        spark,
        data(dim_station=unmatched_stations, fait_releves_climatiques=[fact(1)] * 3),
    )
    assert sorted(collect_tuples(result_df)) == [
        ("Varzane", "sans_station", 0, 0),
        ("Varzane ", "sans_region", 2, 3),
    ]


def test_orphan_facts(spark, data):
    rows = [
        fact(366),
        fact(1, id_alerte=7),
        fact(367, 3, id_region=4, id_alerte=5, id_releve=0),
    ]
    assert sorted(
        collect_tuples(quality.orphan_facts(spark, data(fait_releves_climatiques=rows)))
    ) == [
        (0, "id_alerte", 5),
        (0, "id_region", 4),
        (0, "id_station", 3),
        (0, "id_temps", 367),
    ]


def test_missing_station_days(spark, data):
    station_rows = [
        station(1, actif=None),
        station(2, date_installation=day(4)),
        station(3, actif=False),
    ]
    data_dir = data(
        dim_station=station_rows, fait_releves_climatiques=[fact(2), fact(4), fact(999)]
    )
    result_df = quality.missing_station_days(spark, data_dir)
    assert sorted(collect_tuples(result_df)) == [
        (1, day(3), "Varzane"),
        (2, day(4), "Varzane"),
    ]


def test_estimate_missing_days(spark, data):
    # Station 3 is twice as far from station 1 as station 2 is, so it gets 1/4 the weight; 4 and 5 tie for third nearest.
    station_rows = [
        station(n, latitude=latitude, longitude=-5)
        for n, latitude in enumerate((30, 30.1, 29.8, 30.3, 29.7), 1)
    ]
    rows = [
        fact(1, station_id, temperature_max=temperature)
        for station_id, temperature in ((2, 20), (3, 30), (4, 99.9), (5, 0))
    ]
    result_df = quality.estimate_missing_days(
        spark, data(dim_station=station_rows, fait_releves_climatiques=rows)
    )
    assert collect_tuples(result_df) == [(1, day(1), 3, approx(22), None)]


def test_load_dimensions_if_empty(spark, data):
    assert sorted(
        collect_tuples(
            loads.load_dimensions_if_empty(
                spark, data(stations_livrees=delivered_stations("A", None, "B"))
            )
        )
    ) == [
        (1, "dim_region", "loaded", 1, 1),
        (1, "dim_station", "reused", 0, 2),
        (1, "dim_temps", "loaded", 366, 366),
        (2, "dim_region", "reused", 0, 1),
        (2, "dim_station", "reused", 0, 2),
        (2, "dim_temps", "reused", 0, 366),
    ]
