"""Tests for indicators against hand-computed time series and published examples, and for report ordering."""

import shutil

import pyarrow.parquet as pq
import pytest

from droughtmart.operators import evapotranspiration, spells, water
from droughtmart.operators.star import station_days
from droughtmart.plans import reports
from droughtmart.schemas import CALENDAR, ET0, FACTS, STATIONS
from tests.builders import calendar, day, fact, station
from tests.support import assert_same_rows, make_df, collect_tuples


def make_station_days(spark, facts):
    return station_days(
        make_df(spark, FACTS, facts), make_df(spark, CALENDAR, calendar())
    )


def test_windows_count_calendar_days_across_gaps(spark):
    rain_by_day = {1: 0, 2: 0, 3: 20, 4: 0, 6: 0, 31: 0, 33: 0}
    superseded_fact = fact(2, precipitations_jour=99)
    days_df = make_station_days(
        spark,
        [
            superseded_fact,
            *(fact(n, precipitations_jour=rain) for n, rain in rain_by_day.items()),
        ],
    )
    et0_df = make_df(
        spark,
        ET0,
        [{"id_station": 1, "date_et0": day(n), "et0_mm": 5} for n in range(1, 40)],
    )
    deficits_df = water.rolling_deficit(
        water.with_service_et0(days_df, et0_df)
    ).orderBy("date_complete")
    assert [row.idhc_30j for row in deficits_df.collect()] == [5, 10, 0, 0, 5, 5, 20]
    dry_counts = collect_tuples(
        spells.dry_spells(days_df).orderBy("date_complete"),
        "jours_sans_pluie",
        "jours_stricts",
    )
    assert dry_counts == [(1, 1), (2, 2), (0, 0), (1, 1), (2, 1), (3, 1), (4, 1)]


def test_cumulative_deficit_is_clamped_to_bounds_at_each_step(spark):
    weather = {
        1: (300, 0),
        2: (300, 0),
        50: (0, 100),
        51: (None, 0),
        150: (0, 900),
        151: (0.01, 0),
    }
    days_df = make_station_days(
        spark, [fact(n, precipitations_jour=rain) for n, (_, rain) in weather.items()]
    )
    et0_rows = [
        {"id_station": 1, "date_et0": day(n), "et0_mm": et0}
        for n, (et0, _) in weather.items()
    ]
    deficits_df = water.bounded_cumulative_deficit(
        water.with_service_et0(days_df, make_df(spark, ET0, et0_rows))
    ).orderBy("date_complete")
    assert [deficit for (deficit,) in collect_tuples(deficits_df, "deficit")] == [
        300,
        500,
        400,
        400,
        0,
        0.01,
    ]


def test_evapotranspiration_matches_fao_example_and_lists_estimated_inputs(spark):
    # Example 18 of FAO paper 56: Uccle on 6 July, 3.88 mm.
    uccle = {
        "temperature_max": 21.5,
        "temperature_min": 12.3,
        "humidite_moyenne": 70.55,
    }
    uccle |= {"wind_speed_max": 10, "radiation_solaire": 255.44}
    overrides = [
        {},
        {"radiation_solaire": None, "humidite_moyenne": 999.9},
        {"temperature_min": 30},
        {},
    ]
    days_df = make_station_days(
        spark,
        [fact(187, n, **uccle | override) for n, override in enumerate(overrides)],
    )
    stations = [
        station(n, latitude=None if n == 3 else 50.8, altitude=100) for n in range(4)
    ]
    result_df = evapotranspiration.with_derived_et0(
        days_df, make_df(spark, STATIONS, stations), 0.748 / 3.6
    )
    assert collect_tuples(
        result_df.orderBy("id_station"), "et0_mm", "methode", "entrees_estimees"
    ) == [
        (3.88, "complète", None),
        (pytest.approx(3.88, abs=0.4), "partielle", "humidite,radiation"),
        (None, "incalculable", None),
        (None, "incalculable", None),
    ]


def test_alert_priorities_are_registered_as_view(spark, small_data):
    assert_same_rows(
        reports.alert_priorities(spark, small_data), spark.table("v_alertes_urgentes")
    )
