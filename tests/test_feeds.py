"""Tests for sketch estimates against exact counts, and for time window boundaries."""

from datetime import datetime

import pytest

from droughtmart.operators import conditions, monitoring, sketches
from droughtmart.plans import feeds
from droughtmart.schemas import NOTIFICATIONS, READINGS
from tests.builders import notification, reading
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_coverage_is_exact_within_sketch_capacity(spark, request, data):
    exact_sql = """
        SELECT coalesce(month, 'total') AS periode, count(*) AS nb_releves, count(DISTINCT st_id) AS nb_stations,
            count(DISTINCT (st_id, horodatage::DATE)) AS nb_stations_jours
        FROM (SELECT *, strftime(horodatage, '%Y-%m') AS month FROM releves_meteo)
        WHERE st_id IS NOT NULL AND horodatage IS NOT NULL
        GROUP BY ROLLUP (month)
    """
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        feeds.approx_feed_coverage(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_large_feed_coverage_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-01-31' + make_dt_interval(int(id % 2)) AS horodatage"
    )
    readings_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id div 2 AS st_id", timestamp_expr
    )
    coverage, coverage_with_duplicates = (
        sorted(
            collect_tuples(
                sketches.feed_coverage(df),
                "periode",
                "nb_stations",
                "nb_stations_jours",
            )
        )
        for df in (readings_df, readings_df.union(readings_df).repartition(5))
    )
    assert coverage == coverage_with_duplicates
    assert coverage[-1] == (
        "total",
        pytest.approx(150_000, rel=0.02),
        pytest.approx(300_000, rel=0.02),
    )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    station_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1000 < 76 THEN -2 WHEN id % 1000 < 135 THEN -3 ELSE id END"
    readings_df = (
        spark.range(300_000)
        .selectExpr(f"{station_expr} AS st_id")
        .union(spark.sql("SELECT NULL"))
    )
    assert sorted(collect_tuples(sketches.find_heavy_hitter_stations(readings_df))) == [
        (-2, pytest.approx(15_200, abs=300), 300_000),
        (-1, pytest.approx(100_000, abs=300), 300_000),
    ]


def test_heavy_hitter_counts_are_exact_within_sketch_capacity(spark, medium_data):
    exact_sql = """
        SELECT st_id, count(*) AS nb_estime, (sum(count(*)) OVER ())::BIGINT AS nb_total
        FROM releves_meteo WHERE st_id IS NOT NULL GROUP BY st_id QUALIFY nb_estime > 0.045 * nb_total
    """
    assert_same_rows(
        feeds.approx_flooding_stations(spark, medium_data),
        run_sql(exact_sql, medium_data),
    )


def test_alert_window_excludes_start_and_includes_end(spark):
    wind_by_time = {
        "01 10:30": 90,
        "01 10:30:00.000001": 40,
        "01 23:00": -1,
        "02 10:30": 5,
        "02 10:30:00.000001": 80,
    }
    readings = [
        reading(1, f"2024-01-{day_time}", wind, wind_speed=wind)
        for day_time, wind in wind_by_time.items()
    ]
    alerts = [
        notification(code, None, severity_index="Rouge", recu_le="2024-01-02 10:30")
        for code in (1, 1, 2)
    ]
    result_df = conditions.conditions_at_alerts(
        make_df(spark, NOTIFICATIONS, alerts), make_df(spark, READINGS, readings)
    )
    assert collect_tuples(
        result_df.orderBy("station_code"), "nb_releves", "vent_max", "temp_c"
    ) == [(3, 40, 5), (0, None, None)]


def test_gap_of_exactly_48_hours_is_not_an_outage(spark):
    station_times = [
        (1, "01 23:00"),
        (1, "03 23:00"),
        (1, "05 23:30"),
        (2, "01 11:30"),
        (None, "20 00:00"),
    ]
    outages_df = monitoring.detect_outages(
        make_df(
            spark,
            READINGS,
            [
                reading(station_id, f"2024-01-{day_time}")
                for station_id, day_time in station_times
            ],
        )
    )
    assert sorted(collect_tuples(outages_df)) == [
        (1, datetime(2024, 1, 3, 23), datetime(2024, 1, 5, 23, 30), 48.5, False),
        (2, datetime(2024, 1, 1, 11, 30), None, 108, True),
    ]
