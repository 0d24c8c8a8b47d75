"""Tests for nearest stations and drought events against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from droughtmart.operators import joins
from droughtmart.operators.events import connected_components
from droughtmart.plans import stations
from droughtmart.plans.catalogue import expected_sql
from tests.builders import calendar, day, fact, station
from tests.support import assert_same_rows, run_sql, collect_tuples, write_tables


def test_nearest_stations_are_exact_for_clusters_duplicate_coordinates_poles_and_antimeridian(
    spark, tmp_path
):
    rng = random.Random(0)

    def generate_cluster(centre_lat, centre_lon, spread, count, active_fraction=0.8):
        for _ in range(count):
            lat, lon = (
                round(centre + rng.uniform(-spread, spread), 6)
                for centre in (centre_lat, centre_lon)
            )
            yield {
                "latitude": lat,
                "longitude": lon,
                "actif": rng.random() < active_fraction,
            }

    locations = [
        *generate_cluster(30, -8, 6, 400),
        *generate_cluster(31, -8, 0, 300),
        *generate_cluster(31, -8, 0.00002, 200),
        *generate_cluster(33, -5, 0.01, 300),
        *generate_cluster(10, 60, 0.01, 50, active_fraction=0),
        *generate_cluster(-20, 179.9, 0.1, 5),
        *generate_cluster(-20, -179.9, 0.1, 5),
        *({"latitude": 89.999, "longitude": lon} for lon in (0, 90, 180, -90)),
        {"latitude": None, "longitude": 1},
        {"latitude": 31, "longitude": -8, "actif": None},
    ]
    rng.shuffle(locations)
    data_dir = write_tables(
        tmp_path,
        {
            "dim_station": [
                station(n, **location) for n, location in enumerate(locations)
            ]
        },
    )
    assert_same_rows(
        stations.nearest_stations(spark, data_dir),
        run_sql(expected_sql(stations.nearest_stations), data_dir),
    )


def test_skewed_grid_cell_is_split_across_tasks(spark, tmp_path, monkeypatch):
    def join_spy(left, right, on, how="inner"):
        if "cell" in on:
            key_counts = [
                count for *_, count in collect_tuples(left.groupBy(on).count())
            ]
            hot_key_fractions.append(max(key_counts) / sum(key_counts))
        return original_join(left, right, on, how)

    hot_key_fractions = []
    original_join = joins.join_large
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "join_large", join_spy)
    inactive = [
        station(n, latitude=25 + n % 40 / 8, longitude=-12 + n // 40 / 8, actif=False)
        for n in range(2_000)
    ]
    active_cluster = [station(-n, latitude=31, longitude=-8) for n in range(1, 6)]
    data_dir = write_tables(tmp_path, {"dim_station": inactive + active_cluster})
    assert_same_rows(
        stations.nearest_stations(spark, data_dir),
        run_sql(expected_sql(stations.nearest_stations), data_dir),
    )
    assert max(hot_key_fractions) < 0.6


def test_station_gets_fewer_neighbours_only_when_candidates_are_exhausted(
    spark, tmp_path
):
    rows = [
        station(1, latitude=0, longitude=0),
        station(2, latitude=0, longitude=180, actif=False),
    ]
    neighbours_df = stations.nearest_stations(
        spark, write_tables(tmp_path, {"dim_station": rows})
    )
    assert collect_tuples(neighbours_df) == [(2, 1, 1, pytest.approx(math.pi * 6371))]


def events_by_flood_fill(data_dir: str) -> list[tuple]:
    critical_facts_sql = """
        SELECT date_complete, floor(5 * latitude)::INTEGER, floor(5 * longitude)::INTEGER, id_station, idhc_30j::DOUBLE
        FROM fait_releves_climatiques JOIN dim_temps USING (id_temps) JOIN dim_station USING (id_station)
        WHERE idhc_30j > 100 AND latitude IS NOT NULL AND longitude IS NOT NULL
    """
    facts_by_node = defaultdict(list)
    for row in run_sql(critical_facts_sql, data_dir).to_pylist():
        fact_date, cell_y, cell_x, station_id, deficit = row.values()
        facts_by_node[fact_date, cell_y, cell_x].append((station_id, deficit))
    events, unvisited = [], set(facts_by_node)
    for start_node in sorted(facts_by_node):
        if start_node not in unvisited:
            continue
        unvisited.remove(start_node)
        component = [start_node]
        for fact_date, cell_y, cell_x in component:
            neighbours = {
                (fact_date, cell_y + dy, cell_x + dx)
                for dy, dx in product((-1, 0, 1), repeat=2)
            }
            neighbours |= {
                (fact_date + timedelta(day_offset), cell_y, cell_x)
                for day_offset in (-1, 1)
            }
            component += neighbours & unvisited
            unvisited -= neighbours
        station_ids, deficits = zip(
            *(pair for node in component for pair in facts_by_node[node]), strict=True
        )
        events.append(
            (
                *start_node,
                max(component)[0],
                len(component),
                len(set(station_ids)),
                max(deficits),
            )
        )
    return events


def test_components_are_merged_across_negative_block_numbers(spark):
    edges_df = (
        spark.range(-70, 70)
        .selectExpr("id AS left", "id + 1 AS right", "id div 7 AS block")
        .filter("left != 30")
    )
    assert dict(collect_tuples(connected_components(edges_df))) == {
        node: -70 if node <= 30 else 31 for node in range(-70, 71)
    }
