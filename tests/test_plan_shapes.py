"""Tests for the physical plan properties that keep the jobs fast on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from droughtmart.operators import joins
from droughtmart.operators.neighbours import nearest_stations
from droughtmart.plans import feeds, indicators, loads, reports, stations
from droughtmart.plans.catalogue import JOBS
from droughtmart.sizing import fits_size_limit, estimate_stored_size
from droughtmart.sources.scratch import materialise
from tests.support import assert_same_rows

ANALYSES = sorted(
    {*reports.__all__, *indicators.__all__, *feeds.__all__, *stations.__all__}
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parse_scans(plan: str, table: str) -> list[SimpleNamespace]:
    """Return the pushed filters and the columns read by each scan of a table."""
    matches = re.findall(
        rf"FileScan parquet .*/{table}\.parquet.*PushedFilters: (.*), ReadSchema: (.*)",
        plan,
    )
    return [
        SimpleNamespace(filters=filters, columns=re.findall(r"(\w+):", schema))
        for filters, schema in matches
    ]


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("droughtmart.sources.store.GATHER_ABOVE_BYTES", -1)


@pytest.mark.parametrize("name", ANALYSES)
def test_large_tables_avoid_cross_joins_broadcasts_python_udfs_and_global_windows(
    spark, small_data, nothing_is_small, name
):
    plan = get_executed_plan(JOBS[name](spark, small_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|EvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_spreads_hot_keys_across_partitions_and_matches_plain_join(
    spark, nothing_is_small, settings, how
):
    settings(
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}
    )
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(8000, numPartitions=32).selectExpr("id", key_expr)
    dimension_df = spark.range(4000).toDF("key")
    joined_df = joins.lookup_skewed(skewed_df, dimension_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(dimension_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_millions_of_keys_are_not_broadcast_despite_small_compressed_size(spark):
    keys_df = materialise(
        spark.range(8_000_000).selectExpr(
            "id div 500 AS id_station", "id % 500 AS day"
        ),
        "keys",
    )
    large_df = spark.range(10**9).selectExpr("id AS id_station", "id AS day")
    assert estimate_stored_size(keys_df) < joins.BROADCAST_LIMIT_BYTES
    assert "Broadcast" not in get_executed_plan(
        joins.lookup(large_df, keys_df, ["id_station", "day"])
    )


@pytest.mark.parametrize(
    "wide",
    [
        "array_repeat(named_struct('start', id, 'n_words', 50), 200)",
        "repeat('a', 4000)",
        "named_struct('texts', array(repeat('a', 2000), NULL, repeat('b', 2000)))",
        "map(1, binary(repeat('a', 4000)))",
    ],
)
def test_wide_rows_are_not_broadcast_despite_small_compressed_size(spark, wide):
    wide_df = materialise(
        spark.range(10_000).selectExpr("id", f"{wide} AS wide"), "wide"
    )
    assert estimate_stored_size(wide_df) < joins.BROADCAST_LIMIT_BYTES / 10
    assert "Broadcast" not in get_executed_plan(
        joins.lookup(spark.range(10**9), wide_df, "id")
    )
    assert "Broadcast" in get_executed_plan(
        joins.lookup(spark.range(10**9), wide_df.filter("id < 1000"), "id")
    )


def test_size_check_measures_computed_strings_instead_of_using_file_size(spark):
    df = materialise(spark.range(1000).selectExpr("id", "'a' AS text"), "narrow")
    assert fits_size_limit(df, 2**20) and not fits_size_limit(
        df.withColumn("text", F.repeat("text", 2000)), 2**20
    )


def test_broadcast_limit_is_configurable_per_session(spark, small_data):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, "0")
    assert "Broadcast" not in get_executed_plan(
        reports.dashboard_kpis(session, small_data)
    )


def test_coarse_grid_is_broadcast_when_combined_grids_exceed_limit(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 200_000)
    coordinates = {"latitude": "21 + id % 100 / 7", "longitude": "-1 - id div 100 / 4"}
    stations_df = spark.range(5000).selectExpr(
        "id AS id_station",
        "true AS actif",
        *(f"CAST({sql} AS DECIMAL(9, 6)) {n}" for n, sql in coordinates.items()),
    )
    decisions, is_small = [], joins._is_small

    def is_small_spy(dimension, count=None):
        decisions.append(
            (
                "grid" in dimension.columns,
                is_small(dimension),
                is_small(dimension, count),
            )
        )
        return decisions[-1][-1]

    monkeypatch.setattr(joins, "_is_small", is_small_spy)
    assert nearest_stations(stations_df).count() == 15_000
    assert decisions[0] == (True, False, True)


def test_small_dimensions_are_broadcast_without_shuffling_facts(spark, small_data):
    plan = get_executed_plan(reports.dashboard_kpis(spark, small_data))
    assert plan.count("BroadcastHashJoin") == 4
    assert "Exchange hashpartitioning" not in plan


def test_water_deficit_report_prunes_columns_and_pushes_down_date_filter(
    spark, small_data
):
    (scan,) = parse_scans(
        get_executed_plan(reports.water_deficit_by_zone(spark, small_data)),
        "fait_releves_climatiques",
    )
    assert scan.columns == ["id_temps", "id_station", "idhc_30j"]
    assert "GreaterThanOrEqual(id_temps" in scan.filters


def test_urgency_thresholds_are_pushed_down(spark, small_data):
    (scan,) = parse_scans(
        get_executed_plan(reports.urgent_alerts(spark, small_data)),
        "fait_releves_climatiques",
    )
    assert "GreaterThan(score_risque,75.00)" in scan.filters


def test_daily_feeds_are_joined_without_extra_shuffle(spark, small_data):
    assert (
        get_executed_plan(feeds.daily_rollup(spark, small_data)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job", [reports.kpi_summary, reports.integrity_report, reports.regional_kpi_rollup]
)
def test_summaries_scan_fact_table_once(spark, small_data, job):
    assert (
        len(
            parse_scans(
                get_executed_plan(job(spark, small_data)), "fait_releves_climatiques"
            )
        )
        == 1
    )


def test_load_warehouse_scans_readings_twice_even_with_large_station_dimension(
    spark, small_data, monkeypatch
):
    plans = []

    def capture_plans(action, get_df):
        def wrapper(target, *args, **kwargs):
            plans.append(get_executed_plan(get_df(target)))
            return action(target, *args, **kwargs)

        return wrapper

    is_small = joins._is_small
    monkeypatch.setattr(
        joins,
        "_is_small",
        lambda df, *args: "id_station" not in df.columns and is_small(df),
    )
    monkeypatch.setattr(
        joins, "_hot_keys", capture_plans(joins._hot_keys, lambda df: df)
    )
    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            name,
            capture_plans(getattr(DataFrameWriter, name), lambda writer: writer._df),
        )
    loads.load_warehouse(spark, small_data)
    assert len(parse_scans("\n".join(plans), "releves_meteo")) == 2
