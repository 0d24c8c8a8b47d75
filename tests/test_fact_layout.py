"""Tests that the fact table's storage layout enables data skipping and avoids shuffles."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from droughtmart.operators import joins
from droughtmart.plans import loads, reports
from droughtmart.plans.loads.steps import fill_if_empty
from droughtmart.plans.loads.storage import DEFAULT_DAY, append_new_facts
from droughtmart.schemas import ALERTS, FACTS
from droughtmart.sources import catalog, reads
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables
from tests.builders import fact
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.fixture(scope="module")
def given(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def organised(spark, given, tmp_path_factory) -> Store:
    """Return a store with the facts for 500 stations, written in two loads."""
    store = Store(spark, str(tmp_path_factory.mktemp("organised")))
    loads.organise_fact_storage(spark, given, store.folder.root)
    with store.change() as transaction:
        fill_if_empty(transaction, ALERTS, open_tables(spark, given).alerts)
    return store


@pytest.fixture(autouse=True)
def plain_plans(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


def count_result_and_scanned_rows(df) -> tuple[int, int]:
    """Execute the query and return its row count and the number of fact rows scanned."""
    result_count = df.toArrow().num_rows
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if FACTS.name in leaf.toString()
    )
    return result_count, sum(
        scan.metrics().apply("numOutputRows").value() for scan in scans
    )


@pytest.mark.parametrize(
    ("read", "arguments", "condition"),
    [
        (reads.facts_of_station, (77,), "id_station = 77"),
        (reads.facts_on, (DEFAULT_DAY,), f"date_complete = '{DEFAULT_DAY}'"),
        (reads.facts_in_region, (1,), "id_region = 1"),
        (reads.facts_in_region, (7,), "id_region = 7"),
        (reads.facts_above, ("temperature_max", 40), "temperature_max > 40"),
        (reads.facts_above, ("temperature_max", 37.555), "temperature_max > 37.555"),
        (reads.facts_above, ("idhc_30j", 100), "idhc_30j > 100"),
        (reads.facts_above, ("idhc_30j", 180.0), "idhc_30j > 180"),
        (reads.facts_above, ("score_risque", 75), "score_risque > 75"),
    ],
)
def test_selective_read_skips_most_non_matching_rows(
    spark, given, organised, read, arguments, condition
):
    tables = open_tables(spark, given)
    dated_facts_df = tables.facts.join(tables.calendar, "id_temps", "left")
    matching_count, total_count = dated_facts_df.agg(
        F.count_if(F.expr(condition)), F.count("*")
    ).first()
    result_count, scanned_count = count_result_and_scanned_rows(
        read(organised.current(), *arguments)
    )
    assert (
        0
        < matching_count
        == result_count
        <= scanned_count
        < result_count + (total_count - result_count) / 2
    )


def test_urgent_alerts_scan_fewer_clustered_facts_for_same_result(
    spark, given, organised
):
    baseline_df, clustered_df = (
        reports.urgent_alerts(spark, data_dir)
        for data_dir in (given, organised.folder.root)
    )
    (_, before), (_, after) = count_result_and_scanned_rows(
        baseline_df
    ), count_result_and_scanned_rows(clustered_df)
    assert after < before / 3
    assert_same_rows(clustered_df, baseline_df)


def test_sort_merge_station_join_does_not_shuffle_bucketed_facts(
    spark, given, organised, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)

    def join_stations(data_dir: str):
        tables = open_tables(spark, data_dir)
        return joins.lookup_skewed(tables.facts, tables.stations, "id_station").select(
            "id_releve", "nom_station"
        )

    plan = (
        join_stations(organised.folder.root)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    facts_side, stations_side = re.split(r"FileScan .*Bucketed: true.*", plan)
    assert (
        "SortMergeJoin" in facts_side
        and "Exchange" not in facts_side
        and "Exchange" in stations_side
    )
    assert_same_rows(join_stations(organised.folder.root), join_stations(given))


def test_dashboard_shuffles_only_stations_when_too_large_to_broadcast(
    spark, organised, monkeypatch
):
    is_small = joins._is_small
    monkeypatch.setattr(
        joins,
        "_is_small",
        lambda df, *args: "id_station" not in df.columns and is_small(df),
    )
    plan = (
        reports.dashboard_kpis(spark, organised.folder.root)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_appending_facts_preserves_existing_files_and_is_idempotent(spark, data, store):
    facts = [
        fact(1),
        fact(2, date_chargement="2024-09-10 00:00"),
        fact(2, date_chargement="2024-09-11 00:00"),
    ]
    loads.organise_fact_storage(
        spark, data(fait_releves_climatiques=facts[:2]), store.folder.root
    )
    initial_files = set(store.read(FACTS).inputFiles())
    result_df = loads.organise_fact_storage(
        spark, data(fait_releves_climatiques=facts), store.folder.root, station=2
    )
    assert initial_files < set(store.read(FACTS).inputFiles())
    assert dict(collect_tuples(result_df.groupBy("lecture").count())) == {
        "region": 3,
        "all": 3,
    }


def test_compaction_skips_large_folder_and_adds_buckets_as_table_grows(
    spark, store, monkeypatch
):
    monkeypatch.setattr("droughtmart.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
    append_new_facts(
        store,
        make_df(spark, FACTS, [fact(1, station_id) for station_id in range(3000)]),
    )
    (large_folder,) = store.current().paths(FACTS)
    for day_number in (2, 3):
        append_new_facts(store, make_df(spark, FACTS, [fact(day_number)]))
    assert store.current().paths(FACTS)[:-1] == [large_folder]
    monkeypatch.setattr(catalog, "bucket_count", lambda size: 16)
    append_new_facts(store, make_df(spark, FACTS, [fact(4)]))
    assert len(store.read(FACTS).inputFiles()) == 16
    assert sorted(
        collect_tuples(reads.facts_of_station(store.current(), 1), "id_temps")
    ) == [(1,), (2,), (3,), (4,)]


def test_multi_gigabyte_fact_table_joins_stations_in_many_small_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr("droughtmart.sources.store.input_size", lambda df: 2 * 10**9)
    append_new_facts(
        store,
        make_df(spark, FACTS, [fact(1, station_id) for station_id in range(3200)]),
    )
    joined_df = joins.join_large(
        store.read(FACTS),
        spark.range(3200).toDF("id_station").repartition(2),
        "id_station",
    )
    partition_sizes = Counter(collect_tuples(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 3200 and max(partition_sizes.values()) < 3200 / 16
