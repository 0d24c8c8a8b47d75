"""Tests for store transactions and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from droughtmart.errors import ConcurrentChangeError
from droughtmart.operators.exchange import STATIONS_FILE
from droughtmart.schemas import FACTS, STATIONS
from droughtmart.sources import scratch
from droughtmart.sources.store import Store, get_affected_partitions
from droughtmart.sources.tables import open_tables
from tests.builders import fact, station
from tests.support import make_df, collect_tuples, write_tables


def publish_stations(spark, store, *station_ids):
    with store.change() as txn:
        txn.replace(
            STATIONS,
            make_df(
                spark, STATIONS, [station(station_id) for station_id in station_ids]
            ),
        )


def test_writes_are_invisible_until_commit_and_existing_readers_keep_their_snapshot(
    spark, store
):
    publish_stations(spark, store, 1)
    snapshot_df = store.read(STATIONS)
    with store.change() as txn:
        txn.replace(STATIONS, make_df(spark, STATIONS, [station(2)]))
        txn.append(FACTS, make_df(spark, FACTS, [fact(1, 2)]))
        assert collect_tuples(txn.read(STATIONS), "id_station") == [(2,)]
        assert collect_tuples(store.read(STATIONS), "id_station") == [(1,)]
        assert store.read(FACTS).isEmpty()
    assert collect_tuples(
        Store(spark, store.folder.root).read(STATIONS), "id_station"
    ) == [(2,)]
    assert collect_tuples(snapshot_df, "id_station") == [(1,)]


def test_failed_transaction_commits_nothing(spark, store):
    publish_stations(spark, store, 1)
    with pytest.raises(RuntimeError), store.change() as txn:
        txn.truncate(STATIONS)
        txn.append(FACTS, make_df(spark, FACTS, [fact(1)]))
        raise RuntimeError
    assert store.read(STATIONS).count() == 1
    assert store.read(FACTS).isEmpty()


def test_stale_transaction_fails_instead_of_overwriting_concurrent_commit(spark, store):
    with pytest.raises(ConcurrentChangeError), store.change() as stale_txn:
        stale_txn.truncate(STATIONS)
        publish_stations(spark, store, 1)
    assert store.read(STATIONS).count() == 1


def test_append_matches_columns_by_name_and_defaults_only_missing_columns(spark, store):
    with store.change() as txn:
        txn.append(
            STATIONS,
            spark.sql("SELECT 'A' AS ville, 1 AS id_station, 'ignored' AS other"),
        )
        txn.append(STATIONS, spark.sql("SELECT 2 AS id_station, NULL AS actif"))
    assert store.read(STATIONS).schema == STATIONS.schema
    assert sorted(
        collect_tuples(store.read(STATIONS), "id_station", "ville", "actif")
    ) == [(1, "A", True), (2, None, None)]


def test_replace_partitions_preserves_files_of_unaffected_partitions(spark, store):
    with store.change() as txn:
        txn.replace(FACTS, make_df(spark, FACTS, [fact(1), fact(40), fact(41)]))
    files_before = set(store.read(FACTS).inputFiles())
    updates_df = make_df(spark, FACTS, [fact(42)])
    with store.change() as txn:
        txn.replace_partitions(FACTS, updates_df)
    assert sorted(collect_tuples(store.read(FACTS), "id_temps")) == [(1,), (42,)]
    assert len(files_before & set(store.read(FACTS).inputFiles())) == 1
    assert collect_tuples(
        store.current().read(FACTS, get_affected_partitions(FACTS, updates_df)),
        "id_temps",
    ) == [(42,)]
    replaced_dirs = {
        file.rpartition("/")[0]
        for file in files_before - set(store.read(FACTS).inputFiles())
    }
    assert [f"file://{folder}" for folder in store.stale_folders()] == list(
        replaced_dirs
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, store, monkeypatch):
    monkeypatch.setattr("droughtmart.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
    with store.change() as txn:
        for facts in ([fact(1), fact(40)], [fact(2), fact(41)], [fact(3)]):
            txn.append(FACTS, make_df(spark, FACTS, facts))
        paths_before = set(txn.paths(FACTS))
        txn.compact(FACTS)
    paths_after = set(store.current().paths(FACTS))
    assert (len(paths_before), len(paths_after), len(paths_before & paths_after)) == (
        5,
        3,
        2,
    )
    assert sorted(collect_tuples(store.read(FACTS), "id_temps")) == [
        (1,),
        (2,),
        (3,),
        (40,),
        (41,),
    ]


def test_latest_version_is_found_after_older_version_files_expire(spark, store):
    for i in range(12):
        with store.change() as txn:
            txn.note(number=i)
    min(Path(store.folder.path("_versions")).glob("*.json")).unlink()
    assert store.current().notes == {"number": 11}


def test_export_cannot_replace_warehouse_table_with_same_name(spark, store):
    publish_stations(spark, store, 1)
    with pytest.raises(ValueError, match="another format"), store.change() as txn:
        txn.replace(STATIONS_FILE, store.read(STATIONS))


def test_store_rejects_path_with_glob_characters(spark):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, "/data/warehouse[1]")


def test_published_table_takes_precedence_over_plain_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"dim_station": [station(1)], "fait_releves_climatiques": [fact(1)]}
    )
    publish_stations(spark, Store(spark, data_dir), 5, 6)
    tables = open_tables(spark, data_dir)
    assert (tables.stations.count(), tables.facts.count()) == (2, 1)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialise(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def session_without_shared_folder(master: str):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        scratch.get_shared_folder(session_without_shared_folder("local[2]"))
    ).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session_without_shared_folder("yarn"))
