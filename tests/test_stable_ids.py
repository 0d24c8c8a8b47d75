"""Tests that surrogate keys are stable and that append cost does not grow with table history."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from droughtmart.errors import DataQualityError
from droughtmart.plans import loads
from droughtmart.plans.loads.deliveries import append_deliveries, delivery_report
from droughtmart.plans.loads.ids import FACT_IDS, assign_ids_for_load
from droughtmart.schemas import CALENDAR, FACTS
from droughtmart.sources.filesystem import Folder
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables
from tests.builders import day, fact, delivered_fact, reading
from tests.support import make_df, collect_tuples


def test_backfill_gets_next_ids_and_resumed_run_preserves_existing_ids(
    spark, data, store, monkeypatch
):
    readings = [
        reading(station_id, f"{day(50)} 10:00", recu_le="2024-02-20 00:00")
        for station_id in (2, 1, 2, 9)
    ]
    readings += [reading(1, "1999-12-31 10:00", recu_le="2024-03-01 00:00")]
    data_dir = data(
        releves_meteo=readings,
        fait_releves_climatiques=[fact(50, 2), fact(3, 1), fact(2, 2), fact(999)],
    )
    create_text = Folder.create_text

    def fail_after_first_commit(*args):
        if store.current().number:
            raise ConnectionError
        create_text(*args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create_text", fail_after_first_commit)
        loads.assign_stable_ids(spark, data_dir, store.folder.root)
    assert sorted(collect_tuples(store.read(FACT_IDS), "id_station", "id_releve")) == [
        (1, 1),
        (2, 2),
    ]
    assert collect_tuples(
        loads.assign_stable_ids(spark, data_dir, store.folder.root).orderBy("id_releve")
    ) == [
        (1, day(50), 1, 1, 1, 1),
        (2, day(50), 1, 2, 1, 3),
        (2, day(2), 2, 3, 3, 3),
        (1, day(3), 3, 4, 3, 3),
    ]


def test_load_reads_only_affected_month_partitions(spark, store):
    def load_day(day_number: int, load_id: int) -> None:
        assign_ids_for_load(
            store,
            spark.createDataFrame(
                [(1, day(day_number))], "id_station bigint, date_complete date"
            ),
            load_id,
        )

    load_day(100, 1)
    # Corrupt the April partition so that the load fails if it reads it.
    for file in Path(store.folder.path(FACT_IDS.name)).glob(
        "*/periode=202404/*.parquet"
    ):
        file.write_bytes(b"not Parquet")
    load_day(1, 2)
    assert collect_tuples(
        store.current().read(FACT_IDS, {"periode=202401"}), "id_releve"
    ) == [(2,)]
    assert sorted(
        collect_tuples(store.read(CALENDAR), "id_temps", "date_complete")
    ) == [(1, day(100)), (2, day(1))]


def test_upsert_accepts_extreme_line_ids_unless_fact_ids_overflow(spark, data):
    delivered_rows = [
        delivered_fact(2, id_ligne=-(2**63)),
        delivered_fact(3, id_ligne=2**63 - 1),
    ]
    data_dir = data(
        fait_releves_climatiques=[fact(1, id_releve=2**63 - 3)],
        faits_livres=delivered_rows,
    )
    merged_df = loads.upsert_facts(spark, data_dir)
    assert sorted(collect_tuples(merged_df, "id_releve")) == [
        (2**63 - 3,),
        (2**63 - 2,),
        (2**63 - 1,),
    ]
    with pytest.raises(DataQualityError, match="no room"):
        loads.upsert_facts(
            spark,
            data(
                fait_releves_climatiques=[fact(1, id_releve=2**63 - 2)],
                faits_livres=delivered_rows,
            ),
        )


def test_write_with_explicit_ids_clears_high_water_mark(spark, store):
    with store.change() as txn:
        txn.replace(FACTS, make_df(spark, FACTS, [fact(1, id_releve=5)]))
        txn.mark_ids(FACTS, 8)
    assert store.current().highest_id(FACTS) == 8
    with store.change() as txn:
        txn.append(FACTS, make_df(spark, FACTS, [fact(2, id_releve=70)]))
    assert store.current().highest_id(FACTS) == 70


def test_metadata_size_grows_at_most_linearly_with_delivery_count(
    spark, data, tmp_path
):
    def measure_metadata_bytes(count: int) -> int:
        delivered_rows = [
            delivered_fact(1 + i % 60, recu_le=datetime(2024, 3, 1) + timedelta(i))
            for i in range(count)
        ]
        store = Store(spark, str(tmp_path / f"warehouse-{count}"))
        assert (
            append_deliveries(
                store, open_tables(spark, data(faits_livres=delivered_rows))
            )
            == count
        )
        assert (
            delivery_report(store.current()).filter("nb_charges = 1").count() == count
        )
        assert (
            store.current().highest_id(FACTS) == count
            and len(store.current().paths(FACTS)) <= 16
        )
        return sum(
            file.stat().st_size
            for file in Path(store.folder.path("_versions")).glob("*.json")
        )

    assert measure_metadata_bytes(120) < 4 * measure_metadata_bytes(30)
