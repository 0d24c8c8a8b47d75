"""Tests for what readers see through catalog tables and views as the warehouse is updated."""

from droughtmart.plans import loads, reports
from droughtmart.schemas import ALERT_VIEW, DASHBOARD, FACTS, STAR_TABLES
from droughtmart.sources.store import Store
from droughtmart.sources.views import register_views
from tests.builders import day, fact, delivered_fact
from tests.support import assert_same_rows, collect_tuples


def test_alert_view_updates_immediately_and_dashboard_updates_on_refresh(
    spark, data, store
):
    facts = [
        fact(1, score_risque=99),
        fact(1, score_risque=10),
        fact(40, score_risque=75),
        fact(2, id_region=9),
    ]
    delivered_rows = [
        delivered_fact(1, score_risque="80"),
        delivered_fact(70, score_risque="1"),
        delivered_fact(71, score_risque="101"),
    ]
    result_df = loads.serve_live_views(
        spark,
        data(fait_releves_climatiques=facts, faits_livres=delivered_rows),
        store.folder.root,
    )

    def collect_stages(view: str) -> list[tuple]:
        return collect_tuples(
            result_df.filter(result_df.vue == view)
            .orderBy("etape")
            .drop("etape", "vue")
        )

    empty = (0, 0, None, None)
    loaded = (3, 0, 85, day(40))
    merged = (4, 1, 156, day(70))
    assert collect_stages(ALERT_VIEW) == [empty, loaded, loaded, merged, merged]
    loaded = (2, 1, 85, day(40))
    merged = (3, 2, 156, day(70))
    assert collect_stages(DASHBOARD.name) == [empty, empty, loaded, loaded, merged]
    assert collect_tuples(
        spark.sql("SELECT count(*) FROM fait_releves_climatiques")
    ) == [(4,)]
    assert ALERT_VIEW not in store.current().tables


def test_other_session_resolves_all_views_and_sees_loads_without_catalog_refresh(
    spark, data, tmp_path
):
    root = str(tmp_path / "l'entrepôt 100%")
    reader = spark.newSession()
    loader = spark.newSession()
    delivered_rows = [
        delivered_fact(1),
        delivered_fact(2, recu_le="2024-10-03 05:00"),
        delivered_fact(3, recu_le="2024-10-04 05:00"),
    ]
    data_dir = data(faits_livres=delivered_rows)
    names = [*(table.name for table in (*STAR_TABLES, DASHBOARD)), ALERT_VIEW]

    def get_row_counts() -> list[int]:
        return list(
            reader.sql(
                "SELECT "
                + ", ".join(f"(SELECT count(*) FROM {name})" for name in names)
            ).first()
        )

    loads.create_star(spark, data_dir, root)
    assert not any(reader.catalog.getTable(name).isTemporary for name in names)
    assert get_row_counts() == [0, 0, 1, 1, 0, 0, 0]
    loads.load_dimensions_if_empty(loader, data_dir, root, runs=1)
    loads.append_facts_resumable(loader, data_dir, root)
    assert get_row_counts() == [366, 2, 1, 1, 3, 0, 3]
    snapshot_df = reader.table(FACTS.name)
    loads.upsert_facts(loader, data(faits_livres=[delivered_fact(4)]), root)
    loads.refresh_dashboard(loader, root, root)
    assert get_row_counts() == [366, 2, 1, 1, 4, 4, 4] and snapshot_df.count() == 3
    for table in (FACTS, DASHBOARD):
        assert_same_rows(reader.table(table.name), Store(spark, root).read(table))


def test_registers_views_over_plain_files_in_separate_database(spark, awkward_data):
    register_views(spark, awkward_data, database="essai")
    reader = spark.newSession()
    assert_same_rows(
        reader.table(f"essai.{DASHBOARD.name}"),
        reports.dashboard_kpis(spark, awkward_data),
    )
    assert_same_rows(
        reader.table(f"essai.{ALERT_VIEW}"),
        reports.alert_priorities(spark, awkward_data),
    )
