"""Serve the warehouse through catalog views during loads, corrections and refreshes."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.plans.loads.dashboard import refresh, refresh_months
from droughtmart.plans.loads.deliveries import (
    checked_lines,
    copy_facts_if_empty,
    merge_lines,
)
from droughtmart.plans.loads.setup import set_up
from droughtmart.plans.loads.steps import fill_if_empty
from droughtmart.schemas import ALERT_VIEW, CALENDAR, DASHBOARD, STATIONS
from droughtmart.session import run_concurrently
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import Store
from droughtmart.sources.tables import Tables, open_tables
from droughtmart.sources.views import register_views

# Predicates that select the rows requiring action in each view.
_FLAG_PREDICATES = {
    ALERT_VIEW: "priorite = 'URGENT'",
    DASHBOARD.name: "categorie_risque = 'Critique'",
}


def view_summaries(spark: SparkSession) -> DataFrame:
    """Query both views by catalog name for their row count, flagged row count, total risk score and latest date."""
    summaries = (
        spark.table(name).agg(
            F.lit(name).alias("vue"),
            F.count("*").alias("nb_lignes"),
            F.count_if(F.expr(predicate)).alias("nb_signales"),
            F.sum(F.col("score_risque").cast("decimal(8,2)")).alias("score_total"),
            F.max("date_complete").alias("derniere_date"),
        )
        for name, predicate in _FLAG_PREDICATES.items()
    )
    return reduce(DataFrame.union, summaries)


def _open(store: Store, source: Tables) -> None:
    set_up(store, source.regions, source.alerts)
    register_views(store.spark, store.folder.root)


def _load(store: Store, source: Tables) -> None:
    with store.change() as change:
        run_concurrently(
            store.spark,
            partial(fill_if_empty, change, CALENDAR, source.calendar),
            partial(fill_if_empty, change, STATIONS, source.stations),
            partial(copy_facts_if_empty, change, source.facts),
        )


def _refresh_delivered_months(store: Store, lines: DataFrame) -> None:
    if first_delivery := lines.agg(F.min("recu_le")).first()[0]:
        refresh_months(store, Tables(store.read).star, first_delivery, corrections=True)


def serve_live_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a load and a merge, and return a summary of both catalog views after each stage.

    The stages are: 1 set up, 2 load the calendar, stations and facts, 3 refresh the dashboard, 4 merge the
    delivered lines, 5 refresh the affected months. The views are registered once, in stage 1, and remain in the
    catalog. The alert view reflects each change immediately; the dashboard does so only after a refresh.
    """
    source = open_tables(spark, data_dir)
    store = Store(spark, warehouse_dir)
    warehouse = Tables(store.read)
    stages = (
        lambda: _open(store, source),
        lambda: _load(store, source),
        lambda: refresh(store, warehouse.star),
        lambda: merge_lines(store, checked_lines(source.delivered_facts, warehouse)),
        lambda: _refresh_delivered_months(store, source.delivered_facts),
    )
    summaries = []
    for stage_number, stage in enumerate(stages, start=1):
        stage()
        summaries.append(
            materialise(
                view_summaries(spark).select(F.lit(stage_number).alias("etape"), "*"),
                "view-summaries",
            )
        )
    return reduce(DataFrame.union, summaries)
