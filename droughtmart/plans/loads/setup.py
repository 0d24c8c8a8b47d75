"""Create the warehouse and seed its dimensions."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart import seeds
from droughtmart.operators.calendar import build_missing_calendar_rows
from droughtmart.operators.keys import require_unique
from droughtmart.plans.loads.steps import fill_if_empty
from droughtmart.schemas import (
    ALERTS,
    CALENDAR,
    DASHBOARD,
    REGIONS,
    STAR_TABLES,
    STATIONS,
    Table,
)
from droughtmart.session import run_concurrently
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables
from droughtmart.sources.views import register_views


def set_up(
    store: Store, regions: DataFrame | None = None, alerts: DataFrame | None = None
) -> None:
    """Create any missing tables, and seed the region and alert dimensions if they are empty.

    ``regions`` and ``alerts`` default to the data in ``droughtmart.seeds``. A no-op on a fully initialised warehouse.
    """
    spark = store.spark
    with store.change() as change:
        change.truncate(
            *(table for table in (*STAR_TABLES, DASHBOARD) if not change.has(table))
        )
        run_concurrently(
            spark,
            partial(
                fill_if_empty,
                change,
                REGIONS,
                seeds.regions(spark) if regions is None else regions,
            ),
            partial(
                fill_if_empty,
                change,
                ALERTS,
                seeds.alerts(spark) if alerts is None else alerts,
            ),
        )


def _describe(table_name: str, df: DataFrame) -> DataFrame:
    column_types = F.posexplode(
        F.create_map(
            *(F.lit(value) for name_and_type in df.dtypes for value in name_and_type)
        )
    )
    return (
        df.agg(F.count("*").alias("nb_lignes"))
        .select("nb_lignes", column_types.alias("index", "column_name", "data_type"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            (F.col("index") + 1).alias("column_position"),
            "data_type",
            "nb_lignes",
        )
    )


def create_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the five star schema tables, the dashboard and the alert view; return table schemas and row counts.

    The setup runs twice to simulate a redeployment, so the row counts also demonstrate that it is
    idempotent.
    """
    tables = open_tables(spark, data_dir)
    store = Store(spark, warehouse_dir)
    for _ in range(2):
        set_up(store, tables.regions, tables.alerts)
    register_views(spark, store.folder.root)
    snapshot = store.current()
    return reduce(
        DataFrame.union,
        (_describe(table.name, snapshot.read(table)) for table in STAR_TABLES),
    )


def seed_empty_dimensions(
    store: Store, seed_data: Sequence[tuple[Table, DataFrame]]
) -> DataFrame:
    """Seed each empty dimension, and report the action taken and the row counts per table."""
    with store.change() as change:
        empty_flags = run_concurrently(
            store.spark,
            *(partial(fill_if_empty, change, table, df) for table, df in seed_data)
        )
    outcomes = (
        change.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit("loaded" if was_empty else "reused").alias("action"),
            F.count_if(F.lit(was_empty)).alias("nb_ajouts"),
            F.count("*").alias("nb_lignes"),
        )
        for (table, _), was_empty in zip(seed_data, empty_flags, strict=True)
    )
    return reduce(DataFrame.union, outcomes)


def load_dimensions_if_empty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Attempt to load the calendar, regions and delivered stations into a warehouse that already has stations.

    Only empty dimensions are loaded, so the surrogate keys that facts reference never change. Returns one
    row per run and table, showing that later runs reuse what the first one loaded.
    """
    tables = open_tables(spark, data_dir)
    store = Store(spark, warehouse_dir)
    with store.change() as change:
        fill_if_empty(change, STATIONS, tables.stations)
    seed_data = [
        (CALENDAR, tables.calendar),
        (REGIONS, tables.regions),
        (
            STATIONS,
            tables.delivered_stations.withColumnRenamed("id_ligne", "id_station"),
        ),
    ]
    reports = [
        seed_empty_dimensions(store, seed_data).select(
            F.lit(run).alias("run_number"), "*"
        )
        for run in range(1, runs + 1)
    ]
    return reduce(DataFrame.union, reports)


def extend_calendar(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend the calendar to cover 2000 to 2100 so that loads never hit a missing date; return the added rows."""
    tables = open_tables(spark, data_dir)
    with Store(spark, warehouse_dir).change() as change:
        fill_if_empty(change, CALENDAR, tables.calendar)
        added = change.append(
            CALENDAR, build_missing_calendar_rows(change.read(CALENDAR))
        )
        require_unique(
            change.read(CALENDAR), CALENDAR.name, ["id_temps"], ["date_complete"]
        )
    return added
