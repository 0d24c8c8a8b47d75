"""Catalog views for querying the warehouse with SQL."""

from pyspark.sql import SparkSession

from droughtmart.errors import DataQualityError
from droughtmart.schemas import FACTS
from droughtmart.sources import catalog, names
from droughtmart.sources.store import Store


def register_views(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> None:
    """Register the five tables, ``audit``, ``mv_dashboard_kpis`` and ``v_alertes_urgentes`` in the Spark catalog.

    They are created as permanent views in ``database``, which defaults to the current database. They are visible to
    every session that shares the catalog, and automatically reflect each load those sessions publish to ``data_dir``.
    With a metastore, this includes other applications. The dashboard view reads the materialized table if there is
    one, and is otherwise computed at query time.
    """
    store = Store(spark, data_dir)
    database = database or spark.catalog.currentDatabase()
    version = store.current()
    if not version.tables and not store.folder.exists(f"{FACTS.name}.parquet"):
        raise DataQualityError(f"{data_dir} holds no warehouse.")
    names.define_store_views(version)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names.VIEW_NAMES:
        store.withdraw_view(name)
        catalog.define_view(
            spark,
            f"`{database}`.{name}",
            f"SELECT * FROM {names.qualified_view_name(version, name)}",
        )
