"""Named accessors for a job's input tables, read with their declared schemas."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart import schemas
from droughtmart.operators.landed import LANDED_NOTICES, LANDED_READINGS
from droughtmart.operators.star import Star, station_days
from droughtmart.schemas import Table
from droughtmart.sources.formats import conform_to_schema, create_empty_df
from droughtmart.sources.landing import read_whole_files
from droughtmart.sources.store import Store, get_affected_partitions

# Maps each feed to the table of records ingested from its landed files.
_INGESTED_TABLES = {
    schemas.READINGS.name: LANDED_READINGS,
    schemas.NOTIFICATIONS.name: LANDED_NOTICES,
}


def _table_property(table: Table) -> property:
    return property(lambda self: self.read(table), doc=f"The rows of ``{table.name}``.")


class Tables:
    """Lazy table accessors. Each table is opened on access, so only those a job reads need to exist."""

    calendar = _table_property(schemas.CALENDAR)
    stations = _table_property(schemas.STATIONS)
    regions = _table_property(schemas.REGIONS)
    alerts = _table_property(schemas.ALERTS)
    facts = _table_property(schemas.FACTS)
    readings = _table_property(schemas.READINGS)
    notifications = _table_property(schemas.NOTIFICATIONS)
    et0 = _table_property(schemas.ET0)
    delivered_facts = _table_property(schemas.DELIVERED_FACTS)
    delivered_stations = _table_property(schemas.DELIVERED_STATIONS)
    landed_files = _table_property(schemas.LANDED_FILES)

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = read

    @property
    def star(self) -> Star:
        """The star schema: the fact table and its four dimensions."""
        return Star(self.facts, self.calendar, self.stations, self.regions, self.alerts)

    @property
    def dimensions(self) -> Star:
        """The star schema with an empty fact table, which avoids listing the fact partitions."""
        dimension_dfs = self.calendar, self.stations, self.regions, self.alerts
        return Star(
            create_empty_df(dimension_dfs[0].sparkSession, schemas.FACTS.schema),
            *dimension_dfs,
        )

    @property
    def station_days(self) -> DataFrame:
        """The most recently loaded fact for each station and date in the calendar."""
        return station_days(self.facts, self.calendar)


def open_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    facts_from: date | None = None,
) -> Tables:
    """Open the tables in ``data_dir``, using each one's published version or falling back to ``<name>.parquet``.

    Readings and notifications include records ingested from landed files into ``data_dir`` or
    ``warehouse_dir``. The raw landed files may also be stored in a ``fichiers_sources`` subdirectory.
    If ``facts_from`` is set, published fact partitions before that date are pruned.
    """
    current_version = Store(spark, data_dir).current()
    folder = current_version.folder

    def read_ingested(table: Table) -> list[DataFrame]:
        versions = (
            [current_version, Store(spark, warehouse_dir).current()]
            if warehouse_dir
            else [current_version]
        )
        versions_by_location = {
            version.folder.location(): version
            for version in versions
            if version.has(table)
        }
        return [version.read(table) for version in versions_by_location.values()]

    def read_table(table: Table) -> DataFrame:
        if table is schemas.FACTS and facts_from and current_version.has(table):
            dates_df = read_table(schemas.CALENDAR).filter(
                F.col("date_complete") >= facts_from
            )
            return current_version.read(table, get_affected_partitions(table, dates_df))
        if current_version.has(table):
            return current_version.read(table)
        if table is schemas.LANDED_FILES and folder.exists(table.name):
            return read_whole_files(spark, folder.path(table.name))
        dfs = (
            [
                conform_to_schema(df, table)
                for df in read_ingested(_INGESTED_TABLES[table.name])
            ]
            if table.name in _INGESTED_TABLES
            else []
        )
        if not dfs or folder.exists(f"{table.name}.parquet"):
            dfs.append(
                spark.read.schema(table.schema).parquet(
                    folder.path(f"{table.name}.parquet")
                )
            )
        return reduce(DataFrame.union, dfs)

    return Tables(read_table)
