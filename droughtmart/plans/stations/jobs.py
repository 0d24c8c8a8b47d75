"""Jobs for station codes, zone inference and nearest-neighbour search."""

from pyspark.sql import DataFrame, SparkSession

from droughtmart.operators import neighbours, stations
from droughtmart.operators.validation import find_violations
from droughtmart.schemas import DELIVERED_STATIONS
from droughtmart.sources import audit
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables


def standardise_codes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Standardise delivered codes to the STN_VAR_007 format, match them to stations, and audit invalid codes."""
    tables = open_tables(spark, data_dir)
    delivered_df = tables.delivered_stations
    violations_df = find_violations(
        stations.with_standard_codes(delivered_df), [stations.CODE_RULE], "id_ligne"
    )
    with Store(spark, warehouse_dir).change() as txn:
        audit.record(
            txn, audit.build_audit_entries(DELIVERED_STATIONS, violations_df, "kept")
        )
    return stations.match_codes(delivered_df, tables.stations)


def zone_from_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered station's zone from the letters in its code, and compare it with the declared zone."""
    tables = open_tables(spark, data_dir)
    return stations.zone_from_code(tables.delivered_stations, tables.regions)


def number_new_stations(
    spark: SparkSession, data_dir: str, per_zone: int = 3
) -> DataFrame:
    """Generate unused codes and names for new stations in every zone, for network expansion."""
    tables = open_tables(spark, data_dir)
    return stations.generate_station_codes(tables.regions, tables.stations, per_zone)


def nearest_stations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each station's nearest active neighbours, for cross-checking or imputing its readings."""
    return neighbours.nearest_stations(open_tables(spark, data_dir).stations, count)
