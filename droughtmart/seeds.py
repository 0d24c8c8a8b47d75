"""Seed data for a warehouse whose region, alert or station dimension is not populated yet."""

from pyspark.sql import DataFrame, SparkSession

from droughtmart.schemas import ALERTS, REGIONS, STATION_ATTRIBUTES, STATIONS
from droughtmart.sources.formats import conform_to_schema

# Morocco's five main agricultural zones: id, zone, administrative region, hectares, drought risk.
_REGIONS = [
    (1, "Haouz", "Marrakech-Safi", 1_200_000, "Élevé"),
    (2, "Gharb", "Rabat-Salé-Kénitra", 800_000, "Moyen"),
    (3, "Souss-Massa", "Souss-Massa", 700_000, "Élevé"),
    (4, "Oriental", "Oriental", 900_000, "Moyen"),
    (5, "Tadla", "Béni Mellal-Khénifra", 600_000, "Moyen"),
]

# Default alert types: id, precipitation type, severity, urgency, colour.
_ALERTS = [
    (1, "Aucune", "RAS", 0, "GREEN"),
    (2, "Pluie", "Jaune", 1, "YELLOW"),
    (3, "Grêle", "Orange", 2, "ORANGE"),
    (4, "Pluie", "Rouge", 3, "RED"),
    (5, "Neige", "Orange", 2, "ORANGE"),
]

# Sample stations: id, code, name, city, zone, altitude, sensor type, latitude, longitude.
_STATIONS = [
    (
        1,
        "STN_HAO_001",
        "Station Haouz Centre",
        "Marrakech",
        "Haouz",
        450,
        "Digital",
        31.6295,
        -7.9811,
    ),
    (
        2,
        "STN_GHA_001",
        "Station Gharb Nord",
        "Kenitra",
        "Gharb",
        150,
        "Analogique",
        34.2610,
        -6.5802,
    ),
    (
        3,
        "STN_SOU_001",
        "Station Souss Sud",
        "Agadir",
        "Souss-Massa",
        250,
        "Digital",
        30.4278,
        -9.5981,
    ),
]


def regions(spark: SparkSession) -> DataFrame:
    """Return the seed rows for ``dim_region``."""
    column_names = [
        "id_region",
        "zone_geo",
        "region_admin",
        "superficie_ha",
        "risque_secheresse",
    ]
    return conform_to_schema(spark.createDataFrame(_REGIONS, column_names), REGIONS)


def alerts(spark: SparkSession) -> DataFrame:
    """Return the seed rows for ``dim_alerte``."""
    column_names = [
        "id_alerte",
        "type_precip",
        "severity_index",
        "niveau_urgence",
        "code_couleur",
    ]
    return conform_to_schema(spark.createDataFrame(_ALERTS, column_names), ALERTS)


def stations(spark: SparkSession) -> DataFrame:
    """Return three sample stations for testing a load."""
    return conform_to_schema(
        spark.createDataFrame(
            _STATIONS, ["id_station", "code_station", *STATION_ATTRIBUTES]
        ),
        STATIONS,
    )
