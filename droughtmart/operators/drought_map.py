"""The drought map: station water deficits interpolated onto a regular grid by inverse distance weighting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.functions.geo import EARTH_RADIUS_KM, great_circle_km
from droughtmart.operators.joins import lookup
from droughtmart.rules import RANGES, in_range
from droughtmart.sources.scratch import materialise

CELL = ["cellule_lat", "cellule_lon"]

# Distances from a station to a cell centre are clamped to this minimum to avoid infinite weights.
_MIN_DISTANCE_KM = 1.0


def _cells_within(
    coordinate: Column, radius_degrees: float, cells_per_degree: int
) -> Column:
    """Return the grid row or column indices within ``radius_degrees`` of a coordinate."""
    min_index, max_index = (
        F.floor((coordinate + offset) * cells_per_degree).cast("int")
        for offset in (-radius_degrees, radius_degrees)
    )
    return F.sequence(min_index, max_index)


def cell_weights(
    stations: DataFrame, cells_per_degree: int, radius_km: float
) -> DataFrame:
    """For each station with valid coordinates, compute its ``weight`` in every cell centred within ``radius_km``.

    Distances are computed only within a station's bounding box, so the cost does not grow with the map area.
    """
    if cells_per_degree < 1 or not 0 <= radius_km <= 1000:
        raise ValueError(
            "A map needs at least one cell per degree, and a reach of 0 to 1000 km."
        )
    angular_radius = radius_km / EARTH_RADIUS_KM
    max_latitude_rad = math.radians(RANGES["latitude"][1])
    half_height, half_width = map(
        math.degrees,
        (
            angular_radius,
            math.asin(math.sin(angular_radius) / math.cos(max_latitude_rad)),
        ),
    )
    latitude, longitude = (
        F.col(name).cast("double") for name in ("latitude", "longitude")
    )
    distance = great_circle_km(
        latitude, longitude, *((F.col(name) + 0.5) / cells_per_degree for name in CELL)
    )
    return (
        stations.filter(in_range("latitude") & in_range("longitude"))
        .withColumn(
            "cellule_lat",
            F.explode(_cells_within(latitude, half_height, cells_per_degree)),
        )
        .withColumn(
            "cellule_lon",
            F.explode(_cells_within(longitude, half_width, cells_per_degree)),
        )
        .filter(distance <= radius_km)
        .select(
            "id_station",
            *CELL,
            F.pow(F.greatest(distance, F.lit(_MIN_DISTANCE_KM)), -2).alias("weight")
        )
    )


def deficit_map(
    station_days: DataFrame,
    stations: DataFrame,
    cells_per_degree: int = 5,
    radius_km: float = 30,
) -> DataFrame:
    """Interpolate valid deficits, returning the station count, weighted mean and category per date and covered cell.

    ``station_days`` has one row per station and date. Distances are computed once per station, not once per day,
    and sums are partially aggregated before the shuffle, so a cell with many stations does not cause skew.
    """
    weights = materialise(
        cell_weights(stations, cells_per_degree, radius_km), "cell-weights"
    )
    deficit = F.col("idhc_30j").cast("double")
    weight = F.col("weight")
    # Floating-point error must not push the mean outside its input range or change how an exact half rounds.
    weighted_mean = F.least(
        F.greatest(F.sum(weight * deficit) / F.sum(weight), F.min(deficit)),
        F.max(deficit),
    )
    rounded_mean = F.round(F.col("idhc_estime").cast("decimal(18,10)"), 2)
    return (
        lookup(station_days.filter(in_range("idhc_30j")), weights, "id_station")
        .groupBy("date_complete", *CELL)
        .agg(F.count("*").alias("nb_stations"), weighted_mean.alias("idhc_estime"))
        .withColumn("categorie_idhc", kpis.deficit_category(rounded_mean))
    )
