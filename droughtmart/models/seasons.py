"""Anomaly detection against each station's seasonal temperature curve."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions.dates import year_angle
from droughtmart.models import least_squares
from droughtmart.operators.star import STATION_DAY
from droughtmart.rules import in_range

MIN_DAYS = 90


def detect_seasonal_anomalies(days: DataFrame) -> DataFrame:
    """Fit an annual sinusoid to each station's valid maxima, and flag the days more than two RMSE away from it.

    Stations with fewer than 90 valid days are excluded: less than a season is too little to fit an annual cycle.
    """
    angle = year_angle(F.col("date_complete"))
    valid_days = days.filter(in_range("temperature_max")).select(
        *STATION_DAY,
        "temperature_max",
        F.cos(angle).alias("cos"),
        F.sin(angle).alias("sin")
    )
    seasonal_normal = (
        F.col("intercept")
        + F.col("coef_cos") * F.col("cos")
        + F.col("coef_sin") * F.col("sin")
    )
    return (
        least_squares.with_fit(
            valid_days,
            ["cos", "sin"],
            "temperature_max",
            Window.partitionBy("id_station"),
        )
        .filter(F.col("examples") >= MIN_DAYS)
        .select(
            *STATION_DAY, "temperature_max", seasonal_normal.alias("normale"), "rmse"
        )
        .withColumn(
            "anormal",
            F.abs(F.col("temperature_max") - F.col("normale"))
            > 2 * F.col("rmse") + 1e-9,
        )
    )
