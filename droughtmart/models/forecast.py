"""Forecast the next day's maximum temperature as the current day's value plus a learned correction."""

from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from droughtmart.functions.dates import year_angle
from droughtmart.functions.numeric import clip
from droughtmart.models import least_squares
from droughtmart.operators.joins import lookup
from droughtmart.operators.star import (
    station_window,
    trailing_sum,
    with_day_number,
    with_station,
)
from droughtmart.rules import RANGES, in_range
from droughtmart.sources.scratch import materialise

FEATURES = (
    "above_two_days",
    "above_week",
    "above_month",
    "zone_above_month",
    "cos",
    "sin",
)
# Shrinks the correction towards zero with the weight of this many examples, keeping it small for short histories.
RIDGE_PENALTY = 100


def _deviation_from_rolling_mean(window_days: int) -> Column:
    tmax = F.col("temperature_max")
    return tmax.cast("double") - trailing_sum(tmax, window_days).cast(
        "double"
    ) / trailing_sum(F.lit(1), window_days)


def build_forecast_examples(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Build features (without lookahead) and ``next_max`` for each valid day that is followed by another valid day."""
    window = station_window()
    has_next_day = F.lead("day").over(window) == F.col("day") + 1
    features = with_day_number(station_days.filter(in_range("temperature_max"))).select(
        "id_station",
        "date_complete",
        "temperature_max",
        F.when(has_next_day, F.lead("temperature_max").over(window)).alias("next_max"),
        _deviation_from_rolling_mean(2).alias("above_two_days"),
        _deviation_from_rolling_mean(7).alias("above_week"),
        _deviation_from_rolling_mean(30).alias("above_month"),
    )
    features = materialise(
        with_station(features, stations, "zone_geo"), "forecast-features"
    )
    zone_day_keys = ["zone_geo", "date_complete"]
    zone_anomalies = materialise(
        features.groupBy(*zone_day_keys).agg(
            F.avg("above_month").alias("zone_above_month")
        ),
        "zone-days",
    )
    angle = year_angle(F.col("date_complete"))
    return lookup(
        features.filter(F.col("next_max").isNotNull()), zone_anomalies, zone_day_keys
    ).withColumns(
        {
            "cos": F.cos(angle),
            "sin": F.sin(angle),
            "change": F.col("next_max") - F.col("temperature_max"),
        }
    )


def train_model(examples: DataFrame) -> Row:
    """Fit a ridge regression of the next-day change on any number of rows from ``build_forecast_examples``.

    A single station's deviation from its rolling mean is partly noise and fades by the next day, while a
    zone-wide deviation reflects real weather and persists. The model weights both, along with seasonality.
    """
    return least_squares.fit_ridge(examples, FEATURES, "change", RIDGE_PENALTY).first()


def apply(model: Row, examples: DataFrame) -> DataFrame:
    """Return the next-day forecast for each row from ``build_forecast_examples``."""
    baseline = F.col("temperature_max").cast("double") + model.intercept
    forecast = reduce(
        add, (F.col(name) * model[f"coef_{name}"] for name in FEATURES), baseline
    )
    return examples.select(
        "id_station",
        F.date_add("date_complete", 1).alias("date_complete"),
        F.col("next_max").alias("temperature_max"),
        F.col("temperature_max").alias("temperature_veille"),
        clip(forecast, *RANGES["temperature_max"]).alias("prevision"),
    )


def forecast_temperature(
    station_days: DataFrame, stations: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on days before ``cutoff_date``, then forecast each valid day from that date on that follows a valid day."""
    examples = build_forecast_examples(station_days, stations)
    is_training = F.col("date_complete") < cutoff_date - timedelta(1)
    return apply(
        train_model(examples.filter(is_training)), examples.filter(~is_training)
    )
