"""Jobs that fit a model to warehouse data and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from droughtmart.models import (
    climates,
    et0,
    forecast,
    grades,
    homogenise,
    outlook,
    seasons,
    sensor_faults,
    urgency,
)
from droughtmart.sources.scratch import materialise
from droughtmart.sources.tables import open_tables

# Predictions start on the first day. Models train only on earlier data, so errors are measured out of sample.
DEFAULT_FIRST_DAY = date(2024, 6, 1)
DEFAULT_LAST_DAY = date(2024, 9, 23)


def forecast_temperature(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Forecast each station's next-day maximum temperature for early heat warnings, alongside the observed value."""
    tables = open_tables(spark, data_dir)
    return forecast.forecast_temperature(
        tables.station_days, tables.stations, first_day
    )


def predict_urgent(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Predict the probability that a station under surveillance becomes urgent within a week, alongside the outcome."""
    tables = open_tables(spark, data_dir)
    return urgency.predict_urgent(
        tables.station_days, tables.stations, first_day, last_day
    )


def predict_quality_grade(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Predict quality grades for newer facts with a model trained on older, manually graded facts."""
    tables = open_tables(spark, data_dir)
    return grades.predict_grades(
        tables.facts, tables.calendar, tables.stations, first_day
    )


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into four climate types by measured temperature, humidity and rainfall."""
    tables = open_tables(spark, data_dir)
    return climates.cluster_climates(tables.facts, tables.stations)


def fit_et0_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per zone that predicts the external service's evapotranspiration from station measures."""
    tables = open_tables(spark, data_dir)
    return et0.fit_by_zone(tables.station_days, tables.et0, tables.stations)


def fill_et0_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute evapotranspiration for days missing from the external service, which the deficit would otherwise skip."""
    tables = open_tables(spark, data_dir)
    daily_df = tables.station_days
    models = materialise(
        et0.fit_by_zone(daily_df, tables.et0, tables.stations), "et0-models"
    )
    return et0.impute_missing_et0(daily_df, tables.et0, tables.stations, models)


def seasonal_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's seasonal curve, and flag the days that are unusually hot or cold for their time of year."""
    return seasons.detect_seasonal_anomalies(open_tables(spark, data_dir).station_days)


def homogenise_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each station's mean maximum temperature for missing days, so that stations can be compared."""
    tables = open_tables(spark, data_dir)
    return homogenise.adjusted_means(tables.station_days, tables.stations)


def risk_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's risk category probabilities 1, 7 and 30 days ahead from its observed daily transitions."""
    tables = open_tables(spark, data_dir)
    return outlook.risk_outlook(tables.station_days, tables.stations)


def detect_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a sensor is stuck, spiking or drifting although its readings pass every range rule."""
    tables = open_tables(spark, data_dir)
    return sensor_faults.sensor_faults(tables.readings, tables.stations)
