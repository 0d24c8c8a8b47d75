"""Transformation of the readings and precipitation feeds into daily facts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.operators.daily import daily_notices, with_alert_id, with_means
from droughtmart.operators.joins import join_large, lookup, lookup_skewed
from droughtmart.operators.keys import highest_id
from droughtmart.operators.scoring import with_scores
from droughtmart.operators.spells import with_dry_days
from droughtmart.operators.star import STATION_DAY, Star, with_station
from droughtmart.operators.stations import with_region
from droughtmart.operators.validation import (
    VIOLATIONS_TYPE,
    violates_any,
    with_violations,
)
from droughtmart.rules import READING_KEY_RULES, Rule
from droughtmart.schemas import READINGS, Table, columns
from droughtmart.sources.scratch import materialise

REJECTED_READINGS = Table(
    "releves_meteo_rejetes", columns(**READINGS.types(), violations=VIOLATIONS_TYPE)
)

# Data quality grade and source label assigned to facts built from the feeds.
FEED_GRADE = "Bonne"
FEED_SOURCE = "ETL Minimal"


def unusable_readings(
    readings: DataFrame, totals: DataFrame, stations: DataFrame, *more_rules: Rule
) -> DataFrame:
    """Return readings that lack a timestamp or a known station, or fail any of ``more_rules``, with their violations.

    Unknown stations are identified from the readings' ``daily_totals``. There are normally few of them, so the
    readings are scanned once and not shuffled, regardless of the size of the station dimension.
    """
    unknown_stations = lookup(
        totals.select("id_station").distinct(),
        stations.select("id_station"),
        "id_station",
        "left_anti",
    )
    unknown_stations = materialise(
        unknown_stations.selectExpr("id_station AS st_id", "true AS _unknown"),
        "unknown-stations",
    )
    rules = (*READING_KEY_RULES, Rule("reference", "st_id", "_unknown"), *more_rules)
    return with_violations(
        lookup_skewed(readings, unknown_stations, "st_id", "left").filter(
            violates_any(rules)
        ),
        rules,
    )


def build_scored_days(
    weather: DataFrame,
    star: Star,
    loaded_at: datetime,
    *station_columns: str,
    dry_days_before: Column | int = 0
) -> DataFrame:
    """Build facts for the stations in ``star`` from ``daily_totals`` joined to ``daily_notices``.

    Fact and calendar ids are not assigned. KPIs are computed before the measures are rounded to one decimal.
    """
    station_days = with_dry_days(
        with_alert_id(with_means(weather, scale=1), star.alerts), dry_days_before
    )
    station_days = station_days.withColumn(
        "idhc_30j", kpis.deficit_from_rain(F.col("precipitations_jour"))
    )
    station_days = with_region(
        with_station(station_days, star.stations, "zone_geo", *station_columns),
        star.regions,
    )
    columns_to_round = (
        "temperature_max",
        "temperature_min",
        "precipitations_jour",
        "wind_speed_max",
        "idhc_30j",
    )
    return with_scores(station_days, kpis.LOADER_FORMULA).withColumns(
        {
            **{name: F.round(name, 1) for name in columns_to_round},
            "qualite_donnee": F.lit(FEED_GRADE),
            "source_donnee": F.lit(FEED_SOURCE),
            "date_chargement": timestamp_ntz_literal(loaded_at),
            "date_maj": timestamp_ntz_literal(loaded_at),
        }
    )


def build_facts_from_feeds(
    totals: DataFrame, notifications: DataFrame, star: Star, loaded_at: datetime
) -> DataFrame:
    """Build one fact per ``daily_totals`` row with a station in ``star``, for a full load into an empty warehouse.

    The stations must have a ``rang`` column ranking them by id. The surrogate key is derived from that rank and the
    calendar id, so it needs no shuffle, is deterministic across retries, and cannot overflow on large station ids.
    """
    station_days = build_scored_days(
        join_large(totals, daily_notices(notifications), STATION_DAY, "left"),
        star,
        loaded_at,
        "rang",
    )
    station_days = lookup(
        station_days, star.calendar.select("date_complete", "id_temps"), "date_complete"
    )
    return station_days.withColumn(
        "id_releve",
        (F.col("rang") - 1) * highest_id(star.calendar, "id_temps") + F.col("id_temps"),
    )
