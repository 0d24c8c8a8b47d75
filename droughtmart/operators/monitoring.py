"""Readings feed monitoring: duplicates, late arrivals, outages and reconciliation with the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions.dates import hour_interval, hours_between
from droughtmart.operators.daily import daily_totals, drop_null_keys, with_station_day
from droughtmart.operators.joins import join_large, with_match_flag
from droughtmart.operators.star import (
    STATION_DAY,
    prune_facts_to_period,
    station_days,
    with_date,
)
from droughtmart.operators.validation import violates_any
from droughtmart.rules import READING_KEY_RULES, ranges, required, null_if_out_of_range
from droughtmart.schemas import SENSOR_COLUMNS

LATE_AFTER_HOURS = 24
OUTAGE_AFTER_HOURS = 48
# Allowed difference, in °C, between the maximum temperatures in the fact table and the feed.
RECONCILIATION_TOLERANCE = 2


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep the last received reading per station and timestamp, breaking ties by the largest measure values.

    ``nb_copies`` is the number of input rows for the key, and ``conflit`` flags whether their measures differ.
    """
    measures = F.struct(*SENSOR_COLUMNS)
    return (
        drop_null_keys(readings)
        .groupBy("st_id", "horodatage")
        .agg(
            F.max(F.struct("recu_le", *SENSOR_COLUMNS)).alias("kept"),
            F.count("*").alias("nb_copies"),
            (F.min(measures) != F.max(measures)).alias("conflit"),
        )
        .select(
            "st_id",
            "horodatage",
            *(f"kept.{name}" for name in (*SENSOR_COLUMNS, "recu_le")),
            "nb_copies",
            "conflit",
        )
    )


def arrivals_by_day(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count readings, reporting stations and each type of data quality issue per arrival date."""
    event_time = F.col("horodatage")
    arrival_time = F.col("recu_le")
    station_id = F.col("id_station")
    issue_conditions = {
        "nb_sans_cle": violates_any(READING_KEY_RULES),
        "nb_incomplets": violates_any(required(*SENSOR_COLUMNS)),
        "nb_hors_plage": violates_any(ranges(*SENSOR_COLUMNS)),
        "nb_en_retard": arrival_time - event_time > hour_interval(LATE_AFTER_HOURS),
        "nb_en_avance": arrival_time < event_time,
    }
    group_keys = (
        arrival_time.cast("date").alias("date_reception"),
        F.col("st_id").alias("id_station"),
    )
    station_stats_df = readings.groupBy(*group_keys).agg(
        F.count("*").alias("nb_releves"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    count_columns = (
        "nb_releves",
        "nb_sans_cle",
        "nb_inconnus",
        *list(issue_conditions)[1:],
    )
    return (
        with_match_flag(station_stats_df, stations, "id_station", "known")
        .withColumn(
            "nb_inconnus",
            F.when(
                station_id.isNotNull() & ~F.col("known"), F.col("nb_releves")
            ).otherwise(0),
        )
        .groupBy("date_reception")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.count(station_id).alias("nb_stations"),
        )
    )


def detect_outages(
    readings: DataFrame, threshold_hours: int = OUTAGE_AFTER_HOURS
) -> DataFrame:
    """Find each station's reporting gaps above the threshold, including any ongoing at the feed's latest timestamp.

    A gap of 24 hours or more always crosses a date boundary, so only the first and last timestamps of each
    station-day are compared, regardless of the number of readings between them.
    """
    if threshold_hours < 24:
        raise ValueError(
            "Silences shorter than a day cannot be told from daily first and last times."
        )
    daily_bounds_df = (
        with_station_day(readings)
        .groupBy("st_id", "date_complete")
        .agg(F.min("horodatage").alias("first"), F.max("horodatage").alias("debut"))
    )
    gap_end = F.coalesce(
        "fin", drop_null_keys(readings).agg(F.max("horodatage")).scalar()
    )
    return (
        daily_bounds_df.withColumn(
            "fin",
            F.lead("first").over(Window.partitionBy("st_id").orderBy("date_complete")),
        )
        .filter(gap_end - F.col("debut") > hour_interval(threshold_hours))
        .select(
            "st_id",
            "debut",
            "fin",
            hours_between(F.col("debut"), gap_end).alias("duree_heures"),
            F.col("fin").isNull().alias("en_cours"),
        )
    )


def _reconciliation_status() -> Column:
    difference = F.col("ecart")
    return (
        F.when(F.col("nb_releves").isNull(), "fait_seul")
        .when(F.col("id_releve").isNull(), "flux_seul")
        .when(difference.isNull(), "incomparable")
        .when(F.abs(difference) > RECONCILIATION_TOLERANCE, "ecart")
        .otherwise("conforme")
    )


def reconcile(readings: DataFrame, facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare fact and feed maximum temperatures per station-day over their overlapping date range.

    The overlap is usually a small fraction of either input, so it is computed first and only its rows are shuffled.
    """
    day = F.col("date_complete")
    feed_bounds_df, fact_bounds_df = (
        df.agg(F.min(day).alias("first"), F.max(day).alias("last"))
        for df in (with_station_day(readings), with_date(facts, calendar))
    )
    both_present = F.count("first") == 2
    start, end = (
        feed_bounds_df.union(fact_bounds_df)
        .agg(F.when(both_present, F.max("first")), F.min("last") + 1)
        .first()
    )

    def in_period(name: str, data_type: str) -> Column:
        return (F.col(name) >= F.lit(start).cast(data_type)) & (
            F.col(name) < F.lit(end).cast(data_type)
        )

    period_df = calendar.filter(in_period("date_complete", "date"))
    daily_facts_df = station_days(
        prune_facts_to_period(facts, period_df), period_df
    ).select(
        *STATION_DAY,
        "id_releve",
        null_if_out_of_range("temperature_max").alias("temperature_fait"),
    )
    daily_feed_df = daily_totals(
        readings.filter(in_period("horodatage", "timestamp_ntz"))
    ).select(
        *STATION_DAY, "nb_releves", F.col("temperature_max").alias("temperature_flux")
    )
    return (
        join_large(daily_facts_df, daily_feed_df, STATION_DAY, "full")
        .withColumn("ecart", F.col("temperature_fait") - F.col("temperature_flux"))
        .select(
            *STATION_DAY,
            "temperature_fait",
            "temperature_flux",
            "ecart",
            _reconciliation_status().alias("statut"),
        )
    )
