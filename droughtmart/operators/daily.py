"""Aggregation of the three feeds to one row per station and date.

Every aggregation here is partially computed before the shuffle, so a high-volume station is spread
across its dates and shuffled as only a few rows per task. Spark prunes unused columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.functions.numeric import rounded_ratio, total
from droughtmart.operators.joins import join_large, lookup
from droughtmart.operators.star import STATION_DAY
from droughtmart.operators.stations import with_region
from droughtmart.operators.validation import violates_any
from droughtmart.rules import in_range, ranges, null_if_out_of_range
from droughtmart.schemas import SENSOR_COLUMNS


def drop_null_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with a null station id or timestamp."""
    return readings.filter(F.col("st_id").isNotNull() & F.col("horodatage").isNotNull())


def with_station_day(readings: DataFrame) -> DataFrame:
    """Add ``id_station`` and ``date_complete``, dropping readings with a null station id or timestamp."""
    key_columns = {
        "id_station": F.col("st_id"),
        "date_complete": F.col("horodatage").cast("date"),
    }
    return drop_null_keys(readings).withColumns(key_columns)


def daily_totals(readings: DataFrame) -> DataFrame:
    """Compute counts, sums and min/max per station-day, excluding invalid values rather than whole readings."""
    temperature = null_if_out_of_range("temp_c")
    humidity = null_if_out_of_range("hum_pct")
    return (
        with_station_day(readings)
        .groupBy(*STATION_DAY)
        .agg(
            F.count("*").alias("nb_releves"),
            F.count_if(violates_any(ranges(*SENSOR_COLUMNS))).alias("nb_invalides"),
            F.max(temperature).alias("temperature_max"),
            F.min(temperature).alias("temperature_min"),
            total(temperature).alias("temperature_somme"),
            F.count(temperature).alias("nb_temperatures"),
            total(humidity).alias("humidite_somme"),
            F.count(humidity).alias("nb_humidites"),
            F.max(null_if_out_of_range("wind_speed")).alias("wind_speed_max"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge ``daily_totals`` from separate batches of readings into one row per station-day."""
    count_columns = ("nb_releves", "nb_invalides", "nb_temperatures", "nb_humidites")
    return totals.groupBy(*STATION_DAY).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        *(
            F.sum(name).cast("decimal(18,2)").alias(name)
            for name in ("temperature_somme", "humidite_somme")
        ),
        *(F.max(name).alias(name) for name in ("temperature_max", "wind_speed_max")),
        F.min("temperature_min").alias("temperature_min"),
    )


def with_means(totals: DataFrame, scale: int = 2) -> DataFrame:
    """Add the mean temperature and humidity to ``daily_totals``, rounded once to ``scale`` decimals."""

    def compute_mean(sum_column: str, count_column: str) -> Column:
        return rounded_ratio(F.col(sum_column), F.col(count_column), scale).cast(
            "decimal(5,2)"
        )

    return totals.withColumns(
        {
            "temperature_moy": compute_mean("temperature_somme", "nb_temperatures"),
            "humidite_moyenne": compute_mean("humidite_somme", "nb_humidites"),
        }
    )


def _notice_sort_key() -> Column:
    """Build a struct that sorts the highest-priority notification first, with nulls last for each criterion."""
    precipitation = F.col("precip_mm")
    precipitation_type = F.col("type_precip")
    severity = F.col("severity_index")
    return F.struct(
        F.coalesce(-kpis.severity_rank(severity), F.lit(1)).alias("mildness"),
        precipitation.isNull().alias("no_rain"),
        (-precipitation).alias("less_rain"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") - F.col("recu_le")).alias("age"),
        precipitation_type.isNull().alias("no_type"),
        precipitation_type,
        severity.isNull().alias("no_severity"),
        severity,
        precipitation,
    )


def daily_notices(notifications: DataFrame) -> DataFrame:
    """Return the maximum valid precipitation, highest urgency and top-priority notification per station-day.

    ``governing`` holds the notification with the highest severity, then most precipitation, then latest arrival.
    """
    return (
        notifications.filter(
            F.col("station_code").isNotNull() & F.col("date_notif").isNotNull()
        )
        .groupBy(
            F.col("station_code").alias("id_station"),
            F.col("date_notif").alias("date_complete"),
        )
        .agg(
            F.max(null_if_out_of_range("precip_mm")).alias("precipitations_jour"),
            F.max(kpis.severity_rank(F.col("severity_index"))).alias("niveau_urgence"),
            F.min(_notice_sort_key()).alias("governing"),
            F.count("*").alias("nb_notifications"),
        )
    )


def merge_notices(days: DataFrame) -> DataFrame:
    """Merge ``daily_notices`` from separate batches of notifications into one row per station-day."""
    return days.groupBy(*STATION_DAY).agg(
        *(
            F.max(name).alias(name)
            for name in ("precipitations_jour", "niveau_urgence")
        ),
        F.min("governing").alias("governing"),
        F.sum("nb_notifications").alias("nb_notifications"),
    )


def daily_et0(et0: DataFrame) -> DataFrame:
    """Return the maximum valid ``et0_mm`` per station-day."""
    return (
        et0.filter(
            F.col("id_station").isNotNull()
            & F.col("date_et0").isNotNull()
            & in_range("et0_mm")
        )
        .groupBy("id_station", F.col("date_et0").alias("date_complete"))
        .agg(F.max("et0_mm").alias("et0_mm"))
    )


def with_alert_id(daily_notifications: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the lowest ``id_alerte`` matching the top-priority notification's type and severity, or null if none.

    Severity alone is not a sufficient join key, since rain, hail and snow each have their own alert types.
    """
    join_keys = ["type_precip", "severity_index"]
    alert_ids = alerts.groupBy(*join_keys).agg(F.min("id_alerte").alias("id_alerte"))
    return lookup(
        daily_notifications.withColumns(
            {name: F.col("governing")[name] for name in join_keys}
        ),
        alert_ids,
        join_keys,
        "left",
    )


def select_top_priority_alerts(
    notifications: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return the top-priority notification, its alert id and the notification count for each station-day."""
    return with_alert_id(daily_notices(notifications), alerts).select(
        F.col("id_station").alias("station_code"),
        F.col("date_complete").alias("date_notif"),
        "governing.precip_mm",
        "type_precip",
        "severity_index",
        "id_alerte",
        "nb_notifications",
    )


def daily_weather(readings: DataFrame, notifications: DataFrame) -> DataFrame:
    """Left join daily reading totals to daily notification aggregates on station and date."""
    return join_large(
        daily_totals(readings), daily_notices(notifications), STATION_DAY, "left"
    )


def daily_rollup(readings: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return daily measures, precipitation and invalid reading counts per station, including unknown stations."""
    return with_means(daily_weather(readings, notifications)).select(
        F.col("id_station").alias("st_id"),
        "date_complete",
        "temperature_max",
        "temperature_min",
        "temperature_moy",
        "humidite_moyenne",
        "wind_speed_max",
        "precipitations_jour",
        "nb_releves",
        "nb_invalides",
    )


def resolve_keys(
    readings: DataFrame, calendar: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Look up the calendar id, station code and region for each station-day in the feed; null where unmatched."""
    date_ids = calendar.groupBy("date_complete").agg(
        F.min("id_temps").alias("id_temps")
    )
    df = lookup(daily_totals(readings), date_ids, "date_complete", "left")
    df = lookup(
        df,
        stations.select("id_station", "code_station", "zone_geo"),
        "id_station",
        "left",
    )
    is_known_station = F.col("code_station").isNotNull()
    return with_region(df, regions).select(
        F.col("id_station").alias("st_id"),
        "date_complete",
        "id_temps",
        "code_station",
        F.when(is_known_station, F.col("id_region")).alias("id_region"),
        (is_known_station & F.col("region_par_defaut")).alias("region_par_defaut"),
        "nb_releves",
    )
