"""Weather conditions in the lookback window before each severe alert."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions.dates import hours_since_epoch, hour_interval
from droughtmart.operators.daily import with_station_day
from droughtmart.operators.joins import lookup_skewed
from droughtmart.operators.star import STATION_DAY
from droughtmart.rules import null_if_out_of_range
from droughtmart.sources.scratch import materialise

SEVERE_ALERT_LEVELS = ("Orange", "Rouge")


def _get_lookback_readings(
    readings: DataFrame, alerts: DataFrame, lookback_hours: int
) -> DataFrame:
    """Return readings for station-days in any alert's lookback window, aggregated by station and timestamp."""
    start_date, end_date = (
        ts.cast("date")
        for ts in (F.col("recu_le") - hour_interval(lookback_hours), F.col("recu_le"))
    )
    lookback_days = (
        alerts.select("station_code", F.explode(F.sequence(start_date, end_date)))
        .toDF(*STATION_DAY)
        .distinct()
    )
    return (
        lookup_skewed(
            with_station_day(readings),
            materialise(lookback_days, "days-before-alerts"),
            STATION_DAY,
            "left_semi",
        )
        .withColumns(
            {
                "station_code": F.col("st_id"),
                "hour": hours_since_epoch(F.col("horodatage")),
            }
        )
        .groupBy("station_code", "hour", F.col("horodatage").alias("time"))
        .agg(
            F.count("*").alias("nb_releves"),
            F.max(null_if_out_of_range("wind_speed")).alias("vent_max"),
            F.max(F.struct("horodatage", "recu_le", "temp_c", "hum_pct")).alias("last"),
        )
    )


def conditions_at_alerts(
    notifications: DataFrame, readings: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Return the reading count, maximum wind and latest reading in each Orange or Rouge alert's lookback window.

    A range join would pair every alert of a high-volume station with each of its readings. Instead, each
    alert is exploded into one probe row per clock hour that its window overlaps, and the probes are sorted
    together with that station-hour's readings. The probe in the first hour takes the running aggregates from
    the window start onward; the others take those up to the alert time. The work is therefore linear, and
    each window partition holds only one hour of one station.
    """
    if lookback_hours < 1:
        raise ValueError("look_back_hours must be at least 1.")
    alert_time = F.col("recu_le")
    is_first_hour = F.col("back") == lookback_hours
    is_severe = F.col("station_code").isNotNull() & F.col("severity_index").isin(
        *SEVERE_ALERT_LEVELS
    )
    alerts = (
        notifications.filter(is_severe).select("station_code", alert_time).distinct()
    )
    probes = (
        alerts.withColumn(
            "back", F.explode(F.sequence(F.lit(0), F.lit(lookback_hours)))
        )
        .withColumn("hour", hours_since_epoch(alert_time) - F.col("back"))
        .withColumn(
            "time",
            F.when(is_first_hour, alert_time - hour_interval(lookback_hours)).otherwise(
                alert_time
            ),
        )
    )
    # A probe sorts just after a reading with the same timestamp, which makes the window start exclusive
    # and the window end inclusive.
    station_hour_window = Window.partitionBy("station_code", "hour")
    ascending_window, descending_window = (
        station_hour_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for order in (
            [F.asc("time"), F.asc_nulls_first("back")],
            [F.desc("time"), F.desc_nulls_last("back")],
        )
    )

    def compute_running_aggregate(agg_expr: Column) -> Column:
        return F.when(is_first_hour, agg_expr.over(descending_window)).otherwise(
            agg_expr.over(ascending_window)
        )

    agg_exprs = {
        "nb_releves": F.sum("nb_releves"),
        "vent_max": F.max("vent_max"),
        "last": F.max("last"),
    }
    return (
        probes.unionByName(
            _get_lookback_readings(readings, alerts, lookback_hours),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: compute_running_aggregate(agg_expr)
                for name, agg_expr in agg_exprs.items()
            }
        )
        .filter(F.col("back").isNotNull())
        .groupBy("station_code", "recu_le")
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .fillna(0, ["nb_releves"])
        .select(
            "station_code",
            "recu_le",
            "nb_releves",
            "vent_max",
            "last.horodatage",
            "last.temp_c",
            "last.hum_pct",
        )
    )
