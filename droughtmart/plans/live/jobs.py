"""Jobs that build each live table by replaying the recorded feeds as streams, with restarts between batches.

To process a feed as it arrives, pass the same live table to ``droughtmart.streaming.live.start``.
"""

from pyspark.sql import DataFrame, SparkSession

from droughtmart.sources.tables import open_tables
from droughtmart.streaming.live import replay
from droughtmart.streaming.rain import DrySpell, ReadingsUnderAlert, WaterDeficit
from droughtmart.streaming.readings import (
    DailyRollup,
    HeatAlerts,
    LatestReading,
    ZoneHeatWindows,
)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's daily measures as readings arrive, including late data."""
    return replay(DailyRollup(), open_tables(spark, data_dir).readings)


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a heat alert as soon as a reading crosses a threshold, once per station, day and level."""
    tables = open_tables(spark, data_dir)
    return replay(HeatAlerts(tables.stations), tables.readings)


def stream_zone_heat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each zone's temperature over sliding 24-hour windows as readings arrive."""
    tables = open_tables(spark, data_dir)
    return replay(ZoneHeatWindows(tables.stations), tables.readings)


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each station's latest valid reading, for a live map."""
    return replay(LatestReading(), open_tables(spark, data_dir).readings)


def stream_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's current dry spell, and correct it when a notification arrives late."""
    return replay(DrySpell(), open_tables(spark, data_dir).notifications)


def stream_water_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's current 30-day water deficit as rain notifications arrive."""
    tables = open_tables(spark, data_dir)
    return replay(WaterDeficit(tables.et0), tables.notifications)


def stream_readings_under_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the readings and notifications streams to find readings from station-days with a rain alert."""
    tables = open_tables(spark, data_dir)
    return replay(ReadingsUnderAlert(), tables.readings, tables.notifications)
