"""Jobs that process the raw readings and notifications before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from droughtmart.operators import conditions, daily, monitoring, sketches
from droughtmart.operators.validation import find_violations
from droughtmart.rules import READING_RULES
from droughtmart.schemas import READINGS
from droughtmart.sources import audit
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables


def daily_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the readings into daily measures per station, and add daily rainfall from the notifications.

    Out-of-range values, and readings without a station or timestamp, are excluded and written to the audit log.
    """
    tables = open_tables(spark, data_dir)
    violations = find_violations(
        tables.readings, READING_RULES, "st_id", "horodatage", "recu_le"
    )
    with Store(spark, warehouse_dir).change() as transaction:
        audit.record(
            transaction, audit.build_audit_entries(READINGS, violations, "ignored")
        )
    return daily.daily_rollup(tables.readings, tables.notifications)


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings by station and timestamp, so that resends and corrections count once."""
    return monitoring.deduplicate(open_tables(spark, data_dir).readings)


def resolve_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the calendar, station and region keys of the feed's station-days, to find any a load cannot resolve."""
    tables = open_tables(spark, data_dir)
    return daily.resolve_keys(
        tables.readings, tables.calendar, tables.stations, tables.regions
    )


def alert_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most severe notification for each station-day, and look up its alert dimension key."""
    tables = open_tables(spark, data_dir)
    return daily.select_top_priority_alerts(tables.notifications, tables.alerts)


def monitor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily arrivals and their quality issues: missing keys, unknown stations, invalid values and late data."""
    tables = open_tables(spark, data_dir)
    return monitoring.arrivals_by_day(tables.readings, tables.stations)


def reconcile_feed_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the stored facts over the dates that both cover."""
    tables = open_tables(spark, data_dir)
    return monitoring.reconcile(tables.readings, tables.facts, tables.calendar)


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List past and ongoing outages in which a station sent no readings for more than two days."""
    return monitoring.detect_outages(open_tables(spark, data_dir).readings)


def conditions_at_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each Orange or Rouge alert with its station's latest reading and peak wind in the preceding 24 hours."""
    tables = open_tables(spark, data_dir)
    return conditions.conditions_at_alerts(tables.notifications, tables.readings)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature percentiles per zone and month, for setting local heat and frost thresholds."""
    tables = open_tables(spark, data_dir)
    return sketches.temperature_quantiles(tables.readings, tables.stations)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct stations and station-days, per month and in total, in a single pass."""
    return sketches.feed_coverage(open_tables(spark, data_dir).readings)


def approx_flooding_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations that send more than 5% of the feed, with their estimated row counts."""
    return sketches.find_heavy_hitter_stations(open_tables(spark, data_dir).readings)
