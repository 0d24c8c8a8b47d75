"""KPI reports, alert lists, health checks and bulletins."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from droughtmart.operators import bulletins, dashboard, reports
from droughtmart.schemas import ALERT_VIEW
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables

# Reports never use the system clock, so runs are reproducible. Schedulers pass their own run date.
DEFAULT_AS_OF = date(2024, 9, 15)
DEFICIT_REPORT_DAYS, RECENT_DAYS = 30, 7


def water_deficit_by_zone(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank zones by mean water deficit from 30 days before ``as_of`` onwards, to show where irrigation is needed."""
    tables = open_tables(
        spark, data_dir, facts_from=as_of - timedelta(DEFICIT_REPORT_DAYS)
    )
    return reports.water_deficit_by_zone(
        tables.facts, tables.calendar, tables.stations, as_of, DEFICIT_REPORT_DAYS
    )


def extreme_heat_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations that have exceeded 40 °C, highest maximum first, with alert and extreme-heat day counts."""
    tables = open_tables(spark, data_dir)
    return reports.extreme_heat_by_station(tables.facts, tables.stations)


def drought_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by mean dry spell length, with the longest spell and the number of drought days."""
    tables = open_tables(spark, data_dir)
    return reports.drought_by_zone(tables.facts, tables.stations)


def alert_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notifications by alert severity, zone and month."""
    tables = open_tables(spark, data_dir)
    return reports.alert_frequency(tables.notifications, tables.stations)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full dashboard directly from the current facts, without waiting for a refresh."""
    return dashboard.dashboard(open_tables(spark, data_dir).star)


def recent_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return dashboard rows from seven days before ``as_of`` onwards, ordered by zone and newest first."""
    tables = open_tables(spark, data_dir, facts_from=as_of - timedelta(RECENT_DAYS))
    return dashboard.recent_dashboard(tables.star, as_of, RECENT_DAYS)


def alert_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fact as URGENT or SURVEILLANCE, and register the result as the view ``v_alertes_urgentes``."""

    def build_priorities() -> DataFrame:
        tables = open_tables(spark, data_dir)
        return dashboard.alert_priorities(
            tables.facts, tables.calendar, tables.stations, tables.alerts
        )

    return Store(spark, data_dir).offer_view(ALERT_VIEW, build_priorities)


def urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facts that exceed a heat, deficit or risk threshold, highest risk first, for field teams to act on."""
    tables = open_tables(spark, data_dir)
    return dashboard.urgent_alerts(
        tables.facts, tables.calendar, tables.stations, tables.alerts
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the deficit, heat and risk KPIs in one row each, as a quick sanity check."""
    return reports.kpi_summary(open_tables(spark, data_dir).facts)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's row count and ten latest rows, as a data freshness check."""
    return dashboard.get_latest_dashboard_rows(open_tables(spark, data_dir).star)


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-load row counts for the five star schema tables, with the mean risk score and heat flag count."""
    return reports.load_statistics(open_tables(spark, data_dir).star)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned facts, which have no matching date, station or region and are excluded from the dashboard."""
    tables = open_tables(spark, data_dir)
    return reports.integrity_report(
        tables.facts, tables.calendar, tables.stations, tables.regions
    )


def regional_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly KPIs at zone, administrative region and network level, for drill-down."""
    tables = open_tables(spark, data_dir)
    return bulletins.regional_rollup(tables.facts, tables.calendar, tables.regions)


def top_risk_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten highest-risk stations per zone and month."""
    tables = open_tables(spark, data_dir)
    return bulletins.top_risk_stations(tables.station_days, tables.stations)


def station_current_status(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each station's latest KPIs and priority, with their age in days."""
    tables = open_tables(spark, data_dir)
    return bulletins.current_status(
        tables.facts, tables.calendar, tables.stations, as_of
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly temperature and precipitation with the same month of the previous year."""
    return bulletins.year_over_year(open_tables(spark, data_dir).station_days)


def weekly_area_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the farmland and population at risk per zone and week, from the share of urgent stations."""
    tables = open_tables(spark, data_dir)
    return bulletins.weekly_area_at_risk(tables.facts, tables.calendar, tables.regions)
