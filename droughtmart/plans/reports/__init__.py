"""Read-only reports on the fact table."""

from droughtmart.plans.reports.jobs import (
    alert_frequency,
    alert_priorities,
    dashboard_kpis,
    drought_by_zone,
    extreme_heat_by_station,
    integrity_report,
    kpi_summary,
    latest_readings,
    load_statistics,
    recent_dashboard,
    regional_kpi_rollup,
    station_current_status,
    top_risk_stations,
    urgent_alerts,
    water_deficit_by_zone,
    weekly_area_at_risk,
    year_over_year,
)

__all__ = [
    "alert_frequency",
    "alert_priorities",
    "dashboard_kpis",
    "drought_by_zone",
    "extreme_heat_by_station",
    "integrity_report",
    "kpi_summary",
    "latest_readings",
    "load_statistics",
    "recent_dashboard",
    "regional_kpi_rollup",
    "station_current_status",
    "top_risk_stations",
    "urgent_alerts",
    "water_deficit_by_zone",
    "weekly_area_at_risk",
    "year_over_year",
]
