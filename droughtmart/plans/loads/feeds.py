"""Loads sourced from the readings, rain and evapotranspiration feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from droughtmart.operators.calendar import build_calendar
from droughtmart.operators.daily import daily_totals
from droughtmart.operators.facts import (
    REJECTED_READINGS,
    build_facts_from_feeds,
    unusable_readings,
)
from droughtmart.operators.keys import number_rows
from droughtmart.operators.star import STATION_DAY, with_date, with_station
from droughtmart.operators.validation import find_violations
from droughtmart.operators.water import documented_kpis
from droughtmart.plans.loads.steps import (
    audit_dimensions,
    fill_if_empty,
    validate_and_refresh,
)
from droughtmart.rules import DEFICIT_WARNING
from droughtmart.schemas import (
    ALERTS,
    CALENDAR,
    DASHBOARD,
    FACTS,
    REGIONS,
    STATIONS,
    Table,
)
from droughtmart.session import run_concurrently
from droughtmart.sources import audit
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import Transaction, Store
from droughtmart.sources.tables import Tables, open_tables

DOCUMENTED_KPIS = Table("kpis_documentes")


def _write_dimensions(change: Transaction, given: Tables) -> DataFrame:
    """Overwrite the stations, seed regions and alerts if empty, and return the stations ranked by id in ``rang``."""
    stations, *_ = run_concurrently(
        change.spark,
        lambda: change.replace(
            STATIONS, number_rows(given.stations, "id_station", "rang"), "rang"
        ),
        partial(fill_if_empty, change, REGIONS, given.regions),
        partial(fill_if_empty, change, ALERTS, given.alerts),
    )
    return stations


def _write_facts(
    change: Transaction,
    totals: DataFrame,
    notices: DataFrame,
    stations: DataFrame,
    strict: bool,
) -> DataFrame:
    """Rebuild the calendar, facts and dashboard from the readings' daily totals, and return the facts.

    ``stations`` is the output of ``_write_dimensions``.
    """
    change.replace(CALENDAR, build_calendar(with_station(totals, stations)))
    star = Tables(change.read).star._replace(stations=stations)
    facts, _ = run_concurrently(
        change.spark,
        lambda: change.replace(
            FACTS, build_facts_from_feeds(totals, notices, star, change.started_at)
        ),
        partial(audit_dimensions, change, strict),
    )
    validate_and_refresh(change, strict)
    return facts


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from the feeds and return the new facts. This is the main load.

    Facts, dashboard, calendar and stations are truncated and reloaded; regions and alerts are kept.
    Readings without a timestamp or a known station are quarantined. Everything is published atomically, so
    a failed load raises, leaves the existing warehouse unchanged, and is safe to rerun.

    The readings, including those ingested from files, are scanned twice: for daily totals and for rejected
    rows. The calendar contains the dates that have facts. Dimension rule violations are logged, as is a
    missing default region; with ``strict``, either fails the load.
    """
    tables = open_tables(spark, data_dir, warehouse_dir)
    readings = tables.readings
    with Store(spark, warehouse_dir).change() as change:
        change.truncate(FACTS, DASHBOARD, CALENDAR, STATIONS)
        totals, stations = run_concurrently(
            spark,
            partial(materialise, daily_totals(readings), "daily-totals"),
            partial(_write_dimensions, change, tables),
        )
        facts, _ = run_concurrently(
            spark,
            partial(
                _write_facts, change, totals, tables.notifications, stations, strict
            ),
            lambda: change.replace(
                REJECTED_READINGS, unusable_readings(readings, totals, stations)
            ),
        )
    return with_date(facts, change.read(CALENDAR)).select(
        *STATION_DAY,
        "id_region",
        "temperature_max",
        "temperature_min",
        "temperature_moy",
        "humidite_moyenne",
        "precipitations_jour",
        "wind_speed_max",
        "idhc_30j",
        "jours_sans_pluie",
        "score_risque",
        "niveau_stress_hydrique",
        "flag_alerte_temperature",
        "qualite_donnee",
        "source_donnee",
    )


def load_documented_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute and store the KPIs using their full definitions: a true 30-day deficit and an alert-weighted score.

    The main load only approximates the deficit from one day's rainfall. Deficits above 500 mm are kept and
    logged as warnings. Each run overwrites the table.
    """
    tables = open_tables(spark, data_dir, warehouse_dir)
    kpis = documented_kpis(
        tables.readings, tables.notifications, tables.et0, tables.stations
    )
    with Store(spark, warehouse_dir).change() as change:
        stored = change.replace(DOCUMENTED_KPIS, kpis)
        warnings = find_violations(stored, [DEFICIT_WARNING], *STATION_DAY)
        audit.record(
            change, audit.build_audit_entries(DOCUMENTED_KPIS, warnings, "kept")
        )
    return stored
