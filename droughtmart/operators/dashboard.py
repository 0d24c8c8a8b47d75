"""User-facing views: the KPI dashboard and the alert list."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.operators.joins import lookup, with_match_flag
from droughtmart.operators.keys import find_superseded_records
from droughtmart.operators.star import (
    Star,
    filter_calendar_since,
    with_date,
    with_station,
)
from droughtmart.schemas import DASHBOARD

DASHBOARD_KEY = ["date_complete", "nom_station"]


def _with_alert_attributes(df: DataFrame, alerts: DataFrame) -> DataFrame:
    return lookup(
        df,
        alerts.select("id_alerte", "severity_index", "code_couleur"),
        "id_alerte",
        "left",
    )


def dashboard(star: Star, *extra_columns: str) -> DataFrame:
    """Return one row per fact with a matching date, station and region, including the category of each KPI.

    The zone comes from the station and the administrative region from the fact. ``extra_columns`` lists
    additional fact columns to append after the dashboard columns.
    """
    df = with_date(star.facts, star.calendar, "annee", "mois", "saison")
    df = with_station(
        df, star.stations, "nom_station", "ville", "zone_geo", skewed=True
    )
    df = lookup(df, star.regions.select("id_region", "region_admin"), "id_region")
    kpi_categories = {
        "categorie_idhc": kpis.deficit_category(F.col("idhc_30j")),
        "statut_temperature": kpis.heat_status(F.col("temperature_max")),
        "statut_secheresse": kpis.drought_status(F.col("jours_sans_pluie")),
        "categorie_risque": kpis.risk_category(F.col("score_risque")),
    }
    return (
        _with_alert_attributes(df, star.alerts)
        .withColumns(kpi_categories)
        .select(*DASHBOARD.schema.names, *extra_columns)
    )


def _with_date_and_region(
    facts: DataFrame, calendar: DataFrame, regions: DataFrame
) -> DataFrame:
    return lookup(
        with_date(facts, calendar),
        regions.select("id_region"),
        "id_region",
        "left_semi",
    )


def dashboard_keys(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the id, date and station name of each fact in the dashboard."""
    df = with_station(
        _with_date_and_region(facts, calendar, regions),
        stations,
        "nom_station",
        skewed=True,
    )
    return df.select("id_releve", *DASHBOARD_KEY)


def find_superseded_facts(star: Star) -> DataFrame:
    """Return audit records for facts superseded by a later-loaded fact with the same date and station name."""
    fact_keys = dashboard_keys(star.facts, star.calendar, star.stations, star.regions)
    return find_superseded_records(fact_keys, DASHBOARD_KEY, "id_releve").select(
        "id_releve",
        F.lit("unique").alias("rule"),
        F.lit("|".join(DASHBOARD_KEY)).alias("column_name"),
        F.concat_ws("|", *DASHBOARD_KEY).alias("bad_value"),
    )


def recent_dashboard(star: Star, as_of: date, lookback_days: int = 7) -> DataFrame:
    """Return dashboard rows from ``lookback_days`` before ``as_of`` onward, sorted by zone, then newest first."""
    df = dashboard(
        star.during(filter_calendar_since(star.calendar, as_of, lookback_days))
    )
    # Station name is a sort key only so that one day of a large zone can be split across partitions.
    return df.orderBy("zone_geo", F.desc("date_complete"), "nom_station")


def _count_rows_by_date(star: Star) -> dict[date, int]:
    """Return the dashboard row count for each date, newest first."""
    df = _with_date_and_region(star.facts, star.calendar, star.regions)
    matched_facts = with_match_flag(
        df, star.stations, "id_station", "known", skewed=True
    ).filter("known")
    return dict(
        sorted(matched_facts.groupBy("date_complete").count().collect(), reverse=True)
    )


def get_latest_dashboard_rows(star: Star, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` dashboard rows, each with its rank and the dashboard's total row count.

    Counting by date reads only the fact keys and identifies the few dates that need to be joined and sorted.
    """
    counts_by_date = _count_rows_by_date(star)
    row_offsets = accumulate(counts_by_date.values(), initial=0)
    latest_dates = [
        day
        for day, offset in zip(counts_by_date, row_offsets, strict=False)
        if offset < limit
    ]
    df = dashboard(
        star.during(star.calendar.filter(F.col("date_complete").isin(latest_dates))),
        "id_releve",
    )
    sort_order = [F.desc("date_complete"), F.asc("nom_station"), F.desc("id_releve")]
    return (
        df.orderBy(*sort_order)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("rang"),
            *DASHBOARD_KEY,
            "temperature_max",
            "score_risque",
            "categorie_risque",
        )
        .withColumn("nb_lignes", F.lit(sum(counts_by_date.values())).cast("bigint"))
    )


def _alert_rows(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame, alerts: DataFrame
) -> DataFrame:
    df = with_station(
        with_date(facts, calendar),
        stations,
        "nom_station",
        "ville",
        "zone_geo",
        skewed=True,
    )
    return _with_alert_attributes(df, alerts).select(
        "nom_station",
        "ville",
        "zone_geo",
        "date_complete",
        "temperature_max",
        "idhc_30j",
        "jours_sans_pluie",
        "score_risque",
        "severity_index",
        "code_couleur",
        kpis.priority().alias("priorite"),
    )


def alert_priorities(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Label each fact with a matching date and station by priority, sorted urgent first, then by descending risk.

    Risk scores have low cardinality, so date and station name are added to the sort key to avoid skew.
    """
    df = _alert_rows(facts, calendar, stations, alerts)
    return df.orderBy(
        F.desc("priorite"), F.desc_nulls_first("score_risque"), *DASHBOARD_KEY
    )


def urgent_alerts(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return urgent alerts by descending risk. The threshold predicates are pushed down to the fact scan."""
    df = _alert_rows(facts.filter(kpis.is_urgent()), calendar, stations, alerts)
    return df.orderBy(F.desc_nulls_first("score_risque"), *DASHBOARD_KEY)
