"""Data quality checks across rows and tables: uniqueness, referential integrity, completeness and label consistency."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.operators.dashboard import DASHBOARD_KEY, dashboard_keys
from droughtmart.operators.joins import join_large, lookup, with_match_flag
from droughtmart.operators.keys import find_duplicate_keys
from droughtmart.operators.star import Star, with_date
from droughtmart.operators.validation import find_violations
from droughtmart.rules import (
    ALERT_RULES,
    CALENDAR_RULES,
    REGION_RULES,
    STATION_RULES,
    Rule,
    in_range,
)
from droughtmart.schemas import ALERTS, CALENDAR, REGIONS, STATIONS, Table

# Hail and snow are graded by their damage, not by precipitation amount.
SOLID_PRECIPITATION = ("Grêle", "Neige")


def with_foreign_key_checks(
    df: DataFrame, **dimensions: DataFrame
) -> tuple[DataFrame, tuple[Rule, ...]]:
    """Add a match flag for each foreign key, and return the result with rules that fail on unmatched, non-null keys."""
    for key, dimension in dimensions.items():
        df = with_match_flag(df, dimension, key, f"_known_{key}", skewed=True)
    return df, tuple(
        Rule("reference", key, f"{key} IS NOT NULL AND NOT _known_{key}")
        for key in dimensions
    )


def orphan_facts(star: Star) -> DataFrame:
    """Return one row per fact and foreign key missing from its dimension, scanning the facts once."""
    flagged_facts, rules = with_foreign_key_checks(
        star.facts,
        id_temps=star.calendar,
        id_region=star.regions,
        id_alerte=star.alerts,
        id_station=star.stations,
    )
    return find_violations(flagged_facts, rules, "id_releve").select(
        "id_releve",
        "column_name",
        F.col("bad_value").cast("bigint").alias("id_manquant"),
    )


def find_duplicate_warehouse_keys(
    facts: DataFrame,
    calendar: DataFrame,
    stations: DataFrame,
    regions: DataFrame,
    delivered_stations: DataFrame,
) -> DataFrame:
    """Return duplicate values of the four keys that the dashboard and the loads require to be unique."""
    duplicates = [
        find_duplicate_keys(facts, "station_day", "id_station", "id_temps"),
        find_duplicate_keys(
            dashboard_keys(facts, calendar, stations, regions),
            "dashboard",
            *DASHBOARD_KEY,
        ),
        find_duplicate_keys(stations, "station_name", "nom_station"),
        find_duplicate_keys(
            delivered_stations.filter(F.col("code_station").isNotNull()),
            "delivered_code",
            "code_station",
        ),
    ]
    return reduce(DataFrame.union, duplicates)


def _duplicate_key_violations(
    df: DataFrame, id_column: str, natural_key: str
) -> DataFrame:
    """Return one violation per duplicated ``natural_key`` value, reported against the highest id that has it."""
    key_counts = df.groupBy(natural_key).agg(
        F.max(id_column).alias(id_column), F.count("*").alias("holders")
    )
    return find_violations(
        key_counts, [Rule("unique", natural_key, "holders > 1")], id_column
    )


def validate_dimensions(
    calendar: DataFrame, stations: DataFrame, regions: DataFrame, alerts: DataFrame
) -> list[tuple[Table, DataFrame]]:
    """Return each dimension's violations: failed rules, duplicate natural keys, and zones without a region."""
    flagged_stations, zone_rules = with_foreign_key_checks(
        stations, zone_geo=regions.select("zone_geo").distinct()
    )
    return [
        (CALENDAR, find_violations(calendar, CALENDAR_RULES, "id_temps")),
        (CALENDAR, _duplicate_key_violations(calendar, "id_temps", "date_complete")),
        (
            STATIONS,
            find_violations(
                flagged_stations, (*STATION_RULES, *zone_rules), "id_station"
            ),
        ),
        (STATIONS, _duplicate_key_violations(stations, "id_station", "code_station")),
        (REGIONS, find_violations(regions, REGION_RULES, "id_region")),
        (REGIONS, _duplicate_key_violations(regions, "id_region", "zone_geo")),
        (ALERTS, find_violations(alerts, ALERT_RULES, "id_alerte")),
    ]


def find_unmatched_zones(
    stations: DataFrame, regions: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the zones found in only one of ``stations`` and ``regions``, with affected station and fact counts."""
    unmatched_stations = lookup(
        stations, regions.select("zone_geo"), "zone_geo", "left_anti"
    )
    without_region = (
        unmatched_stations.join(
            facts.groupBy("id_station").count(), "id_station", "left"
        )
        .groupBy("zone_geo", F.lit("sans_region").alias("probleme"))
        .agg(
            F.count("*").alias("nb_stations"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("nb_faits"),
        )
    )
    without_station = (
        regions.select("zone_geo")
        .subtract(stations.select("zone_geo").distinct())
        .select("zone_geo", F.lit("sans_station"), F.lit(0), F.lit(0))
    )
    return without_region.union(without_station)


def find_mislabelled_notifications(notifications: DataFrame) -> DataFrame:
    """Return rain notifications whose declared type or severity does not exactly match that expected for the amount."""
    precip_mm = F.col("precip_mm")
    precip_type = F.col("type_precip")
    severity = F.col("severity_index")
    return (
        notifications.filter(
            in_range("precip_mm")
            & (precip_type.isNull() | ~precip_type.isin(*SOLID_PRECIPITATION))
        )
        .select("station_code", "date_notif", precip_mm, precip_type, severity)
        .withColumns(
            {
                "type_attendu": kpis.precipitation_type(precip_mm),
                "severite_attendue": kpis.rain_severity(precip_mm),
            }
        )
        .filter(
            ~(
                precip_type.eqNullSafe(F.col("type_attendu"))
                & severity.eqNullSafe(F.col("severite_attendue"))
            )
        )
    )


def missing_station_days(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the days on which each active station has no fact, within the overall date range of the facts.

    Each station-month is encoded as a bitmask of days, which avoids a cross join of stations and dates:
    only months with a gap are exploded into days.
    """
    day = F.col("date_complete")
    install_date = F.col("date_installation")
    day_bits = calendar.select(
        "id_temps",
        day,
        F.trunc(day, "month").alias("month"),
        F.expr("shiftleft(1, day(date_complete) - 1) AS bit"),
    )
    start_date, end_date = (
        with_date(facts, calendar).agg(F.min(day), F.max(day)).first()
    )
    expected_months = (
        day_bits.filter(day.between(start_date, end_date))
        .groupBy("month")
        .agg(F.bit_or("bit").alias("expected"))
        .agg(F.collect_list(F.struct("month", "expected")))
        .scalar()
    )
    expected = (
        stations.filter(F.col("actif").isNull() | F.col("actif"))
        .withColumn("months", expected_months)
        .select("id_station", "zone_geo", install_date, F.inline("months"))
    )
    loaded = (
        lookup(facts, day_bits, "id_temps")
        .groupBy("id_station", "month")
        .agg(F.bit_or("bit").alias("loaded"))
    )
    return (
        join_large(expected, loaded, ["id_station", "month"], "left")
        .withColumn("missing", F.expr("expected & ~coalesce(loaded, 0)"))
        .filter(F.col("missing") != 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.bit_get("missing", "offset") == 1)
        .withColumn("date_complete", F.date_add("month", F.col("offset")))
        .filter(install_date.isNull() | (day >= install_date))
        .select("id_station", day, "zone_geo")
    )
