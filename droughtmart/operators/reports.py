"""KPI reports and post-load health checks.

Reports use the facts as stored, including invalid values and duplicate station-days. Station and zone reports
pre-aggregate the facts to one row per station, so the join to the station dimension is small and has no skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.functions.dates import year_and_month
from droughtmart.functions.numeric import rounded_mean, rounded_ratio, total
from droughtmart.operators.joins import with_match_flag
from droughtmart.operators.star import (
    Star,
    prune_facts_to_period,
    filter_calendar_since,
    with_date,
    with_station,
)


def _sums(*column_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]


def _mean_over_stations(data_type: str) -> Column:
    return rounded_ratio(F.sum("amount"), F.sum("values"), 1).cast(data_type)


def water_deficit_by_zone(
    facts: DataFrame,
    calendar: DataFrame,
    stations: DataFrame,
    as_of: date,
    lookback_days: int = 30,
) -> DataFrame:
    """Report each zone's mean water deficit and fact count per band, from ``lookback_days`` before ``as_of`` onward.

    ``total_stations`` counts fact rows, including those with a null deficit, which belong to no band.
    """
    deficit = F.col("idhc_30j")
    period_df = filter_calendar_since(calendar, as_of, lookback_days)
    station_stats_df = (
        with_date(prune_facts_to_period(facts, period_df), period_df)
        .groupBy("id_station")
        .agg(
            total(deficit).alias("amount"),
            F.count(deficit).alias("values"),
            F.count_if(deficit < kpis.DEFICIT_MODERATE).alias("normal"),
            F.count_if(
                deficit.between(kpis.DEFICIT_MODERATE, kpis.DEFICIT_CRITICAL)
            ).alias("modere"),
            F.count_if(deficit > kpis.DEFICIT_CRITICAL).alias("critique"),
            F.count("*").alias("total_stations"),
        )
    )
    return (
        with_station(station_stats_df, stations, "zone_geo")
        .groupBy("zone_geo")
        .agg(
            _mean_over_stations("decimal(8,1)").alias("idhc_moyen"),
            *_sums("normal", "modere", "critique", "total_stations"),
        )
        .orderBy(F.desc_nulls_first("idhc_moyen"))
    )


def extreme_heat_by_station(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Report the record high, alert and extreme day counts, and mean maximum for stations that exceeded 40 °C.

    Stations with the same name, town and zone are grouped into one row.
    """
    max_temp = F.col("temperature_max")
    group_keys = ("nom_station", "ville", "zone_geo")
    station_stats_df = facts.groupBy("id_station").agg(
        total(max_temp).alias("amount"),
        F.count(max_temp).alias("values"),
        F.max(max_temp).alias("record"),
        F.count_if(max_temp > kpis.HEAT_ALERT).alias("jours_alerte"),
        F.count_if(max_temp > kpis.HEAT_EXTREME).alias("jours_extreme"),
    )
    return (
        with_station(station_stats_df, stations, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.max("record").alias("record_chaleur"),
            *_sums("jours_alerte", "jours_extreme"),
            _mean_over_stations("decimal(5,1)").alias("moyenne"),
        )
        .filter(F.col("record_chaleur") > kpis.HEAT_ALERT)
        .orderBy(F.desc("record_chaleur"), "nom_station")
    )


def drought_by_zone(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Report each zone's mean and longest dry spell, and its fact count above each drought threshold."""
    dry_days = F.col("jours_sans_pluie")
    station_stats_df = facts.groupBy("id_station").agg(
        F.sum(dry_days).alias("amount"),
        F.count(dry_days).alias("values"),
        F.max(dry_days).alias("record"),
        F.count_if(dry_days > kpis.DROUGHT_MODERATE).alias("vigilance"),
        F.count_if(dry_days > kpis.DROUGHT_SEVERE).alias("alerte_secheresse"),
    )
    return (
        with_station(station_stats_df, stations, "zone_geo")
        .groupBy("zone_geo")
        .agg(
            _mean_over_stations("decimal(11,1)").alias("jours_secs_moyens"),
            *_sums("vigilance", "alerte_secheresse"),
            F.max("record").alias("record_secheresse"),
        )
        .orderBy(F.desc_nulls_first("jours_secs_moyens"))
    )


def alert_frequency(notifications: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the count and share of each reported severity per zone and month.

    Resent notifications that differ only in arrival time are deduplicated.
    """
    station_stats_df = (
        notifications.dropna(subset=["station_code", "date_notif"])
        .filter(F.col("severity_index").isin(*kpis.SEVERITIES))
        .drop("recu_le")
        .distinct()
        .groupBy(
            F.col("station_code").alias("id_station"),
            *year_and_month(F.col("date_notif")),
            "severity_index",
        )
        .agg(F.count("*").alias("nb_alertes"))
    )
    zone_month_keys = ("zone_geo", "annee", "mois")
    return (
        with_station(station_stats_df, stations, "zone_geo")
        .groupBy(*zone_month_keys, "severity_index")
        .agg(*_sums("nb_alertes"))
        .withColumn(
            "frequence",
            F.col("nb_alertes")
            / F.sum("nb_alertes").over(Window.partitionBy(*zone_month_keys)),
        )
    )


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Compute the fact count, mean and critical count for three KPIs in a single scan."""
    kpi_definitions = (
        ("KPI 1 - IDHC", "idhc_30j", kpis.DEFICIT_CRITICAL),
        ("KPI 2 - Température", "temperature_max", kpis.HEAT_ALERT),
        ("KPI 5 - Score Risque", "score_risque", kpis.SCORE_CRITICAL),
    )
    kpi_structs = [
        F.struct(
            F.lit(label).alias("indicateur"),
            F.count("*").alias("stations"),
            rounded_mean(F.col(name), 1).cast("decimal(8,1)").alias("moyenne"),
            F.count_if(F.col(name) > threshold).alias("critiques"),
        )
        for label, name, threshold in kpi_definitions
    ]
    return facts.agg(F.array(*kpi_structs).alias("lines")).select(F.inline("lines"))


def load_statistics(star: Star) -> DataFrame:
    """Return one row with the row counts of the five tables, the mean risk score and the temperature alert count."""
    dimensions = {
        "dates": star.calendar,
        "stations": star.stations,
        "regions": star.regions,
        "alertes": star.alerts,
    }
    return star.facts.agg(
        F.count("*").alias("releves"),
        rounded_mean(F.col("score_risque"), 1)
        .cast("decimal(5,1)")
        .alias("score_moyen"),
        F.count_if("flag_alerte_temperature").alias("alertes_temperature"),
    ).select(
        *(df.agg(F.count("*")).scalar().alias(name) for name, df in dimensions.items()),
        "*",
    )


def integrity_report(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return a one-row referential integrity report counting facts with no matching date, station or region.

    If ``facts`` is empty, the three error counts are null and ``integre`` is true.
    """
    flagged_df = with_match_flag(
        with_match_flag(facts, calendar, "id_temps", "has_date"),
        regions,
        "id_region",
        "has_region",
    )
    station_stats_df = flagged_df.groupBy("id_station").agg(
        F.count("*").alias("facts"),
        F.count_if(~F.col("has_date")).alias("erreurs_temps"),
        F.count_if(~F.col("has_region")).alias("erreurs_region"),
    )
    error_count = (
        F.col("erreurs_temps") + F.col("erreurs_station") + F.col("erreurs_region")
    )
    return (
        with_match_flag(station_stats_df, stations, "id_station", "has_station")
        .agg(
            F.coalesce(F.sum("facts"), F.lit(0)).alias("total"),
            *_sums("erreurs_temps"),
            F.sum(F.when(F.col("has_station"), 0).otherwise(F.col("facts"))).alias(
                "erreurs_station"
            ),
            *_sums("erreurs_region"),
        )
        .withColumn("integre", F.coalesce(error_count == 0, F.lit(True)))
    )
