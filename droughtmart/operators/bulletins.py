"""Weekly and monthly summaries for irrigation and relief planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.functions.numeric import mean, ratio, rounded_mean, total
from droughtmart.operators.joins import lookup
from droughtmart.operators.star import with_date, with_station
from droughtmart.rules import in_range, null_if_out_of_range


def regional_rollup(
    facts: DataFrame, calendar: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate valid values into monthly metrics per zone, per administrative region and overall.

    ``niveau`` names the rollup level, and ``*`` stands for all regions or zones. The facts are pre-aggregated to
    station-months, so only those rows are replicated for the three grouping sets.
    """
    deficit = null_if_out_of_range("idhc_30j")
    score = null_if_out_of_range("score_risque")
    max_temp = null_if_out_of_range("temperature_max")
    station_months = (
        with_date(facts, calendar, "annee", "mois")
        .groupBy("annee", "mois", "id_region", "id_station")
        .agg(
            F.count("*").alias("nb_faits"),
            total(deficit).alias("deficit_amount"),
            F.count(deficit).alias("deficit_values"),
            total(score).alias("score_amount"),
            F.count(score).alias("score_values"),
            F.max(max_temp).alias("record_chaleur"),
            F.count_if(max_temp > kpis.HEAT_ALERT).alias("nb_chaleur"),
            F.count_if(F.col("jours_sans_pluie") > kpis.DROUGHT_SEVERE).alias(
                "nb_secheresse"
            ),
        )
    )
    keys = ["annee", "mois", "region_admin", "zone_geo"]
    level = F.when(F.grouping("region_admin") == 1, "total").when(
        F.grouping("zone_geo") == 1, "region"
    )
    metrics = {
        "nb_faits": F.sum("nb_faits"),
        "nb_stations": F.count_distinct("id_station"),
        "idhc_moyen": ratio(F.sum("deficit_amount"), F.sum("deficit_values")),
        "score_moyen": ratio(F.sum("score_amount"), F.sum("score_values")),
        "record_chaleur": F.max("record_chaleur"),
        "nb_chaleur": F.sum("nb_chaleur"),
        "nb_secheresse": F.sum("nb_secheresse"),
    }
    return (
        lookup(
            station_months,
            regions.select("id_region", "region_admin", "zone_geo"),
            "id_region",
        )
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(
            level.otherwise("zone").alias("niveau"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .fillna("*", ["region_admin", "zone_geo"])
        .select("annee", "mois", "niveau", "region_admin", "zone_geo", *metrics)
    )


def top_risk_stations(
    days: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` stations with the highest mean valid score in each zone and month.

    Spark limits each task's rows to the top ``top_n`` before the shuffle, so a large zone does not cause skew.
    """
    station_months = (
        days.filter(in_range("score_risque"))
        .groupBy("id_station", "annee", "mois")
        .agg(
            rounded_mean(F.col("score_risque"), 1)
            .cast("decimal(5,1)")
            .alias("score_moyen"),
            F.count("*").alias("nb_jours"),
        )
    )
    rank_window = Window.partitionBy("zone_geo", "annee", "mois").orderBy(
        F.desc("score_moyen"), "id_station"
    )
    return (
        with_station(station_months, stations, "zone_geo")
        .withColumn("rang", F.row_number().over(rank_window))
        .filter(F.col("rang") <= top_n)
        .select(
            "zone_geo", "annee", "mois", "rang", "id_station", "score_moyen", "nb_jours"
        )
    )


def current_status(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame, as_of: date
) -> DataFrame:
    """Return each station's latest fact on or before ``as_of``, with its age in days and its priority.

    Stations without such a fact are included with null values.
    """
    metric_cols = ("temperature_max", "idhc_30j", "jours_sans_pluie", "score_risque")
    latest = (
        with_date(facts, calendar.filter(F.col("date_complete") <= as_of))
        .groupBy("id_station")
        .agg(F.max(F.struct("date_complete", "id_releve", *metric_cols)).alias("fact"))
        .select("id_station", "fact.*")
        .withColumns(
            {
                "anciennete": F.datediff(F.lit(as_of), "date_complete"),
                "priorite": kpis.priority(),
            }
        )
    )
    return (
        stations.select("id_station")
        .join(latest, "id_station", "left")
        .select("id_station", "date_complete", "anciennete", *metric_cols, "priorite")
    )


def year_over_year(days: DataFrame) -> DataFrame:
    """Return each station-month's day count, mean maximum temperature and total rainfall, with prior-year values."""
    metrics = {
        "nb_jours": F.count("*"),
        "tmax_moyenne": mean(null_if_out_of_range("temperature_max")),
        "pluie_totale": F.sum(null_if_out_of_range("precipitations_jour")).cast(
            "decimal(10,2)"
        ),
    }
    month_window = Window.partitionBy("id_station", "mois").orderBy("annee")
    has_prior_year = F.lag("annee").over(month_window) == F.col("annee") - 1
    return (
        days.groupBy("id_station", "annee", "mois")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumns(
            {
                f"{name}_avant": F.when(has_prior_year, F.lag(name).over(month_window))
                for name in metrics
            }
        )
    )


def weekly_area_at_risk(
    facts: DataFrame, calendar: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the share of urgent stations per zone and week, and the zone's area and population prorated by it."""
    weeks = calendar.select("id_temps", F.trunc("date_complete", "week").alias("lundi"))
    region_weeks = (
        lookup(facts, weeks, "id_temps")
        .groupBy("id_region", "lundi", "id_station")
        .agg(F.bool_or(kpis.is_urgent()).alias("urgent"))
        .groupBy("id_region", "lundi")
        .agg(
            F.count("*").alias("nb_stations"), F.count_if("urgent").alias("nb_urgentes")
        )
    )
    urgent_share = F.col("nb_urgentes") / F.col("nb_stations")
    return lookup(region_weeks, regions, "id_region").select(
        "zone_geo",
        "lundi",
        "nb_stations",
        "nb_urgentes",
        urgent_share.alias("taux_urgent"),
        (urgent_share * F.col("superficie_ha")).alias("hectares_exposes"),
        (urgent_share * F.col("population")).alias("population_exposee"),
    )
