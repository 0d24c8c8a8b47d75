"""Dry spell and heat wave detection. Inputs must have one row per station and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.operators.star import STATION_DAY, station_window, with_day_number
from droughtmart.rules import in_range, null_if_out_of_range


def _is_dry() -> Column:
    return F.col("precipitations_jour") == 0


def _is_wet() -> Column:
    return F.col("precipitations_jour") > 0


def _cumulative(aggregate: Column) -> Column:
    return aggregate.over(
        station_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_dry_days(daily_df: DataFrame, initial_count: Column | int = 0) -> DataFrame:
    """Set ``jours_sans_pluie`` to the number of dry days since the last wet day.

    Days with unknown rainfall neither increment nor reset the count.
    ``initial_count`` is the station's count before its first row, and may be null.
    """
    running_dry_count = F.col("_dry_so_far")
    count_at_last_rain = F.coalesce(
        _cumulative(F.max(F.when(_is_wet(), running_dry_count))),
        -F.lit(initial_count),
        F.lit(0),
    )
    return (
        with_day_number(daily_df)
        .withColumn("_dry_so_far", _cumulative(F.count_if(_is_dry())))
        .withColumn(
            "jours_sans_pluie", (running_dry_count - count_at_last_rain).cast("int")
        )
        .drop("_dry_so_far")
    )


def dry_spells(daily_df: DataFrame) -> DataFrame:
    """Compute the dry spell length and drought status for each station-day.

    ``jours_stricts`` is the conservative count: consecutive days known to be dry. A missing day or
    unknown rainfall resets it.
    """
    day = F.col("day")
    is_prev_day_dry = (
        F.lag(F.when(_is_dry(), day)).over(station_window()).eqNullSafe(day - 1)
    )
    run_length = day - _cumulative(F.max("run_start")) + 1
    return (
        with_dry_days(daily_df)
        .withColumn("run_start", F.when(~is_prev_day_dry, day))
        .select(
            *STATION_DAY,
            "jours_sans_pluie",
            F.when(_is_dry(), run_length).otherwise(0).alias("jours_stricts"),
            kpis.drought_status(F.col("jours_sans_pluie")).alias("statut_secheresse"),
        )
    )


def drought_episodes(daily_df: DataFrame) -> DataFrame:
    """Find episodes of more than ten dry days between wet days, each with the rainfall that ended it, if any."""
    dry_date, wet_date = (
        F.when(condition, F.col("date_complete"))
        for condition in (_is_dry(), _is_wet())
    )
    # Count only preceding wet days, so that each wet day is grouped with the dry spell it ends.
    prior_wet_count = F.count_if(_is_wet()).over(
        station_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_day_number(daily_df.filter(in_range("precipitations_jour")))
        .withColumn("episode", prior_wet_count)
        .groupBy("id_station", "episode")
        .agg(
            F.min(dry_date).alias("debut"),
            F.max(dry_date).alias("fin"),
            F.count(dry_date).alias("nb_jours_secs"),
            kpis.drought_status(F.count(dry_date)).alias("statut_secheresse"),
            F.max(wet_date).alias("date_pluie"),
            F.max(F.when(_is_wet(), F.col("precipitations_jour"))).alias("pluie_mm"),
        )
        .filter(F.col("nb_jours_secs") > kpis.DROUGHT_MODERATE)
        .drop("episode")
    )


def heat_waves(daily_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates with a valid maximum above 40 °C, and each run's peak."""
    max_temp = F.col("temperature_max")
    # Gaps and islands: the day number minus the row number is constant across consecutive dates.
    wave_id = F.col("day") - F.row_number().over(station_window())
    return (
        with_day_number(
            daily_df.filter(null_if_out_of_range("temperature_max") > kpis.HEAT_ALERT)
        )
        .withColumn("wave", wave_id)
        .groupBy("id_station", "wave")
        .agg(
            F.min("date_complete").alias("debut"),
            F.max("date_complete").alias("fin"),
            F.count("*").alias("nb_jours"),
            F.count_if(max_temp > kpis.HEAT_EXTREME).alias("nb_extremes"),
            F.max(max_temp).alias("pic"),
            F.max_by("date_complete", F.struct(max_temp, -F.col("day"))).alias(
                "date_pic"
            ),
        )
        .filter(F.col("nb_jours") >= min_days)
        .drop("wave")
    )
