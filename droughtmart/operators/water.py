"""Water deficit calculations: evapotranspiration minus rainfall, accumulated over time.

``daily_df`` always has one row per station and date, with ``et0_mm`` either supplied by the external
service or derived. A day contributes only if it has both ``et0_mm`` and valid rainfall; missing values
are not imputed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.functions.fields import parse_field
from droughtmart.operators.daily import daily_et0, daily_notices, daily_totals
from droughtmart.operators.deliveries import deduplicate_lines
from droughtmart.operators.joins import join_large, lookup
from droughtmart.operators.scoring import with_scores
from droughtmart.operators.star import (
    STATION_DAY,
    prune_facts_to_period,
    station_days,
    trailing_sum,
    with_date,
    with_day_number,
)
from droughtmart.rules import in_range, null_if_out_of_range
from droughtmart.schemas import FACTS

_BLOCK_DAYS = 32


def with_service_et0(daily_df: DataFrame, et0: DataFrame) -> DataFrame:
    """Add ``et0_mm`` from the external service, or null where it is missing."""
    return join_large(daily_df, daily_et0(et0), STATION_DAY, "left")


def _daily_water_balance() -> Column:
    return F.col("et0_mm") - null_if_out_of_range("precipitations_jour")


def _count_days_in_window(balance: Column) -> Column:
    return trailing_sum(balance.isNotNull().cast("int"), kpis.DEFICIT_WINDOW_DAYS)


def _window_deficit(balance: Column) -> Column:
    """Sum ``balance`` over the last 30 calendar days, then floor at 0. Return null if no day has a balance."""
    deficit = F.greatest(trailing_sum(balance, kpis.DEFICIT_WINDOW_DAYS), F.lit(0))
    return F.when(_count_days_in_window(balance) > 0, deficit.cast("decimal(8,2)"))


def rolling_deficit(daily_df: DataFrame) -> DataFrame:
    """Compute the rolling 30-day deficit, its contributing day count, its category and an out-of-range flag."""
    balance = F.col("balance")
    deficit = F.col("idhc_30j")
    return (
        with_day_number(daily_df)
        .withColumn("balance", _daily_water_balance())
        .select(
            *STATION_DAY,
            _window_deficit(balance).alias("idhc_30j"),
            _count_days_in_window(balance).alias("nb_jours"),
        )
        .withColumn("categorie_idhc", kpis.deficit_category(deficit))
        .withColumn(
            "hors_limite", F.coalesce(deficit > kpis.DEFICIT_CEILING, F.lit(False))
        )
    )


def documented_kpis(
    readings: DataFrame, notifications: DataFrame, et0: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the actual 30-day deficit, the alert-weighted score and the priority directly from the feeds.

    Return one row per known station and date with a reading. Days without a reading still contribute
    to the deficit.
    """
    notices_with_et0 = join_large(
        daily_notices(notifications), daily_et0(et0), STATION_DAY, "left"
    )
    daily_df = (
        with_day_number(
            join_large(daily_totals(readings), notices_with_et0, STATION_DAY, "full")
        )
        .withColumn("balance", _daily_water_balance())
        .withColumn("idhc_30j", _window_deficit(F.col("balance")))
        .filter(F.col("nb_releves").isNotNull())
        .withColumn(
            "niveau_urgence", F.coalesce("niveau_urgence", F.lit(0)).cast("smallint")
        )
    )
    matched_df = lookup(daily_df, stations.select("id_station"), "id_station")
    return with_scores(matched_df, kpis.DOCUMENTED_FORMULA).select(
        *STATION_DAY,
        "temperature_max",
        "precipitations_jour",
        "niveau_urgence",
        "idhc_30j",
        "score_risque",
        kpis.priority().alias("priorite"),
    )


def get_latest_rain_corrections(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest delivered rainfall that parses to a valid amount for each station-day, as ``new_rain``."""
    rain_col = "precipitations_jour"
    valid_lines = lines.withColumn(
        rain_col, parse_field(F.col(rain_col), FACTS.schema[rain_col].dataType)
    ).filter(in_range(rain_col))
    return deduplicate_lines(with_date(valid_lines, calendar), STATION_DAY).select(
        *STATION_DAY, F.col(rain_col).alias("new_rain")
    )


def restated_deficits(
    facts: DataFrame, lines: DataFrame, et0: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the old and new values of the 30-day deficits changed by delivered rainfall corrections.

    A correction also affects the next 29 days, and each affected day has a 29-day lookback. Data more
    than 29 days outside the delivered date range is not read.
    """
    padding_days = kpis.DEFICIT_WINDOW_DAYS - 1
    start_date, end_date = (
        with_date(lines, calendar)
        .agg(
            F.date_sub(F.min("date_complete"), padding_days),
            F.date_add(F.max("date_complete"), padding_days),
        )
        .first()
    )
    period = calendar.filter(F.col("date_complete").between(start_date, end_date))
    daily_df = with_day_number(
        station_days(prune_facts_to_period(facts, period), period)
    )
    daily_df = with_service_et0(
        daily_df, et0.filter(F.col("date_et0").between(start_date, end_date))
    )
    return (
        join_large(
            daily_df, get_latest_rain_corrections(lines, calendar), STATION_DAY, "left"
        )
        .withColumns(
            {
                "before": _daily_water_balance(),
                "after": F.coalesce(
                    F.col("et0_mm") - F.col("new_rain"), _daily_water_balance()
                ),
            }
        )
        .select(
            *STATION_DAY,
            _window_deficit(F.col("before")).alias("idhc_avant"),
            _window_deficit(F.col("after")).alias("idhc_apres"),
        )
        .filter(~F.col("idhc_avant").eqNullSafe(F.col("idhc_apres")))
    )


def bounded_cumulative_deficit(
    daily_df: DataFrame, ceiling: int = kpis.DEFICIT_CEILING
) -> DataFrame:
    """Compute each station's cumulative deficit, clamped to 0..``ceiling`` mm after every day.

    Clamping makes each day depend on the previous result, so a running sum cannot be used. However, a
    block of days reduces to a single add-and-clamp step: add the block's total balance, then clamp between
    the results of starting the block at 0 and at the ceiling. Each block is therefore summarised
    independently, the preceding summaries are folded to get its initial deficit, and the daily values are
    computed from there. Intermediate amounts are integer hundredths of a millimetre.
    """
    zero, max_deficit = F.lit(0), F.lit(ceiling * 100)

    def apply_day(deficit: Column, delta: Column) -> Column:
        return F.least(F.greatest(deficit + F.coalesce(delta, zero), zero), max_deficit)

    def apply_block(deficit: Column, block: Column) -> Column:
        return F.least(
            F.greatest(deficit + block["balance"], block["from_empty"]),
            block["from_full"],
        )

    def append_deficit(deficits: Column, delta: Column) -> Column:
        return F.concat(deficits, F.array(apply_day(F.element_at(deficits, -1), delta)))

    deltas = F.col("days.step")
    block_summary = F.struct(
        "balance",
        F.aggregate(deltas, zero, apply_day).alias("from_empty"),
        F.aggregate(deltas, max_deficit, apply_day).alias("from_full"),
    )
    preceding_window = (
        Window.partitionBy("id_station")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_day_number(daily_df)
        .select(
            *STATION_DAY,
            "day",
            (_daily_water_balance() * 100).cast("int").alias("step"),
        )
        .repartition("id_station")
        .groupBy("id_station", F.floor(F.col("day") / _BLOCK_DAYS).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("date_complete", "step"))).alias(
                "days"
            ),
            F.coalesce(F.sum("step"), zero).cast("int").alias("balance"),
        )
        .withColumn("earlier", F.collect_list(block_summary).over(preceding_window))
        .withColumn("opening", F.aggregate("earlier", zero, apply_block))
        .withColumn(
            "levels",
            F.slice(
                F.aggregate(deltas, F.array("opening"), append_deficit),
                2,
                F.size("days"),
            ),
        )
        .select("id_station", F.inline(F.arrays_zip("days", "levels")))
        .select(
            "id_station",
            "days.date_complete",
            (F.col("levels") * F.expr("0.01")).cast("decimal(8,2)").alias("deficit"),
            F.col("days.step").isNotNull().alias("jour_compte"),
        )
    )
