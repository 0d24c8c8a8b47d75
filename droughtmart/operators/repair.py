"""Replace outliers using station history and impute missing measures from means by zone and season."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions.numeric import rounded_ratio, total
from droughtmart.operators.joins import lookup, lookup_skewed
from droughtmart.operators.star import (
    STATION_DAY,
    station_window,
    with_date,
    with_day_number,
    with_station,
)
from droughtmart.operators.validation import violates_any
from droughtmart.rules import RANGES, in_range, ranges, required, null_if_out_of_range
from droughtmart.schemas import FACTS, MEASURE_COLUMNS
from droughtmart.sources.scratch import materialise

LOOK_BACK_DAYS = 7

# Wide enough for any of the measures.
_COMMON_MEASURE_TYPE = "decimal(7,2)"


class TemperatureOffsets(NamedTuple):
    """Offsets, in °C, subtracted from the daily maximum to estimate the mean and minimum temperatures."""

    mean: int
    minimum: int


LOADER_OFFSETS = TemperatureOffsets(mean=3, minimum=8)
FACT_FILE_OFFSETS = TemperatureOffsets(mean=5, minimum=10)


def has_outlier() -> Column:
    """Return a non-null condition that is true if any measure of a fact is out of range."""
    return F.coalesce(violates_any(ranges(*MEASURE_COLUMNS)), F.lit(False))


def has_missing_measure() -> Column:
    """Return a condition that is true if any measure of a fact is null."""
    return violates_any(required(*MEASURE_COLUMNS))


def _repair_struct(needs_repair: Column, measure: str, **details: Column) -> Column:
    fields = (value.alias(name) for name, value in details.items())
    return F.when(needs_repair, F.struct(F.lit(measure).alias("mesure"), *fields))


def explode_repairs(
    df: DataFrame, repairs_column: str, *passthrough_columns: str
) -> DataFrame:
    """Explode ``replacements`` or ``imputations`` into one row per repair, with ``passthrough_columns`` first."""
    return df.select(*passthrough_columns, F.inline(repairs_column)).filter(
        F.col("mesure").isNotNull()
    )


def replacement_findings(df: DataFrame, key_column: str) -> DataFrame:
    """Build audit table findings for the outliers replaced by ``replace_outliers``."""
    return explode_repairs(df, "replacements", key_column).selectExpr(
        key_column,
        "'range' AS rule",
        "mesure AS column_name",
        "valeur_origine AS bad_value",
    )


def imputation_findings(df: DataFrame, key_column: str) -> DataFrame:
    """Build audit table findings for the nulls filled by ``impute``."""
    imputed_df = explode_repairs(df, "imputations", key_column).filter(
        F.col("valeur_imputee").isNotNull()
    )
    return imputed_df.selectExpr(
        key_column, "'missing' AS rule", "mesure AS column_name", "NULL AS bad_value"
    )


def get_outlier_context(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the facts for each outlier's station-day and that station's preceding week.

    Outliers are rare, so this filters out nearly all facts before the shuffles in ``replace_outliers``.
    """
    day = F.col("date_complete")
    context_keys_df = (
        with_date(facts.filter(has_outlier()), calendar)
        .select(
            "id_station",
            F.explode(F.sequence(F.date_sub(day, LOOK_BACK_DAYS), day)).alias(
                "date_complete"
            ),
        )
        .distinct()
    )
    context_keys_df = materialise(context_keys_df, "days-around-outliers")
    return lookup_skewed(
        with_date(facts, calendar), context_keys_df, STATION_DAY, "left_semi"
    ).drop("date_complete")


def replace_outliers(daily_df: DataFrame) -> DataFrame:
    """Replace each out-of-range measure with the mean of the station's valid values over the preceding week.

    ``daily_df`` must have one row per station-day. If the window has no valid values, the measure becomes null.
    Means use the original values, so replacements do not cascade. Changes are recorded in ``replacements``.
    """
    lookback_window = station_window().rangeBetween(-LOOK_BACK_DAYS, -1)
    repair_structs, repaired_columns = {}, {}
    for name, data_type in FACTS.types(*MEASURE_COLUMNS).items():
        is_outlier = ~in_range(name)
        valid_count = F.count(null_if_out_of_range(name)).over(lookback_window)
        mean = rounded_ratio(
            F.sum(null_if_out_of_range(name)).over(lookback_window), valid_count, 2
        ).cast(_COMMON_MEASURE_TYPE)
        original = F.col(name).cast(_COMMON_MEASURE_TYPE)
        repair = _repair_struct(
            is_outlier,
            name,
            valeur_origine=original,
            valeur_corrigee=mean,
            nb_valeurs=valid_count,
        )
        repair_structs[f"_{name}"] = repair
        repaired_columns[name] = F.when(
            is_outlier, F.col(f"_{name}.valeur_corrigee").cast(data_type)
        ).otherwise(F.col(name))
    return (
        with_day_number(daily_df)
        .withColumns(repair_structs)
        .withColumn(
            "replacements",
            F.when(has_outlier(), F.array_compact(F.array(*repair_structs))),
        )
        .withColumns(repaired_columns)
        .drop("day", *repair_structs)
    )


def apply_replacements(facts: DataFrame, repaired_df: DataFrame) -> DataFrame:
    """Return all facts with the measures from ``repaired_df`` applied. Only facts with an outlier are joined."""
    new_measures_df = repaired_df.select(
        "id_releve", F.struct(*MEASURE_COLUMNS).alias("_new")
    )
    measures = F.coalesce("_new", F.struct(*MEASURE_COLUMNS))
    updated_df = lookup(
        facts.filter(has_outlier()), new_measures_df, "id_releve", "left"
    ).withColumns({name: measures[name] for name in MEASURE_COLUMNS})
    return facts.filter(~has_outlier()).unionByName(updated_df.drop("_new"))


def zone_season_means(
    df: DataFrame, calendar: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the count and rounded mean of each measure's valid values per zone and season, across all years."""
    partial_aggs, final_aggs = [], []
    for name in MEASURE_COLUMNS:
        sum_column = f"_amount_{name}"
        count_column = f"_values_{name}"
        partial_aggs += [
            total(null_if_out_of_range(name)).alias(sum_column),
            F.count(null_if_out_of_range(name)).alias(count_column),
        ]
        mean = rounded_ratio(F.sum(sum_column), F.sum(count_column), 2).cast(
            _COMMON_MEASURE_TYPE
        )
        final_aggs += [
            mean.alias(f"_mean_{name}"),
            F.sum(count_column).alias(count_column),
        ]
    station_stats_df = (
        with_date(df, calendar, "saison")
        .groupBy("id_station", "saison")
        .agg(*partial_aggs)
    )
    return (
        with_station(station_stats_df, stations, "zone_geo")
        .groupBy("zone_geo", "saison")
        .agg(*final_aggs)
    )


def impute(
    df: DataFrame, calendar: DataFrame, stations: DataFrame, means_df: DataFrame
) -> DataFrame:
    """Fill each null measure from ``zone_season_means``, and record it in ``imputations``.

    Adds ``zone_geo`` and ``saison``. Rows with an unknown station or date pass through unchanged.
    """
    enriched_df = lookup(df, calendar.select("id_temps", "saison"), "id_temps", "left")
    enriched_df = lookup_skewed(
        enriched_df, stations.select("id_station", "zone_geo"), "id_station", "left"
    )
    imputed_columns, repair_structs = {}, []
    for name, data_type in FACTS.types(*MEASURE_COLUMNS).items():
        mean = F.col(f"_mean_{name}")
        imputed_columns[name] = F.coalesce(name, mean.cast(data_type))
        repair_structs.append(
            _repair_struct(
                F.col(name).isNull(),
                name,
                valeur_imputee=mean,
                nb_valeurs=F.col(f"_values_{name}"),
            )
        )
    join_keys = ["zone_geo", "saison"]
    has_join_keys = F.col("zone_geo").isNotNull() & F.col("saison").isNotNull()
    return (
        lookup(enriched_df, means_df, join_keys, "left")
        .withColumn(
            "imputations",
            F.when(has_missing_measure() & has_join_keys, F.array(*repair_structs)),
        )
        .withColumns(imputed_columns)
        .drop(*(name for name in means_df.columns if name not in join_keys))
    )


def estimate_from_neighbours(
    missing_df: DataFrame, neighbours_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Estimate maximum temperature and precipitation for missing station-days from neighbours' same-day values.

    Valid values are weighted by inverse squared distance, with a minimum distance of 1 km. Every missing station-day
    is returned, with null estimates if no neighbour has a value. ``nb_voisins`` counts the neighbours that reported.
    """
    measures = ("temperature_max", "precipitations_jour")
    neighbour_days_df = missing_df.select(*STATION_DAY).join(
        neighbours_df, "id_station", "left"
    )
    observations_df = daily_df.select(
        F.col("id_station").alias("id_voisin"), "date_complete", "id_releve", *measures
    )
    weight = F.pow(F.greatest("distance_km", F.lit(1.0)), -2)
    estimates = (
        (
            F.sum(weight * null_if_out_of_range(name))
            / F.sum(F.when(in_range(name), weight))
        ).alias(name)
        for name in measures
    )
    return (
        lookup_skewed(
            materialise(neighbour_days_df, "asked-neighbours"),
            observations_df,
            ["id_voisin", "date_complete"],
            "left",
        )
        .groupBy(*STATION_DAY)
        .agg(F.count("id_releve").alias("nb_voisins"), *estimates)
    )


def estimate_temperatures(
    facts: DataFrame, offsets: TemperatureOffsets = LOADER_OFFSETS
) -> DataFrame:
    """Estimate missing mean or minimum temperatures from a valid maximum, and flag whether the three are consistent."""
    max_temp = F.col("temperature_max")
    mean_temp = F.col("temperature_moy")
    min_temp = F.col("temperature_min")

    def estimate_from_max(offset: int) -> Column:
        return F.round(max_temp - offset, 1).cast("decimal(5,2)")

    return (
        facts.filter(
            in_range("temperature_max") & (mean_temp.isNull() | min_temp.isNull())
        )
        .select(
            "id_releve",
            max_temp,
            F.coalesce(mean_temp, estimate_from_max(offsets.mean)).alias(
                "temperature_moy"
            ),
            F.coalesce(min_temp, estimate_from_max(offsets.minimum)).alias(
                "temperature_min"
            ),
        )
        .withColumn(
            "coherent",
            (min_temp >= RANGES["temperature_min"][0])
            & mean_temp.between(min_temp, max_temp),
        )
    )
