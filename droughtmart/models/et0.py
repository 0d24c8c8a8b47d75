"""Per-zone linear regression of the external service's evapotranspiration (ET0) on station measurements."""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions.numeric import clip
from droughtmart.models import least_squares
from droughtmart.operators.daily import daily_et0
from droughtmart.operators.joins import join_large, lookup
from droughtmart.operators.star import STATION_DAY, with_station
from droughtmart.rules import in_range

# Maps each input measure to its coefficient column.
COEFFICIENTS = {
    "temperature_moy": "coef_temperature",
    "humidite_moyenne": "coef_humidite",
    "wind_speed_max": "coef_vent",
    "radiation_solaire": "coef_radiation",
}
MIN_EXAMPLES = 30
# In mm per day. Anything higher is the service's sentinel for a missing value.
MAX_PLAUSIBLE_ET0 = 20


def _has_valid_measures() -> Column:
    return reduce(and_, map(in_range, COEFFICIENTS))


def _plausible_daily_et0(et0: DataFrame) -> DataFrame:
    return daily_et0(et0.filter(F.col("et0_mm") <= MAX_PLAUSIBLE_ET0))


def fit_by_zone(
    station_days: DataFrame, et0: DataFrame, stations: DataFrame
) -> DataFrame:
    """Fit a least-squares model for each zone with at least 30 complete days. The fit is null if it is not unique."""
    examples = join_large(
        station_days.filter(_has_valid_measures()),
        _plausible_daily_et0(et0),
        STATION_DAY,
    )
    return (
        least_squares.fit(
            with_station(examples, stations, "zone_geo"),
            list(COEFFICIENTS),
            "et0_mm",
            "zone_geo",
        )
        .filter(F.col("examples") >= MIN_EXAMPLES)
        .select(
            "zone_geo",
            F.col("examples").alias("nb_exemples"),
            F.col("intercept").alias("constante"),
            *(
                F.col(f"coef_{measure}").alias(name)
                for measure, name in COEFFICIENTS.items()
            ),
            "rmse",
        )
    )


def impute_missing_et0(
    station_days: DataFrame, et0: DataFrame, stations: DataFrame, models: DataFrame
) -> DataFrame:
    """Return estimated ET0 and model RMSE for station-days with valid measures but no plausible service value."""
    missing_days = join_large(
        station_days.filter(_has_valid_measures()),
        _plausible_daily_et0(et0),
        STATION_DAY,
        "left_anti",
    )
    estimate = reduce(
        add,
        (F.col(measure) * F.col(name) for measure, name in COEFFICIENTS.items()),
        F.col("constante"),
    )
    return lookup(
        with_station(missing_days, stations, "zone_geo"), models.dropna(), "zone_geo"
    ).select(
        "id_station",
        F.col("date_complete").alias("date_et0"),
        clip(estimate, 0, MAX_PLAUSIBLE_ET0).cast("decimal(5,2)").alias("et0_mm"),
        "rmse",
    )
