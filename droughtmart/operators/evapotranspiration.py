"""Daily reference evapotranspiration derived from station measurements.

The method is the Penman-Monteith equation of Allen, Pereira, Raes and Smith, "Crop evapotranspiration",
FAO Irrigation and Drainage Paper 56 (1998). Equation numbers below refer to that paper (FAO-56).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions.numeric import clip
from droughtmart.operators.star import with_station
from droughtmart.rules import null_if_out_of_range

# Facts store radiation as a daily mean in W/m², but the equation expects MJ/m² per day.
MEGAJOULES_PER_WATT_DAY = 0.0864
# Facts store the daily maximum wind speed, assumed to be km/h at 10 m. The equation expects the mean in m/s at 2 m,
# estimated as half the maximum and adjusted for height with equation 47.
MAX_TO_MEAN_WIND_FACTOR = 0.5 / 3.6 * 0.748
# FAO-56 default for missing wind speed, in m/s.
DEFAULT_WIND = 2.0


def saturation_pressure(temperature: Column) -> Column:
    """Compute saturation vapour pressure in kPa (equation 11)."""
    return 0.6108 * F.exp(17.27 * temperature / (temperature + 237.3))


def extraterrestrial_radiation(latitude: Column, day: Column) -> Column:
    """Compute solar radiation at the top of the atmosphere in MJ/m² per day (equations 21 to 25)."""
    day_angle = F.dayofyear(day) * (2 * math.pi / 365)
    latitude_rad = F.radians(latitude)
    declination = 0.409 * F.sin(day_angle - 1.39)
    sunset_angle = F.acos(clip(-F.tan(latitude_rad) * F.tan(declination), -1, 1))
    geometry_factor = sunset_angle * F.sin(latitude_rad) * F.sin(declination) + F.cos(
        latitude_rad
    ) * F.cos(declination) * F.sin(sunset_angle)
    return 24 * 60 / math.pi * 0.0820 * (1 + 0.033 * F.cos(day_angle)) * geometry_factor


def _net_radiation() -> Column:
    """Compute net shortwave minus net longwave radiation for the grass reference surface (equations 37 to 40)."""
    solar_radiation = F.col("sunlight")
    relative_radiation = clip(
        F.try_divide(
            solar_radiation, (0.75 + 2e-5 * F.col("height")) * F.col("ceiling")
        ),
        0.3,
        1,
    )
    blackbody_emission = (
        4.903e-9
        * (F.pow(F.col("high") + 273.16, 4) + F.pow(F.col("low") + 273.16, 4))
        / 2
    )
    return 0.77 * solar_radiation - blackbody_emission * (
        0.34 - 0.14 * F.sqrt("vapour")
    ) * (1.35 * relative_radiation - 0.35)


def _penman_monteith() -> Column:
    """Compute ET0 (equation 6) with the slope from equation 13 and the psychrometric constant from equations 7 and 8."""
    mean_temp = (F.col("high") + F.col("low")) / 2
    wind_speed = F.col("wind")
    slope = 4098 * saturation_pressure(mean_temp) / F.pow(mean_temp + 237.3, 2)
    psychrometric = (
        0.665e-3 * 101.3 * F.pow((293 - 0.0065 * F.col("height")) / 293, 5.26)
    )
    aerodynamic_term = (
        psychrometric
        * 900
        / (mean_temp + 273)
        * wind_speed
        * (F.col("saturation") - F.col("vapour"))
    )
    return (0.408 * slope * _net_radiation() + aerodynamic_term) / (
        slope + psychrometric * (1 + 0.34 * wind_speed)
    )


def _valid_as_double(name: str) -> Column:
    return null_if_out_of_range(name).cast("double")


def with_derived_et0(
    station_days: DataFrame,
    stations: DataFrame,
    wind_factor: float = MAX_TO_MEAN_WIND_FACTOR,
) -> DataFrame:
    """Add ``et0_mm`` and its calculation method to each station-day with a matching station.

    Missing or invalid humidity, wind, radiation and altitude are imputed as FAO-56 recommends, and
    listed in ``entrees_estimees``. Without a latitude, or valid temperatures with minimum <= maximum,
    the result is null and ``methode`` is "incalculable".
    """
    max_temp, min_temp, altitude = map(
        _valid_as_double, ("temperature_max", "temperature_min", "altitude")
    )
    humidity, wind_speed, radiation = map(
        _valid_as_double, ("humidite_moyenne", "wind_speed_max", "radiation_solaire")
    )
    optional_inputs = {
        "humidite": humidity,
        "vent": wind_speed,
        "radiation": radiation,
        "altitude": altitude,
    }
    latitude = F.when(F.abs("latitude") <= 90, F.col("latitude"))
    base_inputs = {
        "high": F.when(max_temp >= min_temp, max_temp),
        "low": min_temp,
        "saturation": (saturation_pressure(max_temp) + saturation_pressure(min_temp))
        / 2,
        "ceiling": extraterrestrial_radiation(latitude, F.col("date_complete")),
        "height": F.coalesce(altitude, F.lit(0.0)),
        "wind": F.coalesce(wind_speed * wind_factor, F.lit(DEFAULT_WIND)),
        "estimated": F.concat_ws(
            ",",
            *(F.when(value.isNull(), name) for name, value in optional_inputs.items()),
        ),
    }
    # Fallbacks: dew point from the minimum temperature (equation 48), radiation from the temperature range (50).
    estimated_radiation = 0.16 * F.sqrt(F.col("high") - F.col("low")) * F.col("ceiling")
    derived_inputs = {
        "vapour": F.coalesce(
            humidity / 100 * F.col("saturation"), saturation_pressure(F.col("low"))
        ),
        "sunlight": F.coalesce(
            radiation * MEGAJOULES_PER_WATT_DAY, estimated_radiation
        ),
    }
    has_et0 = F.col("et0_mm").isNotNull()
    has_imputed_inputs = F.col("estimated") != ""
    method = (
        F.when(~has_et0, "incalculable")
        .when(has_imputed_inputs, "partielle")
        .otherwise("complète")
    )
    return (
        with_station(station_days, stations, "latitude", "altitude")
        .withColumns(base_inputs)
        .withColumns(derived_inputs)
        .withColumn("unbounded", _penman_monteith())
        .withColumn("et0_mm", clip(F.col("unbounded"), low=0).try_cast("decimal(5,2)"))
        .select(
            *station_days.columns,
            "et0_mm",
            method.alias("methode"),
            F.when(has_et0 & has_imputed_inputs, F.col("estimated")).alias(
                "entrees_estimees"
            ),
        )
    )
