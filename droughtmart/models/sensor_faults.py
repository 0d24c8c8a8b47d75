"""Detect sensors that are stuck, spiking or drifting while their readings remain in the valid range.

Each sensor is compared with a baseline from its own history: its mean value at each hour of the day,
its typical step size, its repeat rate, and its offset from the rest of its zone.
Readings are first aggregated to one row per station and hour, so a station's history is bounded by the
calendar regardless of its reporting frequency.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.operators.daily import with_station_day
from droughtmart.operators.joins import lookup
from droughtmart.operators.star import STATION_DAY, with_day_number, with_station
from droughtmart.rules import RANGES, null_if_out_of_range
from droughtmart.schemas import SENSOR_COLUMNS
from droughtmart.sources.scratch import materialise

_RECENT_DAYS, _EARLIER_DAYS = 7, 60
# In the peer mean, the rest of the network has the weight of this many stations in the sensor's own zone.
_NETWORK_PRIOR_WEIGHT = 1
# Number of observed daily changes at which a sensor's drift score gets half weight.
_CHANGES_FOR_HALF_WEIGHT = 5


@dataclass(frozen=True)
class FaultThresholds:
    """Detection thresholds for each fault type.

    Stuck: a constant value for ``stuck_hours``, over enough readings that its probability is below 1 in
    10^``stuck_odds``. Spike: a reading ``spike_steps`` typical steps away from both its neighbours. Drift: a
    week whose offset from the zone differs from that of the previous two months by ``drift_steps`` typical daily
    changes. Where those periods have gaps, the shift must be larger in proportion to its standard error.
    """

    stuck_hours: int = 24
    stuck_odds: float = 6
    spike_steps: float = 6
    drift_steps: float = 3


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Average each sensor's valid values per station and hour, and add the departure from its hour-of-day mean."""
    hour_window = Window.partitionBy("id_station", "hour")
    return (
        with_station_day(readings)
        .groupBy(*STATION_DAY, F.hour("horodatage").alias("hour"))
        .agg(
            *(
                F.avg(null_if_out_of_range(name).cast("double"))
                .cast("float")
                .alias(name)
                for name in SENSOR_COLUMNS
            )
        )
        .repartition("id_station")
        .withColumn("time", F.unix_date("date_complete") * 24 + F.col("hour"))
        .withColumns(
            {
                f"{name}_departure": F.col(name) - F.avg(name).over(hour_window)
                for name in SENSOR_COLUMNS
            }
        )
    )


def _aggregate_daily(hourly: DataFrame) -> DataFrame:
    """Compute the mean departure, mean step, largest jump and longest run per station, date and sensor."""
    window = Window.partitionBy("id_station").orderBy("time")
    cumulative_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    neighbour_cols = {}
    run_cols = {}
    sensor_structs = []
    for name in SENSOR_COLUMNS:
        value = F.col(name)
        departure = F.col(f"{name}_departure")
        rise, fall, reading_number = (
            F.col(f"{name}_{suffix}") for suffix in ("rise", "fall", "number")
        )
        # Ignore repeats at a range bound: calm or saturated air keeps a healthy sensor there for days.
        not_at_bound = ~value.isin(
            [bound for bound in RANGES[name] if bound is not None]
        )
        neighbour_cols[f"{name}_repeats"] = not_at_bound & value.eqNullSafe(
            F.last(value, ignorenulls=True).over(preceding_window)
        )
        neighbour_cols[f"{name}_rise"] = departure - F.lag(departure).over(window)
        neighbour_cols[f"{name}_fall"] = departure - F.lead(departure).over(window)
        neighbour_cols[f"{name}_number"] = F.count(value).over(cumulative_window)
        is_repeat = F.col(f"{name}_repeats")
        for suffix, position in (
            ("run_hours", F.col("time")),
            ("run_repeats", reading_number),
        ):
            run_cols[f"{name}_{suffix}"] = F.when(
                is_repeat,
                position - F.max(F.when(~is_repeat, position)).over(cumulative_window),
            )
        daily_metrics = {
            "departure": F.avg(departure),
            "readings": F.count(value),
            "repeats": F.count_if(is_repeat),
            "step": F.avg(F.abs(rise)),
            "jump": F.max(F.when(rise * fall > 0, F.least(F.abs(rise), F.abs(fall)))),
            "run_hours": F.max(f"{name}_run_hours"),
            "run_repeats": F.max(f"{name}_run_repeats"),
        }
        fields = (metric.alias(field) for field, metric in daily_metrics.items())
        sensor_structs.append(
            F.struct(F.lit(name).alias("capteur"), *fields).alias(name)
        )
    return (
        hourly.withColumns(neighbour_cols)
        .withColumns(run_cols)
        .groupBy(*STATION_DAY)
        .agg(*sensor_structs)
        .select(*STATION_DAY, F.inline(F.array(*SENSOR_COLUMNS)))
        .filter(F.col("readings") > 0)
    )


def _with_drift(days: DataFrame) -> DataFrame:
    """Add the week's ``shift`` in offset from peers, its ``precision`` (0 to 1), and the daily change, ``wobble``.

    The peer mean is the zone mean shrunk towards the network mean, so it works for zones of any size.
    Drift is indistinguishable from weather only on days when no other station reports.
    """
    zone_day_keys = ["zone_geo", "date_complete", "capteur"]
    valid_departure = F.when(~F.col("frozen"), F.col("departure"))
    network_window = Window.partitionBy("date_complete", "capteur")
    zone_totals = (
        days.groupBy(*zone_day_keys)
        .agg(
            F.sum(valid_departure).alias("zone_total"),
            F.count(valid_departure).alias("zone_count"),
        )
        .withColumns(
            {
                f"network_{stat}": F.sum(f"zone_{stat}").over(network_window)
                for stat in ("total", "count")
            }
        )
    )
    network_mean = F.try_divide(
        F.col("network_total") - valid_departure, F.col("network_count") - 1
    )
    peers_total = (
        F.col("zone_total") - valid_departure + _NETWORK_PRIOR_WEIGHT * network_mean
    )
    sensor_window = Window.partitionBy("id_station", "capteur").orderBy("day")
    offset = F.col("offset")

    def period_stats(first: int, last: int) -> tuple[Column, Column]:
        """Return the mean offset from ``first`` to ``last`` days ago and its relative variance, using running sums."""
        through_end, before_start = (
            sensor_window.rangeBetween(Window.unboundedPreceding, -days_ago)
            for days_ago in (last, first + 1)
        )
        variance = F.try_divide(
            F.lit(1),
            F.count(offset).over(through_end) - F.count(offset).over(before_start),
        )
        return (
            F.sum(offset).over(through_end)
            - F.coalesce(F.sum(offset).over(before_start), F.lit(0.0))
        ) * variance, variance

    recent_mean, recent_variance = period_stats(_RECENT_DAYS - 1, 0)
    earlier_mean, earlier_variance = period_stats(
        _RECENT_DAYS + _EARLIER_DAYS - 1, _RECENT_DAYS
    )
    return (
        with_day_number(
            lookup(days, materialise(zone_totals, "zone-departures"), zone_day_keys)
        )
        .withColumn(
            "offset",
            valid_departure
            - F.try_divide(
                peers_total, F.col("zone_count") - 1 + _NETWORK_PRIOR_WEIGHT
            ),
        )
        .withColumns(
            {
                "shift": F.abs(recent_mean - earlier_mean),
                "precision": F.sqrt(
                    (1 / _RECENT_DAYS + 1 / _EARLIER_DAYS)
                    / (recent_variance + earlier_variance)
                ),
                "wobble": F.abs(offset - F.lag(offset).over(sensor_window)),
            }
        )
    )


def sensor_faults(
    readings: DataFrame, stations: DataFrame, thresholds: FaultThresholds | None = None
) -> DataFrame:
    """Return one row per known station, date, sensor and ``defaut``: ``bloqué``, ``pic`` or ``dérive``.

    ``ampleur`` is the hours stuck so far, or the size of the spike or drift in the sensor's unit. ``score``
    is the test statistic divided by its threshold, so it is at least 1. Wind is checked only for sticking
    and drift, so that gusts are not reported as spikes.
    """
    thresholds = thresholds or FaultThresholds()
    days = materialise(
        with_station(
            _aggregate_daily(_aggregate_hourly(readings)), stations, "zone_geo"
        ),
        "sensor-days",
    )
    days = days.withColumn(
        "frozen", F.coalesce(F.col("run_hours") >= thresholds.stuck_hours, F.lit(False))
    )
    sensor_window = Window.partitionBy("id_station", "capteur")

    def baseline(agg_fn, name: str) -> Column:
        return agg_fn(F.when(~F.col("frozen"), F.col(name))).over(sensor_window)

    # Use a prior of one repeat in twenty readings, so that a sensor stuck from its first day is still detected.
    repeat_probability = (baseline(F.sum, "repeats") + 1) / (
        baseline(F.sum, "readings") + 20
    )
    stuck_stat = F.when(
        F.col("frozen"), F.col("run_repeats") * -F.log10(repeat_probability)
    )
    spike_stat = F.when(
        F.col("capteur") != "wind_speed", F.try_divide("jump", baseline(F.avg, "step"))
    )
    drift_weight = baseline(F.count, "wobble") / (
        baseline(F.count, "wobble") + _CHANGES_FOR_HALF_WEIGHT
    )
    drift_stat = (
        drift_weight
        * F.col("precision")
        * F.try_divide("shift", baseline(F.avg, "wobble"))
    )
    fault_metrics = {
        "bloqué": (F.col("run_hours"), stuck_stat / thresholds.stuck_odds),
        "pic": (F.col("jump"), spike_stat / thresholds.spike_steps),
        "dérive": (F.col("shift"), drift_stat / thresholds.drift_steps),
    }
    candidates = (
        F.struct(
            F.lit(fault).alias("defaut"),
            magnitude.cast("double").alias("ampleur"),
            score.alias("score"),
        )
        for fault, (magnitude, score) in fault_metrics.items()
    )
    return (
        _with_drift(days)
        .withColumn("suspicions", F.array(*candidates))
        .select(
            "id_station", "zone_geo", "date_complete", "capteur", F.inline("suspicions")
        )
        .filter(F.col("score") >= 1)
    )
