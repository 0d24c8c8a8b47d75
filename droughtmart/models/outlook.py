"""Each zone's risk outlook, modelled as a Markov chain over the four risk categories."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions.kpis import RISK_CATEGORIES, risk_category
from droughtmart.operators.star import station_window, with_day_number, with_station
from droughtmart.rules import in_range

_STATES = range(len(RISK_CATEGORIES))


def transition_matrices(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate each zone's ``matrix[a][b]``, the probability of moving from category a to b the next day.

    A category with no observed outgoing transitions is treated as an absorbing state.
    """
    window = station_window()
    transitions = (
        with_day_number(days.filter(in_range("score_risque")))
        .withColumn("after", risk_category(F.col("score_risque"), _STATES))
        .withColumn(
            "before",
            F.when(
                F.lag("day").over(window) == F.col("day") - 1,
                F.lag("after").over(window),
            ),
        )
        .filter(F.col("before").isNotNull())
        .groupBy("id_station", "before", "after")
        .count()
    )

    def transition_probability(start: int, end: int) -> Column:
        outgoing_count = F.when(F.col("before") == start, F.col("count"))
        transition_count = F.when(F.col("after") == end, outgoing_count).otherwise(0)
        return F.coalesce(
            F.sum(transition_count) / F.sum(outgoing_count), F.lit(int(start == end))
        )

    matrix = F.array(
        *(
            F.array(*(transition_probability(start, end) for end in _STATES))
            for start in _STATES
        )
    )
    return (
        with_station(transitions, stations, "zone_geo")
        .groupBy("zone_geo")
        .agg(matrix.alias("matrix"))
    )


def risk_outlook(
    days: DataFrame, stations: DataFrame, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return each zone's transition probabilities between risk categories at each horizon, in days."""
    category_names = F.lit(list(RISK_CATEGORIES))
    matrix = F.col("matrix")

    def advance_one_day(probabilities: Column, _: Column) -> Column:
        return F.array(
            *(
                reduce(add, (probabilities[via] * matrix[via][end] for via in _STATES))
                for end in _STATES
            )
        )

    remaining_steps = F.array_repeat(F.lit(0), F.col("horizon") - 1)
    probabilities = F.aggregate(
        remaining_steps, F.col("next_day").cast("array<double>"), advance_one_day
    )
    return (
        transition_matrices(days, stations)
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .select("*", F.posexplode(matrix).alias("start", "next_day"))
        .select(
            "zone_geo",
            "horizon",
            "start",
            F.posexplode(probabilities).alias("end", "probabilite"),
        )
        .select(
            "zone_geo",
            "horizon",
            category_names[F.col("start")].alias("depart"),
            category_names[F.col("end")].alias("arrivee"),
            "probabilite",
        )
    )
