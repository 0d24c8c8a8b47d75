"""Station means adjusted to be comparable across stations that reported on different days.

Within a zone, a day's maximum is modelled as a station effect plus a date effect. Eliminating the
station effects leaves one equation per zone and date. The solver is matrix-free: conjugate gradients
only need a matrix-vector product, which is one pass over the stations, distributed over any number of tasks.
The solver and each task hold a few values per zone and date, regardless of the number of stations. Zones are
independent, so they are solved in batches, which bounds memory use regardless of the number of zones.

Each iteration propagates information across one station, so a long chain of barely overlapping stations would need
one iteration per station. If the initial iterations do not converge, the solver is therefore preconditioned with a
spanning forest of the dates, on which the equations are solved exactly.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart import kernels
from droughtmart.functions.numeric import mean
from droughtmart.operators.joins import lookup
from droughtmart.operators.keys import number_rows
from droughtmart.operators.star import with_station
from droughtmart.rules import in_range
from droughtmart.sources.scratch import materialise

# Maximum dates per batch of zones, excluding those of its last zone, which are bounded by the calendar.
MAX_DATES_PER_BATCH = 500_000

# Convergence tolerance on each date's mean residual, in degrees.
_TOLERANCE = 1e-10
# Stations that mostly overlap converge within this many iterations, which avoids building the spanning forest.
_INITIAL_CG_ITERATIONS = 16


def _by_date(totals: DataFrame, size: int) -> np.ndarray:
    """Sum ``total`` by date into an array indexed from 0 to ``size - 1``."""
    sums = totals.groupBy("date").agg(F.sum("total")).toArrow()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _conjugate_gradients(
    product: Callable,
    target: np.ndarray,
    scale: np.ndarray,
    precondition: Callable,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Iteratively solve the semidefinite system ``product(x) = target``; return the solution and its residual."""
    solution = np.zeros(len(target))
    direction = np.zeros(len(target))
    residual = target
    previous_rho = 1.0
    for _ in range(passes):
        if _has_converged(residual, scale):
            break
        preconditioned = precondition(residual)
        rho = residual @ preconditioned
        direction = preconditioned + rho / previous_rho * direction
        matvec = product(direction)
        step = rho / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        previous_rho = rho
    return solution, residual


def _has_converged(residual: np.ndarray, scale: np.ndarray) -> bool:
    return np.abs(residual / scale).max(initial=0) <= _TOLERANCE


def _spanning_forest(series: DataFrame) -> pd.DataFrame:
    """Build the maximum spanning forest of the graph that links each station's successive dates.

    An edge's weight is proportional to the number of pairs of the station's dates that it lies between.
    """
    edges = (
        series.selectExpr("dates", "size(dates) AS n")
        .selectExpr(
            "n",
            "posexplode(arrays_zip(slice(dates, 1, n - 1), slice(dates, 2, n - 1))) AS (place, link)",
        )
        .groupBy(F.col("link.`0`").alias("left"), F.col("link.`1`").alias("right"))
        .agg(F.expr("sum((place + 1) * (n - place - 1) / 2)").alias("weight"))
    )
    return kernels.maximum_spanning_forest(
        edges.mapInPandas(kernels.task_forest, edges.schema).toArrow().to_pandas()
    )


def _build_forest_preconditioner(
    forest: pd.DataFrame, size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a solver for the system restricted to the forest, where each edge carries its subtree's total residual."""
    neighbours = [[] for _ in range(size)]
    for left, right, weight in forest.itertuples(index=False):
        neighbours[left].append((right, weight))
        neighbours[right].append((left, weight))
    top_down_edges, visited = [], set()
    for root in range(size):
        stack = [] if root in visited else [root]
        while stack:
            visited.add(parent := stack.pop())
            children = [
                (child, parent, weight)
                for child, weight in neighbours[parent]
                if child not in visited
            ]
            top_down_edges += children
            stack += (child for child, *_ in children)

    def solve(residual: np.ndarray) -> np.ndarray:
        subtree_sums = residual.tolist()
        effects = [0.0] * size
        for child, parent, _ in reversed(top_down_edges):
            subtree_sums[parent] += subtree_sums[child]
        for child, parent, weight in top_down_edges:
            effects[child] = effects[parent] + subtree_sums[child] / weight
        return np.array(effects)

    return solve


def _estimate_date_effects(series: DataFrame, station_counts: np.ndarray) -> np.ndarray:
    """Estimate the effect of each indexed date, centred on 0 within each connected component of dates."""
    size = len(station_counts)
    date_arrays = series.select("dates")

    def product(effects: np.ndarray) -> np.ndarray:
        partial_sums = date_arrays.mapInPandas(
            partial(kernels.station_departures, effects=effects),
            "date bigint, total double",
        )
        return _by_date(partial_sums, size)

    observations = series.selectExpr(
        "moyenne_brute", "inline(arrays_zip(dates, maxima))"
    )
    target = _by_date(
        observations.selectExpr("dates AS date", "maxima - moyenne_brute AS total"),
        size,
    )
    edges = (
        date_arrays.mapInPandas(
            partial(kernels.linked_dates, size=size), "date bigint, root bigint"
        )
        .distinct()
        .toArrow()
    )
    component = kernels.find_component_roots(
        size, edges["date"].to_numpy(), edges["root"].to_numpy()
    )

    def demean(values: np.ndarray) -> np.ndarray:
        return (
            values
            - np.bincount(component, values)[component]
            / np.bincount(component)[component]
        )

    solve = partial(_conjugate_gradients, product, scale=station_counts)
    effects, remaining_residual = solve(
        demean(target),
        precondition=lambda residual: residual / station_counts,
        passes=_INITIAL_CG_ITERATIONS,
    )
    if _has_converged(remaining_residual, station_counts):
        return demean(effects)
    solve_on_forest = _build_forest_preconditioner(_spanning_forest(series), size)

    def precondition(residual: np.ndarray) -> np.ndarray:
        return residual / station_counts + demean(solve_on_forest(demean(residual)))

    # Exact arithmetic needs at most one iteration per unknown, so only a numerical breakdown exceeds this limit.
    correction, remaining_residual = solve(
        demean(remaining_residual), precondition=precondition, passes=10 * size
    )
    if not _has_converged(remaining_residual, station_counts):
        raise ArithmeticError("The date effects did not converge.")
    return demean(effects + correction)


def _get_batch_ranges(
    date_index: DataFrame, dates_at_once: int
) -> list[tuple[int, int]]:
    """Return the first and last date index of each batch of whole zones, or one empty batch if there are no dates."""
    zones = date_index.groupBy("key.zone_geo").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    batches = (
        zones.groupBy(F.floor(F.col("first") / dates_at_once))
        .agg(F.min("first"), F.max("last"))
        .collect()
    )
    return [(first, last) for _, first, last in batches] or [(0, -1)]


def _adjust_batch(
    series: DataFrame, date_index: DataFrame, first: int, last: int
) -> DataFrame:
    """Compute raw and adjusted means for the stations whose date indices lie between ``first`` and ``last``."""
    dates = date_index.where(F.col("date").between(first, last)).select("date", "count")
    series = series.where(F.col("dates")[0].between(first, last))
    series = series.withColumn("dates", F.transform("dates", lambda date: date - first))
    effects = _estimate_date_effects(
        series, dates.toArrow().sort_by("date")["count"].to_numpy()
    )
    return series.select(
        "id_station",
        F.size("dates").cast("bigint").alias("nb_jours"),
        "moyenne_brute",
        (
            F.col("moyenne_brute")
            - F.pandas_udf(kernels.make_mean_effect_fn(effects), "double")("dates")
        ).alias("moyenne_ajustee"),
    )


def adjusted_means(
    days: DataFrame, stations: DataFrame, dates_at_once: int = MAX_DATES_PER_BATCH
) -> DataFrame:
    """Return each known station's raw mean maximum temperature and its estimated mean over all its component's dates.

    A component is the set of stations in a zone connected by shared dates, directly or transitively. Stations that
    mostly overlap need about ten iterations, and a chain of any length needs a few dozen.
    """
    max_temp = F.col("temperature_max")
    zoned_days = with_station(
        days.where(in_range("temperature_max")), stations, "zone_geo"
    )
    valid_maxima = materialise(
        zoned_days.select(
            "id_station", max_temp, F.struct("zone_geo", "date_complete").alias("key")
        ),
        "maxima",
    )
    date_index = number_rows(
        valid_maxima.groupBy("key").count(), "key", "date"
    ).withColumn("date", F.col("date") - 1)
    series = (
        lookup(valid_maxima, date_index.select("key", "date"), "key")
        .groupBy("id_station")
        .agg(
            mean(max_temp).alias("moyenne_brute"),
            F.sort_array(F.collect_list(F.struct("date", max_temp))).alias("history"),
        )
        .selectExpr(
            "id_station",
            "moyenne_brute",
            "history.date AS dates",
            "history.temperature_max AS maxima",
        )
        .transform(materialise, "station-series")
    )
    *earlier_batches, last_batch = _get_batch_ranges(date_index, dates_at_once)
    batch_results = [
        materialise(_adjust_batch(series, date_index, *batch), "adjusted-means")
        for batch in earlier_batches
    ]
    return reduce(
        DataFrame.union, batch_results, _adjust_batch(series, date_index, *last_batch)
    )
