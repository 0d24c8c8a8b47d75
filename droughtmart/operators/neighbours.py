"""Exact k-nearest-neighbour search for stations, without a cross join or a maximum search radius.

Candidates are indexed in a hierarchical grid, where each level splits its parent cells 4 by 4. Each site
traverses the levels from coarse to fine, pruning cells that cannot contain one of its neighbours. This leaves
a few cells per level, whether the site is inside a dense cluster, next to one, or isolated.
Cells searched by a large share of the sites are salted to distribute those sites across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions.geo import great_circle_km, to_cartesian_km
from droughtmart.operators.joins import lookup_materialised, lookup_skewed
from droughtmart.sources.scratch import materialise

_AXES = ("x", "y", "z")
# A grid level is the number of low bits dropped from the microdegree coordinates; level 32 has a single cell.
_BITS_PER_LEVEL = 2
_GRID_LEVELS = range(32, -1, -_BITS_PER_LEVEL)
# Traversal starts at the finest level with at most this many cells, and stops once no cell has more candidates than this.
_SMALL_COUNT_THRESHOLD = 32
# Distances are ranked in whole metres, so a candidate up to one metre further away can still win the ID tie-break.
_TIE_TOLERANCE_KM = 0.0011


def _encode_site() -> Column:
    """Pack latitude and longitude into one bigint, as microdegrees offset to be positive."""
    encoded_lat, encoded_lon = (
        ((F.col(name) + 1000) * 10**6).cast("bigint")
        for name in ("latitude", "longitude")
    )
    return F.shiftleft(encoded_lat, 32) + encoded_lon


def _cell_id(site_column: str, level: int | str) -> Column:
    """Return the ID of the cell containing a site, which is the cell's encoded south-west corner."""
    return F.expr(
        f"{site_column} & ~(shiftleft(shiftleft(1L, {level}) - 1, 32) | (shiftleft(1L, {level}) - 1))"
    )


def _select_candidates(geolocated_df: DataFrame, max_per_site: int) -> DataFrame:
    """Select the active stations with the lowest IDs at each site, since the others always lose the tie-break."""
    rank = F.row_number().over(Window.partitionBy("site").orderBy("id_station"))
    eligible_df = (
        geolocated_df.filter("actif")
        .withColumn("place", rank)
        .filter(F.col("place") <= max_per_site)
    )
    return eligible_df.select(
        F.col("id_station").alias("id_voisin"),
        F.col("site").alias("their_site"),
        *_AXES,
    )


def _build_grid_index(candidates_df: DataFrame) -> DataFrame:
    """Compute the candidate count and bounding box of each non-empty cell at every grid level."""
    return (
        candidates_df.withColumn("grid", F.explode(F.lit(list(_GRID_LEVELS))))
        .groupBy("grid", _cell_id("their_site", "grid").alias("child"))
        .agg(
            F.count("*").alias("members"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
        .sortWithinPartitions("grid")
    )


def _select_grid_levels(cells_df: DataFrame) -> dict[int, int]:
    """Return the grid levels to traverse, from coarse to fine, mapped to their cell counts."""
    level_stats = (
        cells_df.groupBy("grid")
        .agg(F.count("*").alias("cells"), F.max("members").alias("fullest"))
        .collect()
    )
    start_level = min(
        (row.grid for row in level_stats if row.cells <= _SMALL_COUNT_THRESHOLD),
        default=0,
    )
    end_level = max(
        (row.grid for row in level_stats if row.fullest <= _SMALL_COUNT_THRESHOLD),
        default=0,
    )
    cell_counts = {row.grid: row.cells for row in level_stats}
    return {
        level: cell_counts.get(level, 0)
        for level in _GRID_LEVELS
        if min(start_level, end_level) <= level <= start_level
    }


def _prune_frontier(frontier_df: DataFrame, k: int) -> DataFrame:
    """Prune cells outside each site's search radius, an upper bound on the distance to its ``k`` nearest candidates."""

    def euclidean_norm(component_template: str) -> Column:
        return F.expr(
            "sqrt("
            + " + ".join(f"pow({component_template.format(axis)}, 2)" for axis in _AXES)
            + ")"
        )

    min_distance = euclidean_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0D)")
    max_distance = euclidean_norm("greatest({0} - low_{0}, high_{0} - {0})")
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    site_window = (
        Window.partitionBy("site").orderBy("furthest").rowsBetween(*unbounded_frame)
    )
    single_cell_bound = F.min(F.when(F.col("members") >= k, F.col("furthest"))).over(
        site_window
    )
    kth_cell_bound = F.nth_value("furthest", k).over(site_window)
    within_radius = F.col("nearest") <= F.col("reach") + _TIE_TOLERANCE_KM
    return (
        frontier_df.withColumns({"nearest": min_distance, "furthest": max_distance})
        .filter(within_radius)
        .withColumn("reach", F.least("reach", single_cell_bound, kth_cell_bound))
        .filter(within_radius)
        .select("site", *_AXES, "reach", F.col("child").alias("cell"))
    )


def _traverse_grids(
    sites_df: DataFrame, cells_df: DataFrame, levels: dict[int, int], k: int
) -> DataFrame:
    """Pair each site with the final-level cells that together contain its ``k`` nearest candidates."""
    # Sites are small but compute-intensive, so use more partitions than their size alone would warrant.
    num_partitions = 2 * sites_df.sparkSession.sparkContext.defaultParallelism
    initial_cells = (
        cells_df.filter(F.col("grid") == max(levels))
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    initial_df = sites_df.repartition(num_partitions, "site").withColumns(
        {"reach": F.lit(float("inf")), "cells": initial_cells}
    )
    frontier_df = _prune_frontier(initial_df.select("*", F.inline("cells")), k)
    for level, cell_count in list(levels.items())[1:]:
        children_df = cells_df.filter(F.col("grid") == level).withColumn(
            "cell", _cell_id("child", level + _BITS_PER_LEVEL)
        )
        frontier_df = _prune_frontier(
            lookup_materialised(frontier_df, children_df, "cell", count=cell_count), k
        )
    return frontier_df


def _distance_km() -> Column:
    encoded_coords = (
        f"shiftright({site_column}, {bits}) & 4294967295"
        for site_column in ("site", "their_site")
        for bits in (32, 0)
    )
    return great_circle_km(
        *(F.expr(f"(({coord}) - 1000000000) / 1e6") for coord in encoded_coords)
    )


def nearest_stations(stations: DataFrame, num_neighbours: int = 3) -> DataFrame:
    """Find the nearest active neighbours of each station with coordinates, ranked by distance in whole metres, then ID.

    Stations at the same site share one search, which fetches an extra candidate because a station may match itself.
    """
    k = num_neighbours + 1
    geolocated_df = stations.dropna(subset=["latitude", "longitude"]).withColumns(
        {
            "site": _encode_site(),
            **to_cartesian_km(F.col("latitude"), F.col("longitude")),
        }
    )
    candidates_df = _select_candidates(geolocated_df, k)
    cells_df = materialise(_build_grid_index(candidates_df), "neighbour-cells")
    levels = _select_grid_levels(cells_df)
    sites_df = geolocated_df.groupBy("site").agg(
        *(F.min(axis).alias(axis) for axis in _AXES)
    )
    cell_members_df = candidates_df.select(
        "id_voisin", "their_site", _cell_id("their_site", min(levels)).alias("cell")
    )
    rank_window = Window.partitionBy("site").orderBy(
        F.floor(F.col("distance_km") * 1000 + 0.5), "id_voisin"
    )
    site_neighbours_df = (
        lookup_materialised(
            _traverse_grids(sites_df, cells_df, levels, k), cell_members_df, "cell"
        )
        .select("site", "id_voisin", _distance_km().alias("distance_km"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .groupBy("site")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "id_voisin", "distance_km"))
            ).alias("nearest")
        )
    )
    neighbours = F.slice(
        F.filter(
            "nearest", lambda candidate: candidate["id_voisin"] != F.col("id_station")
        ),
        1,
        num_neighbours,
    )
    return (
        lookup_skewed(
            geolocated_df, materialise(site_neighbours_df, "nearest-to-site"), "site"
        )
        .select("id_station", F.posexplode(neighbours).alias("index", "other"))
        .select(
            "id_station",
            (F.col("index") + 1).alias("rang"),
            "other.id_voisin",
            "other.distance_km",
        )
    )
