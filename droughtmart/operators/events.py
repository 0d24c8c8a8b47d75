"""Drought events, detected as connected components of critical water deficit in space and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart import kernels
from droughtmart.functions.kpis import DEFICIT_CRITICAL
from droughtmart.operators.joins import lookup, lookup_skewed
from droughtmart.operators.star import STATION_DAY, with_date, with_station
from droughtmart.sources.scratch import materialise

CELLS_PER_DEGREE = 5

# A cell-day is encoded as a three-digit node id in this base: day, latitude index, longitude index. An event's
# minimum node id therefore identifies its start date and its lowest cell on that date.
_ENCODING_BASE = 2**14
_INDEX_OFFSET = _ENCODING_BASE // 2
# Offsets to the neighbouring cell-days with a higher node id: east, the three to the north, and the next day.
_NEIGHBOUR_OFFSETS = (
    1,
    _ENCODING_BASE - 1,
    _ENCODING_BASE,
    _ENCODING_BASE + 1,
    _ENCODING_BASE**2,
)

_BLOCK_DAYS = 16
_BLOCKS_PER_MERGE = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root``, the minimum node id in its connected component.

    ``edges`` has ``left``, ``right`` and a ``block`` number, and a node may occur in at most two adjacent
    blocks. Each block is labelled independently. A node shared by two blocks then adds an edge between its two
    roots, and those edges form a much smaller graph, labelled recursively in blocks 64 times as long. The
    recursion depth is therefore logarithmic in the number of blocks, regardless of the graph's diameter.
    """
    block_labels = edges.groupBy("block").applyInPandas(
        kernels.label_block, "block bigint, node bigint, root bigint"
    )
    roots = materialise(
        block_labels.groupBy("node").agg(
            F.min("root").alias("left"),
            F.max("root").alias("right"),
            F.min("block").alias("block"),
        ),
        "components",
    )
    boundary_nodes = roots.where(F.col("left") != F.col("right"))
    if boundary_nodes.isEmpty():
        return roots.select("node", F.col("left").alias("root"))
    root_edges = boundary_nodes.selectExpr(
        "left", "right", f"block div {_BLOCKS_PER_MERGE} AS block"
    ).distinct()
    merged_roots = connected_components(root_edges)
    return lookup(
        roots, merged_roots.withColumnRenamed("node", "left"), "left", "left"
    ).select("node", F.coalesce("root", "left").alias("root"))


def _encode_cell_day() -> Column:
    lat_index, lon_index = (
        F.floor(F.col(name) * CELLS_PER_DEGREE).cast("bigint")
        for name in ("latitude", "longitude")
    )
    return (
        (
            F.unix_date("date_complete").cast("bigint") * _ENCODING_BASE
            + lat_index
            + _INDEX_OFFSET
        )
        * _ENCODING_BASE
        + lon_index
        + _INDEX_OFFSET
    )


def _decode_day(node: Column) -> Column:
    return F.floor(node / _ENCODING_BASE**2)


def _decode_cell_index(node: Column, digit_position: int) -> Column:
    return (
        F.pmod(F.floor(node / _ENCODING_BASE**digit_position), F.lit(_ENCODING_BASE))
        - _INDEX_OFFSET
    ).cast("int")


def detect_drought_events(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return one row per event with its date range, first cell, cell-day count, station count and maximum deficit.

    A cell is 0.2 degrees on each side, and critical on a date if any of its facts is. Critical cell-days are
    connected if they are adjacent on the same date, or are the same cell on consecutive dates. Facts are aggregated
    to cell-days first, so each task's input is bounded by the grid size, not by the number of stations.
    """
    node = F.col("node")
    station_days = (
        with_date(facts.where(F.col("idhc_30j") > DEFICIT_CRITICAL), calendar)
        .groupBy(*STATION_DAY)
        .agg(F.max("idhc_30j").alias("idhc_30j"))
    )
    geolocated_days = with_station(
        station_days,
        stations.dropna(subset=["latitude", "longitude"]),
        "latitude",
        "longitude",
    )
    critical_days = materialise(
        geolocated_days.select(
            "id_station", "idhc_30j", _encode_cell_day().alias("node")
        ),
        "critical-days",
    )
    nodes = materialise(
        critical_days.groupBy(node).agg(F.max("idhc_30j").alias("idhc_30j")),
        "cell-days",
    )
    # Offset 0 adds a self-loop, so that an isolated cell-day also forms an event.
    edges = (
        nodes.withColumn("step", F.explode(F.lit([0, *_NEIGHBOUR_OFFSETS])))
        .select(node.alias("left"), (node + F.col("step")).alias("right"))
        .transform(lookup, nodes.select(node.alias("right")), "right", "left_semi")
        .withColumn("block", F.floor(_decode_day(F.col("left")) / _BLOCK_DAYS))
    )
    components = materialise(connected_components(edges), "events")
    event_stats = (
        nodes.join(components, "node")
        .groupBy("root")
        .agg(
            F.max(node).alias("last"),
            F.count("*").alias("nb_cellules_jours"),
            F.max("idhc_30j").alias("idhc_max"),
        )
    )
    station_counts = (
        lookup_skewed(critical_days, components, "node")
        .groupBy("root")
        .agg(F.count_distinct("id_station").alias("nb_stations"))
    )
    root = F.col("root")
    return event_stats.join(station_counts, "root").select(
        F.date_from_unix_date(_decode_day(root).cast("int")).alias("debut"),
        _decode_cell_index(root, 1).alias("cellule_lat"),
        _decode_cell_index(root, 0).alias("cellule_lon"),
        F.date_from_unix_date(_decode_day(F.col("last")).cast("int")).alias("fin"),
        "nb_cellules_jours",
        "nb_stations",
        "idhc_max",
    )
