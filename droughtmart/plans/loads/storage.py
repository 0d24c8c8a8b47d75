"""Lay out the fact table for partition pruning and data skipping."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.operators.joins import join_large
from droughtmart.plans.loads.steps import fill_those_empty
from droughtmart.schemas import CALENDAR, FACTS, REGIONS, STATIONS
from droughtmart.sources import reads
from droughtmart.sources.store import Store, read_affected_partitions
from droughtmart.sources.tables import open_tables

DEFAULT_FIRST_LOAD = datetime(2024, 9, 10)
DEFAULT_DAY = date(2024, 9, 15)


def append_new_facts(store: Store, facts: DataFrame) -> None:
    """Append the facts whose IDs are not already in the target partitions. New files keep the existing layout."""
    with store.change() as change:
        existing_ids = read_affected_partitions(change, FACTS, facts).select(
            "id_releve"
        )
        change.append(FACTS, join_large(facts, existing_ids, "id_releve", "left_anti"))
        change.compact(FACTS)


def organise_fact_storage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_load: datetime = DEFAULT_FIRST_LOAD,
    station: int | None = None,
    day: date = DEFAULT_DAY,
    region: int | None = None,
    heat: float = kpis.HEAT_ALERT,
    deficit: float = kpis.DEFICIT_CRITICAL,
    risk: float = kpis.SCORE_CRITICAL,
) -> DataFrame:
    """Write the facts so that queries by station, date, region or threshold skip most data, then run those queries.

    An empty fact table is seeded with the facts loaded before ``first_load``; the rest are then appended. Returns
    each query's results, labelled in the ``lecture`` column, plus all facts labelled ``all``. ``station`` and
    ``region`` default to the lowest ID in their dimension.
    """
    source = open_tables(spark, data_dir)
    store = Store(spark, warehouse_dir)
    facts = source.facts
    is_incremental = (
        F.col("date_chargement") >= timestamp_ntz_literal(first_load)
    ).eqNullSafe(True)
    with store.change() as change:
        dimensions = (
            (table, source.read(table)) for table in (CALENDAR, STATIONS, REGIONS)
        )
        fill_those_empty(change, *dimensions, (FACTS, facts.filter(~is_incremental)))
    append_new_facts(store, facts.filter(is_incremental))
    snapshot = store.current()
    station = (
        snapshot.read(STATIONS).agg(F.min("id_station")).first()[0]
        if station is None
        else station
    )
    region = (
        snapshot.read(REGIONS).agg(F.min("id_region")).first()[0]
        if region is None
        else region
    )
    results = {
        "station": reads.facts_of_station(snapshot, station),
        "date": reads.facts_on(snapshot, day),
        "region": reads.facts_in_region(snapshot, region),
        "heat": reads.facts_above(snapshot, "temperature_max", heat),
        "deficit": reads.facts_above(snapshot, "idhc_30j", deficit),
        "risk": reads.facts_above(snapshot, "score_risque", risk),
        "all": snapshot.read(FACTS),
    }
    return reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("lecture"), "*") for name, df in results.items()),
    )
