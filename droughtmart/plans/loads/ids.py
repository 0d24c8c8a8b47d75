"""Stable calendar and fact surrogate keys: persisted mappings from natural key to id, each with a high-water mark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.functions.dates import calendar_attributes
from droughtmart.operators.calendar import FIRST_DAY, LAST_DAY
from droughtmart.operators.daily import with_station_day
from droughtmart.operators.joins import join_large, lookup
from droughtmart.operators.keys import assign_sequential_ids, require_unique
from droughtmart.operators.star import STATION_DAY, with_date, with_station
from droughtmart.schemas import (
    BIGINT,
    CALENDAR,
    DATE,
    INT,
    Table,
    monthly_partitions,
    columns,
)
from droughtmart.session import run_concurrently
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import Transaction, Store, read_affected_partitions
from droughtmart.sources.tables import Tables, open_tables

FACT_IDS = Table(
    "cles_releves",
    columns(
        id_releve=BIGINT,
        id_station=BIGINT,
        date_complete=DATE,
        premier_lot=INT,
        dernier_lot=INT,
    ),
    monthly_partitions("date_complete"),
)

_STAGED_STATION_DAYS = Table(
    "offres",
    columns(id_station=BIGINT, date_complete=DATE, arrivee=INT),
    {"arrivee": "arrivee"},
)
# Sentinel arrival month for the backfill; sorts after every real month.
_BACKFILL_LOAD_NUMBER = 10**8


def add_dates(change: Transaction, days: DataFrame) -> DataFrame:
    """Append new ``date_complete`` values to the calendar with sequential ids in date order; return the calendar."""
    dates = days.select("date_complete").distinct()
    existing_dates = change.read(CALENDAR).select("date_complete")
    previous_max_id = change.highest_id(CALENDAR)
    new_dates, max_id = assign_sequential_ids(
        lookup(dates, existing_dates, "date_complete", "left_anti"),
        ["date_complete"],
        "id_temps",
        previous_max_id,
    )
    if max_id > previous_max_id or not change.has(CALENDAR):
        change.append(
            CALENDAR,
            new_dates.select("id_temps", *calendar_attributes(F.col("date_complete"))),
        )
        change.mark_ids(CALENDAR, max_id)
        change.compact(CALENDAR)
        require_unique(
            change.read(CALENDAR), CALENDAR.name, ["id_temps"], ["date_complete"]
        )
    return change.read(CALENDAR)


def add_station_days(change: Transaction, days: DataFrame, load: int) -> DataFrame:
    """Return the ``id_releve`` of distinct station-days, assigning sequential ids to new ones by date and station.

    Only the affected month partitions are read and rewritten; the high-water mark avoids scanning the others.
    """
    incoming = days.select(*STATION_DAY, F.lit(load).alias("lot"))
    joined = materialise(
        join_large(
            read_affected_partitions(change, FACT_IDS, days),
            incoming,
            STATION_DAY,
            "full",
        ),
        "offers",
    )
    is_new = F.col("id_releve").isNull()
    sort_columns = ["date_complete", "id_station"]
    new_rows, max_id = assign_sequential_ids(
        joined.filter(is_new), sort_columns, "id_releve", change.highest_id(FACT_IDS)
    )
    load_columns = {
        "premier_lot": F.least("premier_lot", "lot"),
        "dernier_lot": F.greatest("dernier_lot", "lot"),
    }
    written = change.replace_partitions(
        FACT_IDS,
        joined.filter(~is_new).unionByName(new_rows).withColumns(load_columns),
        "lot",
    )
    change.mark_ids(FACT_IDS, max_id)
    require_unique(written, FACT_IDS.name, ["id_releve"], STATION_DAY)
    return written.filter(F.col("lot").isNotNull()).select(*STATION_DAY, "id_releve")


def assign_ids_for_load(store: Store, days: DataFrame, load: int) -> None:
    """Assign and publish ids for one numbered load of distinct station-days. The operation is idempotent."""
    with store.change() as change:
        run_concurrently(
            store.spark,
            partial(add_dates, change, days),
            partial(add_station_days, change, days, load),
        )


def _split_into_loads(spark: SparkSession, tables: Tables) -> list[DataFrame]:
    """Return the valid station-days of each arrival month, then those of the facts, from one scan of each source."""
    arrival_month = (F.year("recu_le") * 100 + F.month("recu_le")).alias("arrivee")
    from_feed = with_station_day(tables.readings).select(*STATION_DAY, arrival_month)
    from_facts = with_date(tables.facts, tables.calendar).select(
        *STATION_DAY, F.lit(_BACKFILL_LOAD_NUMBER)
    )
    station_days = (
        from_feed.union(from_facts)
        .filter(F.col("date_complete").between(FIRST_DAY, LAST_DAY))
        .distinct()
    )
    with Store(spark).change() as staging:
        staging.replace(
            _STAGED_STATION_DAYS, with_station(station_days.dropna(), tables.stations)
        )
    months = sorted(
        month
        for (month,) in tables.readings.select(arrival_month)
        .dropna()
        .distinct()
        .collect()
    )
    return [
        staging.read(_STAGED_STATION_DAYS, {f"arrivee={month}"})
        for month in (*months, _BACKFILL_LOAD_NUMBER)
    ]


def assign_stable_ids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign calendar and fact ids that remain stable across later loads, including backfills of older history.

    Each arrival month of the readings is one load, oldest first, and the dated facts form a final load. Station-days
    with unknown stations or outside the years 2000 to 2100 are skipped. Both ids start at 1 and have no gaps. Each load
    is published separately, so an interrupted run is safe to rerun. Returns each station-day's two ids, and the
    first and last load that contained it.
    """
    store = Store(spark, warehouse_dir)
    for load, days in enumerate(
        _split_into_loads(spark, open_tables(spark, data_dir)), start=1
    ):
        assign_ids_for_load(store, days, load)
    fact_ids = store.read(FACT_IDS)
    require_unique(fact_ids, FACT_IDS.name, ["id_releve"])
    with_calendar_ids = lookup(
        fact_ids,
        store.read(CALENDAR).select("date_complete", "id_temps"),
        "date_complete",
    )
    return with_calendar_ids.select(
        *STATION_DAY, "id_temps", "id_releve", "premier_lot", "dernier_lot"
    )
