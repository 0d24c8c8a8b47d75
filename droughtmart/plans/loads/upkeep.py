"""Incrementally maintain the facts built from the landed feeds, at a cost proportional to the changes.

Readings and notifications are aggregated to station-day grain and partitioned by month. A new record can affect its
own day and, through the dry-day count, its station's later days. Each station is therefore recomputed from the month
of its earliest change onwards, starting from the previous month-end count. Only changed facts are written.
Files are sorted by station, so recomputing a few stations benefits from data skipping.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.operators import landed
from droughtmart.operators.calendar import FIRST_DAY, LAST_DAY
from droughtmart.operators.daily import (
    daily_notices,
    daily_totals,
    merge_notices,
    merge_totals,
)
from droughtmart.operators.deliveries import FACT_GRAIN
from droughtmart.operators.facts import build_scored_days
from droughtmart.operators.joins import join_large, lookup
from droughtmart.operators.star import STATION_DAY, with_station
from droughtmart.plans.loads.ids import add_dates, add_station_days
from droughtmart.plans.loads.steps import upsert
from droughtmart.schemas import (
    BIGINT,
    DATE,
    FACTS,
    INT,
    STATIONS,
    Table,
    monthly_partitions,
    columns,
)
from droughtmart.session import run_concurrently
from droughtmart.sources.formats import conform_to_schema
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import (
    Transaction,
    get_affected_partitions,
    read_affected_partitions,
)
from droughtmart.sources.tables import Tables

# Maximum number of station IDs to push down as an IN list. Larger sets use a min/max range filter.
MAX_IN_LIST_STATIONS = 256

_daily_table = partial(
    Table,
    partition_by=monthly_partitions("date_complete"),
    cluster_by=tuple(STATION_DAY),
)

# The dry-day count from each station's last fact of the month, keyed by the first day of that month.
MONTH_END_SNAPSHOTS = _daily_table(
    "secheresse_fin_de_mois",
    columns(id_station=BIGINT, date_complete=DATE, jours_sans_pluie=INT),
)

_DERIVED_COLUMNS = [
    name
    for name in FACTS.schema.names
    if name not in ("id_releve", "date_chargement", "date_maj")
]


class DailyFeed(NamedTuple):
    """A table of landed ``records`` and the ``table`` that holds their station-day aggregates."""

    records: Table
    table: Table
    reduce: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


DAILY_READINGS = DailyFeed(
    landed.LANDED_READINGS,
    _daily_table("releves_recus_par_jour"),
    daily_totals,
    merge_totals,
)
DAILY_NOTICES = DailyFeed(
    landed.LANDED_NOTICES,
    _daily_table("notifications_par_jour"),
    daily_notices,
    merge_notices,
)


def absorb(change: Transaction, feed: DailyFeed) -> tuple[DataFrame, DataFrame]:
    """Merge unprocessed records, ingested by any job, into the daily table; return them and their daily aggregates."""
    offset_key = f"folders_in_{feed.table.name}"
    records = change.read_appended(feed.records, change.notes.get(offset_key, 0))
    aggregates = materialise(
        feed.reduce(records).filter(
            F.col("date_complete").between(FIRST_DAY, LAST_DAY)
        ),
        "new-days",
    )
    if change.has(feed.table):
        change.replace_partitions(
            feed.table,
            feed.merge(
                aggregates.unionByName(
                    read_affected_partitions(change, feed.table, aggregates)
                )
            ),
        )
    else:
        change.replace(feed.table, aggregates)
    change.note(**{offset_key: len(change.paths(feed.records))})
    return records, aggregates


def station_pushdown_filter(stations: DataFrame) -> Column:
    """Build an ``id_station`` filter covering all ``stations``. Unlike a join, it allows Parquet predicate pushdown."""
    id_col = F.col("id_station")
    station_ids = [
        value for (value,) in stations.select(id_col).take(MAX_IN_LIST_STATIONS + 1)
    ]
    if len(station_ids) <= MAX_IN_LIST_STATIONS:
        return id_col.isin(station_ids)
    return id_col.between(*stations.agg(F.min(id_col), F.max(id_col)).first())


def _recompute_facts(change: Transaction, changed_days: DataFrame) -> DataFrame | None:
    """Recompute each known station's facts, without IDs, from the month of its earliest changed day onwards."""
    start_month = F.trunc(F.min("date_complete"), "month").alias("since")
    station_starts = with_station(
        changed_days.groupBy("id_station").agg(start_month), change.read(STATIONS)
    )
    station_starts, needs_recompute = materialise(
        station_starts, "changed-stations"
    ), F.col("date_complete") >= F.col("since")
    if (earliest_month := station_starts.agg(F.min("since")).first()[0]) is None:
        return None
    station_filter = station_pushdown_filter(station_starts)

    def read_affected_days(feed: DailyFeed) -> DataFrame:
        partitions = {
            name
            for name in change.partitions(feed.table)
            if name >= f"periode={earliest_month:%Y%m}"
        }
        return (
            lookup(
                change.read(feed.table, partitions).filter(station_filter),
                station_starts,
                "id_station",
            )
            .filter(needs_recompute)
            .drop("since")
        )

    prior_snapshots = lookup(
        change.read(MONTH_END_SNAPSHOTS).filter(station_filter),
        station_starts,
        "id_station",
    ).filter(~needs_recompute)
    prior_dry_days = prior_snapshots.groupBy("id_station").agg(
        F.max_by("jours_sans_pluie", "date_complete").alias("carried")
    )
    weather = join_large(
        read_affected_days(DAILY_READINGS),
        read_affected_days(DAILY_NOTICES),
        STATION_DAY,
        "left",
    )
    weather = join_large(weather, prior_dry_days, "id_station", "left")
    star = Tables(change.read).dimensions
    return materialise(
        build_scored_days(
            weather, star, change.started_at, dry_days_before=F.col("carried")
        ),
        "derived",
    )


def _write_changed_facts(
    change: Transaction, derived: DataFrame, run: int
) -> DataFrame:
    calendar = add_dates(change, derived).select("date_complete", "id_temps")
    incoming = conform_to_schema(
        lookup(derived, calendar, "date_complete"), FACTS, "date_complete"
    ).drop("id_releve")
    values = F.struct(*_DERIVED_COLUMNS)
    existing = read_affected_partitions(change, FACTS, incoming)
    existing_values = existing.select(
        *FACT_GRAIN,
        values.alias("stored"),
        F.col("date_chargement").alias("first_loaded"),
    )
    changed_facts = (
        join_large(incoming, existing_values, FACT_GRAIN, "left")
        .filter(~values.eqNullSafe(F.col("stored")))
        .withColumn("date_chargement", F.coalesce("first_loaded", "date_chargement"))
        .drop("stored", "first_loaded")
        .transform(materialise, "changed-facts")
    )
    facts = join_large(
        changed_facts, add_station_days(change, changed_facts, run), STATION_DAY
    )
    upsert(change, FACTS, facts, changed_facts.select(*FACT_GRAIN))
    return changed_facts.drop("date_complete")


def update_facts(
    change: Transaction, changed_days: DataFrame, run: int
) -> DataFrame | None:
    """Sync the facts with the daily aggregates, given the changed station-days, and return the facts written.

    A fact's ID and load timestamp never change, and its update timestamp changes only when a value does. If no known
    station has a changed day, no facts are read or written and the result is ``None``.
    """
    if (derived := _recompute_facts(change, changed_days)) is None:
        return None
    month_ends = derived.groupBy(
        "id_station", F.trunc("date_complete", "month").alias("month")
    ).agg(F.max_by("jours_sans_pluie", "date_complete").alias("jours_sans_pluie"))
    month_ends = materialise(
        month_ends.withColumnRenamed("month", "date_complete"), "month-ends"
    )
    written_facts, _ = run_concurrently(
        change.spark,
        partial(_write_changed_facts, change, derived, run),
        partial(
            upsert,
            change,
            MONTH_END_SNAPSHOTS,
            month_ends,
            month_ends.select(*STATION_DAY),
        ),
    )
    return written_facts


def delete_station_facts(change: Transaction, stations: DataFrame) -> DataFrame | None:
    """Delete the stations' facts, rewriting only affected partitions; return the deleted rows, or ``None`` if none.

    The stations' daily aggregates and fact IDs are retained, so re-adding a station restores the same facts.
    """
    deleted_facts = lookup(
        change.read(FACTS).filter(station_pushdown_filter(stations)),
        stations,
        "id_station",
        "left_semi",
    )
    deleted_facts = materialise(deleted_facts, "withdrawn-facts")
    if not (affected_partitions := get_affected_partitions(FACTS, deleted_facts)):
        return None
    retained_facts = lookup(
        change.read(FACTS, affected_partitions), stations, "id_station", "left_anti"
    )
    change.drop_partitions(FACTS, affected_partitions)
    change.append(FACTS, retained_facts)
    return deleted_facts
