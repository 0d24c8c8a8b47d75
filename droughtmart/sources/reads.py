"""Selective reads of the fact table. Each is a plain filter that the storage layout lets Spark serve with a small scan.

Date filters use partition pruning and station filters use bucket pruning. Within a file, rows are sorted by the
indicator thresholds they exceed and by region, so Parquet page statistics can skip non-matching pages.
"""

from datetime import date
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.schemas import CALENDAR, FACTS
from droughtmart.sources.store import Version, get_affected_partitions


def facts_of_station(stored: Version, id_station: int | None) -> DataFrame:
    """Return the facts for one station."""
    return stored.read(FACTS).filter(F.col("id_station") == id_station)


def facts_on(stored: Version, day: date) -> DataFrame:
    """Return the facts for one date, resolved through the calendar dimension."""
    date_keys_df = (
        stored.read(CALENDAR).filter(F.col("date_complete") == day).select("id_temps")
    )
    date_keys = [row.id_temps for row in date_keys_df.collect()]
    return stored.read(FACTS, get_affected_partitions(FACTS, date_keys_df)).filter(
        F.col("id_temps").isin(date_keys)
    )


def facts_in_region(stored: Version, id_region: int | None) -> DataFrame:
    """Return the facts with the given region key."""
    return stored.read(FACTS).filter(F.col("id_region") == id_region)


def facts_above(
    stored: Version, indicator: str, threshold: float | Decimal
) -> DataFrame:
    """Return facts whose ``temperature_max``, ``idhc_30j`` or ``score_risque`` exceeds a threshold, excluding nulls."""
    # The threshold must match the column's type, or the predicate is not pushed down to the file scan.
    decimal_threshold = Decimal(str(threshold)).quantize(Decimal("0.01"), ROUND_FLOOR)
    return stored.read(FACTS).filter(F.col(indicator) > decimal_threshold)
