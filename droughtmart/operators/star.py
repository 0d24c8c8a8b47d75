"""The star schema, with common joins, filters and window helpers for its fact table."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from droughtmart.operators.joins import lookup, lookup_skewed
from droughtmart.schemas import MEASURE_COLUMNS

STATION_DAY = ["id_station", "date_complete"]


class Star(NamedTuple):
    """The fact table and its four dimensions."""

    facts: DataFrame
    calendar: DataFrame
    stations: DataFrame
    regions: DataFrame
    alerts: DataFrame

    def during(self, period: DataFrame) -> "Star":
        """Return a copy with ``period`` as its calendar and the facts pruned to that period's id range."""
        return self._replace(
            facts=prune_facts_to_period(self.facts, period), calendar=period
        )


def with_date(df: DataFrame, calendar: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to the calendar on ``id_temps``, adding the date and the given calendar attributes."""
    return lookup(
        df, calendar.select("id_temps", "date_complete", *attributes), "id_temps"
    )


def with_station(
    df: DataFrame, stations: DataFrame, *attributes: str, skewed: bool = False
) -> DataFrame:
    """Inner join to the station dimension on ``id_station``, adding the given attributes.

    Set ``skewed`` for raw facts or readings, where one station may account for a large share of the rows.
    """
    join = lookup_skewed if skewed else lookup
    return join(df, stations.select("id_station", *attributes), "id_station")


def prune_facts_to_period(facts: DataFrame, period: DataFrame) -> DataFrame:
    """Filter the facts to the id range of the calendar rows in ``period``, before joining to those rows.

    A join alone scans every fact. The range predicate is pushed down to the Parquet scan, which skips files
    and row groups outside it. Ids need not be in date order: the join still determines which facts match.
    """
    min_id, max_id = period.agg(F.min("id_temps"), F.max("id_temps")).first()
    return facts.filter(F.col("id_temps").between(min_id, max_id))


def filter_calendar_since(
    calendar: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Filter the calendar to dates from ``lookback_days`` days before ``as_of`` onward, with no upper bound."""
    return calendar.filter(
        F.col("date_complete") >= F.date_sub(F.lit(as_of), lookback_days)
    )


def station_days(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deduplicate the facts to one row per station and known date, keeping the last loaded fact's values.

    Partial aggregation collapses duplicates before the shuffle. Each station ends up with at most one row
    per calendar day, so a window partitioned by station is safe however many facts the station has.
    Spark prunes any columns that the caller does not use.
    """
    value_cols = (
        "annee",
        "mois",
        *MEASURE_COLUMNS,
        "idhc_30j",
        "jours_sans_pluie",
        "score_risque",
    )
    return (
        with_date(facts, calendar, "annee", "mois")
        .groupBy(*STATION_DAY)
        .agg(
            F.max("id_releve").alias("id_releve"),
            *(F.max_by(name, "id_releve").alias(name) for name in value_cols)
        )
    )


def with_day_number(daily_df: DataFrame) -> DataFrame:
    """Add ``day``, the number of days since the Unix epoch, which ``station_window`` orders by."""
    return daily_df.withColumn("day", F.unix_date("date_complete"))


def station_window() -> WindowSpec:
    """Return a per-station window ordered by date. Range frames count calendar days, including missing dates."""
    return Window.partitionBy("id_station").orderBy("day")


def trailing_sum(value: Column, window_days: int) -> Column:
    """Sum ``value`` over the station's last ``window_days`` calendar days, returning 0 if there are no values.

    ``value`` must have an exact numeric type. Subtracting two running sums costs the same for any window
    length, whereas Spark recomputes a sliding frame for every row.
    """
    running_sum, sum_before_window = (
        F.coalesce(
            F.sum(value).over(
                station_window().rangeBetween(Window.unboundedPreceding, end)
            ),
            F.lit(0),
        )
        for end in (0, -window_days)
    )
    return running_sum - sum_before_window
