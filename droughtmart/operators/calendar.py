"""Build and extend the calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.functions.dates import calendar_attributes
from droughtmart.operators.joins import lookup
from droughtmart.operators.keys import highest_id, number_rows
from droughtmart.rules import RANGES

FIRST_DAY = date(RANGES["annee"][0], 1, 1)
LAST_DAY = date(RANGES["annee"][1], 12, 31)


def build_calendar(days: DataFrame) -> DataFrame:
    """Build a calendar from the distinct ``date_complete`` values. Ids are day numbers, with the earliest date as 1."""
    day = F.col("date_complete")
    day_number = F.datediff(day, days.agg(F.min(day)).scalar()) + 1
    return (
        days.select(day)
        .distinct()
        .select(day_number.cast("bigint").alias("id_temps"), *calendar_attributes(day))
    )


def build_missing_calendar_rows(
    calendar: DataFrame, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the rows missing from ``calendar`` between ``start_date`` and ``end_date``, with new ids in date order."""
    all_dates = calendar.sparkSession.range((end_date - start_date).days + 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_complete")
    )
    missing_dates = lookup(
        all_dates, calendar.select("date_complete"), "date_complete", "left_anti"
    )
    new_id = (highest_id(calendar, "id_temps") + F.col("number")).alias("id_temps")
    return number_rows(missing_dates, "date_complete", "number").select(
        new_id, *calendar_attributes(F.col("date_complete"))
    )
