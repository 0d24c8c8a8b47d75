"""Calendar attributes and wall-clock arithmetic. Nothing here depends on the session's time zone."""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from droughtmart.rules import ALLOWED_VALUES

DAYS_PER_YEAR = 365.25


def season(date: Column) -> Column:
    """Return the meteorological season. Each spans three calendar months, with winter starting in December."""
    return F.lit(list(ALLOWED_VALUES["saison"]))[(F.month(date) % 12 / 3).cast("int")]


def year_and_month(date: Column) -> list[Column]:
    """Derive the ``annee`` and ``mois`` columns from a date."""
    return [
        F.year(date).cast("smallint").alias("annee"),
        F.month(date).cast("smallint").alias("mois"),
    ]


def calendar_attributes(date: Column) -> list[Column]:
    """Derive all calendar dimension columns except the id, using ISO weeks and English day names."""
    return [
        date.alias("date_complete"),
        *year_and_month(date),
        F.dayofmonth(date).cast("smallint").alias("jour"),
        F.quarter(date).cast("smallint").alias("trimestre"),
        F.weekofyear(date).cast("smallint").alias("semaine_annee"),
        F.date_format(date, "EEEE").alias("jour_semaine"),
        (F.weekday(date) >= 5).alias("est_weekend"),
        season(date).alias("saison"),
    ]


def year_angle(date: Column) -> Column:
    """Convert a date to a phase angle in radians with a one-year period, for seasonal curves."""
    return F.unix_date(date) * (2 * math.pi / DAYS_PER_YEAR)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would attach a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_interval(hours: int) -> Column:
    """Build an interval literal of the given number of hours."""
    return F.expr(f"INTERVAL {hours:d} HOURS")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def hours_since_epoch(timestamp: Column) -> Column:
    """Return the number of whole wall-clock hours since the Unix epoch."""
    return F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)
