"""Strict parsers for raw string fields.

Spark's casts accept exponents, ``yes``, partial dates and more, so each cast is guarded by a regex.
Every parser returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, StringType

NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Placeholders that upstream sources use for missing numeric values.
MISSING_NUMBER_MARKERS = ("", "NaN")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Trim and parse a string, boolean or number; return null if it is empty, malformed or out of range.

    Numbers are rounded half away from zero to the scale of ``data_type``.
    """
    trimmed = F.trim(text)
    if isinstance(data_type, StringType):
        return F.when(trimmed != "", trimmed)
    if isinstance(data_type, BooleanType):
        return F.when(
            F.lower(trimmed).isin("true", "false"), F.length(trimmed) == len("true")
        )
    rounded = (
        trimmed
        if isinstance(data_type, DecimalType)
        else trimmed.try_cast("decimal(19,0)")
    )
    return F.when(trimmed.rlike(NUMBER_PATTERN), rounded.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer consisting only of digits and an optional sign."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format as ``timestamp_ntz``."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
