"""Station codes and names, such as ``STN_VAR_007`` and ``Station Varzane 7``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In both patterns, group 1 captures the zone prefix and group 2 the station number.
STANDARD_CODE_PATTERN = r"(?s)\ASTN_(.*)_([0-9]+)\z"
_LENIENT_CODE_PATTERN = r"\ASTN[ _-]+(\p{L}{3})[ _-]+0*([0-9]+)\z"


def zone_prefix(zone: Column) -> Column:
    """Return the zone prefix used in station codes: the zone's first three characters in upper case."""
    return F.upper(F.substring(zone, 1, 3))


def station_code(prefix: Column, number: Column) -> Column:
    """Build a standard station code. The number is zero-padded to three digits and never truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit("STN_"),
        prefix,
        F.lit("_"),
        F.repeat(F.lit("0"), 3 - F.length(digits)),
        digits,
    )


def station_name(zone: Column, number: Column) -> Column:
    """Build the default name for a new station."""
    return F.concat(F.lit("Station "), zone, F.lit(" "), number.cast("string"))


def standardised(code: Column) -> Column:
    """Normalize a station code's case, separators and padding; return null if the code is invalid."""
    text = F.upper(F.trim(code))
    prefix, number = (
        F.regexp_extract(text, _LENIENT_CODE_PATTERN, group) for group in (1, 2)
    )
    return F.when(text.rlike(_LENIENT_CODE_PATTERN), station_code(prefix, number))
