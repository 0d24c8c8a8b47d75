"""Schemas and transformations for warehouse exports."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from droughtmart import schemas
from droughtmart.functions import kpis
from droughtmart.operators.star import with_date
from droughtmart.rules import in_range
from droughtmart.schemas import BIGINT, DATE, INT, TEXT, Table, columns


def _as_csv(table: Table, *column_names: str) -> Table:
    return Table(table.name, columns(**table.types(*column_names)), file_format="csv")


CALENDAR_FILE = _as_csv(schemas.CALENDAR)
STATIONS_FILE = _as_csv(
    schemas.STATIONS, "id_station", "code_station", *schemas.STATION_ATTRIBUTES
)
REGIONS_FILE = _as_csv(
    schemas.REGIONS, "zone_geo", "region_admin", "superficie_ha", "id_region"
)
FACTS_FILE = replace(
    _as_csv(schemas.FACTS, *schemas.REQUIRED_KEY_COLUMNS, *schemas.FACT_FIELDS),
    name="fait_releves",
)

STATION_MASTER = Table(
    "stations_master",
    columns(
        ID_Station=BIGINT,
        Nom_Station=TEXT,
        Ville=TEXT,
        Altitude=INT,
        Zone_Geo=TEXT,
        Capteur_Type=TEXT,
    ),
    file_format="csv",
)

READINGS_FEED = Table(
    "flux_releves",
    columns(timestamp=TEXT, **schemas.READINGS.types("st_id", *schemas.SENSOR_COLUMNS)),
    file_format="csv",
)

# Use JSON Lines rather than a single array, so that tasks can write and read the feed in parallel.
NOTIFICATIONS_FEED = Table(
    "flux_notifications",
    columns(
        date=DATE,
        station_code=BIGINT,
        precip_mm=DecimalType(6, 1),
        type_precip=TEXT,
        severity_index=TEXT,
        alert_msg=TEXT,
    ),
    file_format="json",
)

_FEED_COLUMN_MAPPING = {
    "id_station": "st_id",
    "temperature_max": "temp_c",
    "humidite_moyenne": "hum_pct",
    "wind_speed_max": "wind_speed",
}


def station_master(stations: DataFrame) -> DataFrame:
    """Select and rename the six columns of the station master export."""
    return stations.select(
        *(F.col(name.lower()).alias(name) for name in STATION_MASTER.schema.names)
    )


def readings_feed(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Convert each fact with a matching date to one reading, timestamped at noon on that date."""
    timestamp = F.concat(F.col("date_complete").cast("string"), F.lit(" 12:00:00"))
    dated_facts = with_date(facts, calendar).withColumnsRenamed(_FEED_COLUMN_MAPPING)
    return dated_facts.select(
        timestamp.alias("timestamp"), *_FEED_COLUMN_MAPPING.values()
    )


def notifications_feed(station_days: DataFrame) -> DataFrame:
    """Build a notification for each station-day with valid precipitation. Labels use the unrounded amount."""
    precipitation = F.col("precipitations_jour")
    amount_text = F.col("precip_mm").cast("string")
    message = F.concat(
        F.lit("Alerte "),
        "severity_index",
        F.lit(": "),
        amount_text,
        F.lit("mm de pluie"),
    )
    return (
        station_days.filter(in_range("precipitations_jour"))
        .select(
            F.col("date_complete").alias("date"),
            F.col("id_station").alias("station_code"),
            F.round(precipitation, 1).alias("precip_mm"),
            kpis.precipitation_type(precipitation).alias("type_precip"),
            kpis.rain_severity(precipitation).alias("severity_index"),
        )
        .withColumn("alert_msg", message)
    )


def sample(facts: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` facts, or all if there are fewer, using the column names of the readings feed.

    The facts with the lowest seeded id hashes are selected, so the result is independent of input order and
    partitioning. Only the fraction of the hash range likely to contain them is sorted; otherwise every task would
    send its own ``size`` rows to the final merge. The fraction is doubled if it contains too few rows.
    """
    id_hash = F.xxhash64(F.lit(seed), "id_releve")
    fraction = (size + 6 * math.sqrt(size) + 10) / max(facts.count(), 1)
    candidates = facts
    while fraction < 1:
        filtered_facts = facts.filter(id_hash < int(fraction * 2**64) - 2**63)
        if filtered_facts.count() >= size:
            candidates = filtered_facts
            break
        fraction *= 2
    feed_rows = candidates.withColumnsRenamed(_FEED_COLUMN_MAPPING).select(
        "id_releve", "id_temps", *_FEED_COLUMN_MAPPING.values()
    )
    return feed_rows.orderBy(id_hash, "id_releve").limit(size)
