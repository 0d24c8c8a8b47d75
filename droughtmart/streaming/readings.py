"""Live tables built from the readings feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from droughtmart.functions import kpis
from droughtmart.functions.numeric import ratio, total
from droughtmart.operators.daily import (
    daily_totals,
    drop_null_keys,
    with_station_day,
    merge_totals,
    with_means,
)
from droughtmart.operators.star import STATION_DAY, with_station
from droughtmart.rules import in_range
from droughtmart.schemas import (
    BIGINT,
    DATE,
    FACTS,
    READINGS,
    SENSOR_COLUMNS,
    TEXT,
    TIMESTAMP_NTZ,
    Table,
    columns,
)
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import Transaction, Version, read_affected_partitions
from droughtmart.streaming.live import (
    LiveTable,
    StationStatus,
    daily_partitioning,
    define_feed,
    define_status_table,
)

_DAILY_MEASURES = (
    "temperature_max",
    "temperature_min",
    "temperature_moy",
    "humidite_moyenne",
    "wind_speed_max",
)


class DailyRollup(LiveTable):
    """Daily aggregates per station. Sums and counts are stored so that means stay exact when readings arrive late."""

    feeds = (define_feed(READINGS, "st_id", "horodatage", *SENSOR_COLUMNS),)
    table = Table(
        "mesures_journalieres",
        columns(
            id_station=BIGINT,
            date_complete=DATE,
            **dict.fromkeys(
                ("nb_releves", "nb_invalides", "nb_temperatures", "nb_humidites"),
                BIGINT,
            ),
            **dict.fromkeys(
                ("temperature_somme", "humidite_somme"), DecimalType(18, 2)
            ),
            **FACTS.types("temperature_max", "temperature_min", "wind_speed_max"),
        ),
        partition_by=daily_partitioning("date_complete"),
    )

    def transform(self, readings_df: DataFrame) -> DataFrame:
        return with_station_day(readings_df)

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        batch_totals_df = materialise(daily_totals(batch_df), "news")
        existing_totals_df = read_affected_partitions(txn, self.table, batch_totals_df)
        txn.replace_partitions(
            self.table, merge_totals(existing_totals_df.unionByName(batch_totals_df))
        )

    def read(self, version: Version) -> DataFrame:
        daily_df = with_means(version.read(self.table))
        return daily_df.select(
            F.col("id_station").alias("st_id"),
            "date_complete",
            "nb_releves",
            *_DAILY_MEASURES,
        )


class HeatAlerts(LiveTable):
    """One alert per known station, date and heat level, appended by the first batch that triggers it."""

    feeds = (define_feed(READINGS, "st_id", "horodatage", "temp_c"),)
    table = Table(
        "alertes_chaleur",
        columns(
            id_station=BIGINT,
            date_complete=DATE,
            statut_temperature=TEXT,
            nom_station=TEXT,
            zone_geo=TEXT,
        ),
        partition_by=daily_partitioning("date_complete"),
    )

    def __init__(self, stations: DataFrame):
        self.stations = stations

    def transform(self, readings_df: DataFrame) -> DataFrame:
        temperature = F.col("temp_c")
        _, alert, extreme = kpis.HEAT_STATUSES
        levels = F.when(
            temperature > kpis.HEAT_EXTREME, F.lit([alert, extreme])
        ).otherwise(F.lit([alert]))
        above_threshold_df = with_station_day(readings_df).filter(
            in_range("temp_c") & (temperature > kpis.HEAT_ALERT)
        )
        return above_threshold_df.select(
            *STATION_DAY, F.explode(levels).alias("statut_temperature")
        )

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        alerts_df = materialise(batch_df.distinct(), "news")
        new_alerts_df = alerts_df.join(
            read_affected_partitions(txn, self.table, alerts_df),
            batch_df.columns,
            "left_anti",
        )
        txn.append(
            self.table,
            with_station(new_alerts_df, self.stations, "nom_station", "zone_geo"),
        )
        txn.compact(self.table)


class ZoneHeatWindows(LiveTable):
    """Aggregates of valid temperatures per zone, over 24-hour windows that slide every six hours.

    Readings are pre-aggregated by zone and six-hour slot, so only partial aggregates are expanded into four windows.
    Stations are joined per micro-batch so that skewed keys can be split, which a streaming join cannot do.
    """

    LENGTH, SLIDE = "24 hours", "6 hours"

    feeds = (define_feed(READINGS, "st_id", "horodatage", "temp_c"),)
    table = Table(
        "fenetres_chaleur",
        columns(
            zone_geo=TEXT,
            debut=TIMESTAMP_NTZ,
            nb_releves=BIGINT,
            nb_chauds=BIGINT,
            **FACTS.types("temperature_max"),
            temperature_moy=DoubleType(),
            temperature_somme=DecimalType(18, 2),
        ),
    )

    def __init__(self, stations: DataFrame):
        self.stations = stations

    def transform(self, readings_df: DataFrame) -> DataFrame:
        return (
            with_station_day(readings_df)
            .filter(in_range("temp_c"))
            .select("id_station", "horodatage", "temp_c")
        )

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        temperature = F.col("temp_c")
        batch_totals_df = (
            with_station(batch_df, self.stations, "zone_geo", skewed=True)
            .groupBy(
                "zone_geo", F.window("horodatage", self.SLIDE)["start"].alias("slot")
            )
            .agg(
                F.count("*").alias("nb_releves"),
                F.count_if(temperature > kpis.HEAT_ALERT).alias("nb_chauds"),
                F.max(temperature).alias("temperature_max"),
                total(temperature).alias("temperature_somme"),
            )
            .withColumn("debut", F.window("slot", self.LENGTH, self.SLIDE)["start"])
        )
        windows_df = (
            batch_totals_df.unionByName(txn.read(self.table), allowMissingColumns=True)
            .groupBy("zone_geo", "debut")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("nb_releves", "nb_chauds", "temperature_somme")
                ),
                F.max("temperature_max").alias("temperature_max"),
            )
            .withColumn(
                "temperature_moy",
                ratio(F.col("temperature_somme"), F.col("nb_releves")),
            )
        )
        txn.replace(self.table, windows_df)

    def read(self, version: Version) -> DataFrame:
        return version.read(self.table).drop("temperature_somme")


class LatestReading(StationStatus):
    """Each station's latest reading with a valid temperature. Late-arriving older readings never overwrite it."""

    feeds = (READINGS,)
    table = define_status_table("derniers_releves", **READINGS.types())

    def transform(self, readings_df: DataFrame) -> DataFrame:
        latest_reading = F.max(
            F.struct("horodatage", "recu_le", *SENSOR_COLUMNS)
        ).alias("reading")
        return (
            drop_null_keys(readings_df)
            .filter(in_range("temp_c"))
            .groupBy("st_id")
            .agg(latest_reading)
            .select("st_id", "reading.*")
        )
