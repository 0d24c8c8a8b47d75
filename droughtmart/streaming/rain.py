"""Live tables built from the rain notifications feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from droughtmart import kernels
from droughtmart.functions import kpis
from droughtmart.operators.daily import daily_et0, with_station_day
from droughtmart.operators.joins import join_large, lookup_skewed
from droughtmart.operators.star import STATION_DAY
from droughtmart.rules import in_range
from droughtmart.schemas import (
    BIGINT,
    DATE,
    FACTS,
    INT,
    NOTIFICATIONS,
    READINGS,
    TEXT,
    Table,
    columns,
)
from droughtmart.sources.store import Transaction, read_affected_partitions
from droughtmart.streaming.live import (
    LiveTable,
    StationStatus,
    daily_partitioning,
    define_feed,
    define_status_table,
)

_RAIN_FEED = define_feed(NOTIFICATIONS, "station_code", "date_notif", "precip_mm")
# Each batch is pre-aggregated to one row per station-day, so a hot station cannot overload its stateful task.
_DAY_VALUES_SCHEMA = columns(station_code=BIGINT, day=INT, value=INT)


def _key_by_station_day(notifications_df: DataFrame) -> DataFrame:
    """Rename the key columns to ``id_station`` and ``date_complete``, and drop rows where either is null."""
    renamed_df = notifications_df.withColumnsRenamed(
        {"station_code": "id_station", "date_notif": "date_complete"}
    )
    return renamed_df.where(
        F.col("id_station").isNotNull() & F.col("date_complete").isNotNull()
    )


def _aggregate_daily_rain(notifications_df: DataFrame) -> DataFrame:
    valid_df = _key_by_station_day(notifications_df.where(in_range("precip_mm")))
    return valid_df.groupBy(*STATION_DAY).agg(F.max("precip_mm").alias("precip_mm"))


def _select_day_values(daily_df: DataFrame, value_expr: str) -> DataFrame:
    return daily_df.selectExpr(
        "id_station AS station_code",
        "unix_date(date_complete) AS day",
        f"{value_expr} AS value",
    )


def _track_station_state(
    day_values_df: DataFrame, retention_cutoff: Callable
) -> DataFrame:
    """Apply ``kernels.update_daily_state`` to each station in a batch and summarize the days retained in its state."""
    summary_df = day_values_df.groupBy("station_code").applyInPandasWithState(
        lambda key, pdf_iter, state: kernels.update_daily_state(
            key, pdf_iter, state, retention_cutoff
        ),
        outputStructType="station_code bigint, first_day bigint, last_day bigint, count bigint, total bigint",
        stateStructType="days array<int>, values array<int>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    date_columns = {
        name: F.date_from_unix_date(F.col(name).cast("int"))
        for name in ("first_day", "last_day")
    }
    return summary_df.withColumns(date_columns).withColumnRenamed(
        "last_day", "derniere_date"
    )


class DrySpell(StationStatus):
    """The number of dry days since each station's last rainfall.

    The last rainfall date never decreases, so earlier days can be evicted. The state holds only that date and the
    dry days after it, which is enough to handle late and duplicate notifications correctly.
    """

    feeds = (_RAIN_FEED,)
    relay = Table("jours_secs", _DAY_VALUES_SCHEMA)
    table = define_status_table(
        "etat_secheresse",
        station_code=BIGINT,
        derniere_date=DATE,
        derniere_pluie=DATE,
        jours_sans_pluie=INT,
        statut_secheresse=TEXT,
    )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return _select_day_values(_aggregate_daily_rain(batch_df), "int(precip_mm = 0)")

    def transform(self, day_values_df: DataFrame) -> DataFrame:
        dry_days = F.col("total")
        return _track_station_state(day_values_df, kernels.since_last_zero).withColumns(
            {
                "derniere_pluie": F.when(dry_days < F.col("count"), F.col("first_day")),
                "jours_sans_pluie": dry_days,
                "statut_secheresse": kpis.drought_status(dry_days),
            }
        )


class WaterDeficit(StationStatus):
    """Each station's 30-day water deficit as of its latest day with both rainfall and evapotranspiration data.

    That date never decreases, so the state holds at most 30 daily water balances, in hundredths of a millimetre. Each
    day uses its maximum rainfall, which is equivalent to its minimum balance.
    """

    feeds = (_RAIN_FEED,)
    relay = Table("bilans", _DAY_VALUES_SCHEMA)
    table = define_status_table(
        "etat_deficit",
        station_code=BIGINT,
        derniere_date=DATE,
        nb_jours=BIGINT,
        **FACTS.types("idhc_30j"),
        categorie_idhc=TEXT,
    )

    def __init__(self, et0: DataFrame):
        self.et0 = et0

    def condense(self, batch_df: DataFrame) -> DataFrame:
        min_date, max_date = batch_df.agg(
            F.min("date_notif"), F.max("date_notif")
        ).first()
        daily_et0_df = daily_et0(
            self.et0.where(F.col("date_et0").between(min_date, max_date))
        )
        return _select_day_values(
            join_large(_aggregate_daily_rain(batch_df), daily_et0_df, STATION_DAY),
            "100 * (et0_mm - precip_mm)",
        )

    def transform(self, day_values_df: DataFrame) -> DataFrame:
        deficit = F.greatest("total", F.lit(0)).cast("decimal(10,0)") / 100
        return (
            _track_station_state(
                day_values_df,
                partial(kernels.within_last, length=kpis.DEFICIT_WINDOW_DAYS),
            )
            .withColumns({"nb_jours": F.col("count"), "idhc_30j": deficit})
            .withColumn("categorie_idhc", kpis.deficit_category(F.col("idhc_30j")))
        )


class ReadingsUnderAlert(LiveTable):
    """Readings joined to rain alerts on station and date, regardless of arrival order.

    A native stream-stream join would keep every reading in the state store indefinitely and send a skewed
    station-day to a single task. Instead, both sides are stored as Parquet partitioned by day, and each batch is
    joined to the affected partitions: new readings to all alerts, and existing readings to new alerts.
    """

    _READING = READINGS.types("horodatage", "temp_c", "wind_speed")
    _ALERT = NOTIFICATIONS.types("severity_index", "precip_mm")

    feeds = (
        define_feed(READINGS, "st_id", *_READING),
        define_feed(NOTIFICATIONS, "station_code", "date_notif", *_ALERT),
    )
    table = Table(
        "releves_sous_alerte",
        columns(st_id=BIGINT, **_READING, **_ALERT),
        daily_partitioning("horodatage"),
    )
    seen_readings = Table(
        "releves_vus",
        columns(id_station=BIGINT, date_complete=DATE, **_READING),
        daily_partitioning("date_complete"),
    )
    seen_alerts = Table(
        "alertes_vues",
        columns(id_station=BIGINT, date_complete=DATE, **_ALERT),
        daily_partitioning("date_complete"),
    )

    def transform(
        self, readings_df: DataFrame, notifications_df: DataFrame
    ) -> DataFrame:
        alerts_df = _key_by_station_day(notifications_df).where(
            F.col("severity_index").isin(*kpis.SEVERITIES[1:])
        )
        return (
            with_station_day(readings_df)
            .drop("st_id")
            .unionByName(alerts_df, allowMissingColumns=True)
        )

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        is_alert = F.col("severity_index").isNotNull()
        new_readings_df = batch_df.where(~is_alert).select(
            *self.seen_readings.schema.names
        )
        new_alerts_df = batch_df.where(is_alert).select(*self.seen_alerts.schema.names)
        new_alerts_df = txn.append(self.seen_alerts, new_alerts_df)
        existing_readings_df = read_affected_partitions(
            txn, self.seen_readings, new_alerts_df
        )
        new_readings_df = txn.append(self.seen_readings, new_readings_df)
        all_alerts_df = read_affected_partitions(txn, self.seen_alerts, new_readings_df)
        new_reading_matches_df = lookup_skewed(
            new_readings_df, all_alerts_df, STATION_DAY
        )
        joined_df = new_reading_matches_df.union(
            lookup_skewed(existing_readings_df, new_alerts_df, STATION_DAY)
        )
        txn.append(self.table, joined_df.withColumnRenamed("id_station", "st_id"))
        for table in (self.seen_alerts, self.seen_readings, self.table):
            txn.compact(table)
