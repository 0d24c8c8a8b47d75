"""Tests for live tables after each micro-batch, covering late data, restarts and batch replays."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from droughtmart.schemas import ET0, NOTIFICATIONS, READINGS, STATIONS
from droughtmart.sources.filesystem import Folder
from droughtmart.sources.tables import open_tables
from droughtmart.streaming.live import replay, start
from droughtmart.streaming.rain import DrySpell, ReadingsUnderAlert, WaterDeficit
from droughtmart.streaming.readings import (
    DailyRollup,
    HeatAlerts,
    LatestReading,
    ZoneHeatWindows,
)
from tests.builders import day, notification, reading, station
from tests.support import make_arrow_table, assert_same_rows, make_df, collect_tuples


@pytest.fixture
def land(tmp_path):
    """Return a function that writes one file per feed to the landing directory and returns that directory."""
    file_ids = count()

    def write_feeds(readings=(), notifications=()) -> str:
        for table, rows in ((READINGS, readings), (NOTIFICATIONS, notifications)):
            staging_file = tmp_path / f"{next(file_ids)}.parquet"
            pq.write_table(make_arrow_table(table, list(rows)), staging_file)
            feed_dir = Path(tmp_path, "inbox", table.name)
            feed_dir.mkdir(parents=True, exist_ok=True)
            staging_file.rename(feed_dir / staging_file.name)
        return str(tmp_path / "inbox")

    return write_feeds


@pytest.fixture
def after(land, store):
    """Return a function that writes input rows, processes all available data and returns the stored live table."""

    def run_batch(live_table, readings=(), notifications=()):
        start(live_table, land(readings, notifications), store).wait()
        return live_table.read(store.current())

    return run_batch


def test_late_reading_updates_only_its_day_partition(after):
    live_table = DailyRollup()
    first_df = after(
        live_table,
        [reading(1, "2024-01-05 10:00", 10), reading(1, "2024-01-06 10:00", 30)],
    )
    second_df = after(
        live_table,
        [reading(1, "2024-01-05 11:00", 10.01), reading(1, "2024-01-05 12:00", 99.9)],
    )
    assert collect_tuples(
        first_df.orderBy("date_complete"), "nb_releves", "temperature_moy"
    ) == [(1, 10), (1, 30)]
    assert collect_tuples(
        second_df.orderBy("date_complete"), "nb_releves", "temperature_moy"
    ) == [(3, 10.01), (1, 30)]
    assert len(set(first_df.inputFiles()) & set(second_df.inputFiles())) == 1


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize(
    ("make", "shown", "expected"),
    [
        (
            lambda stations_df: DailyRollup(),
            ["st_id", "nb_releves", "temperature_moy"],
            {(1, 2, 15), (2, 1, 30)},
        ),
        (ZoneHeatWindows, ["nb_releves", "temperature_moy"], {(2, 15)}),
        (lambda stations_df: LatestReading(), ["st_id", "temp_c"], {(1, 20), (2, 30)}),
    ],
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, after, monkeypatch, make, shown, expected, published
):
    live_table = make(make_df(spark, STATIONS, [station(1)]))
    create_text = Folder.create_text

    def crash_on_commit(*args):
        if published:
            create_text(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", crash_on_commit)
        after(
            live_table,
            [reading(1, "2024-01-05 10:00", 10), reading(2, "2024-01-05 10:00", 30)],
        )
    result_df = after(live_table, [reading(1, "2024-01-05 11:00", 20)])
    assert set(collect_tuples(result_df, *shown)) == expected


def test_each_heat_alert_level_is_emitted_once_when_first_reached(spark, after):
    live_table = HeatAlerts(make_df(spark, STATIONS, [station(1)]))
    levels = [
        sorted(
            collect_tuples(
                after(live_table, [reading(1, "2024-07-01 14:00", temperature)] * 2),
                "statut_temperature",
            )
        )
        for temperature in (40, 45, 46)
    ]
    assert levels == [[], [("Alerte",)], [("Alerte",), ("Extrême",)]]


def test_out_of_order_reading_does_not_overwrite_latest_reading(after):
    live_table = LatestReading()
    after(
        live_table,
        [reading(1, "2024-01-05 10:00", 10), reading(2, "2024-01-05 10:00", 11)],
    )
    late_readings = [
        reading(1, "2024-01-05 09:00", 50, recu_le="2025-06-01 00:00"),
        reading(1, "2024-01-06 10:00", 99.9),
    ]
    assert sorted(
        collect_tuples(after(live_table, late_readings), "st_id", "temp_c")
    ) == [(1, 10), (2, 11)]


def test_late_rain_notification_shortens_dry_spell(after):
    live_table = DrySpell()
    first_df = after(
        live_table,
        notifications=[
            notification(1, day(day_number), 0) for day_number in range(1, 13)
        ],
    )
    second_df = after(
        live_table,
        notifications=[
            notification(1, day(9), 0.1),
            notification(1, day(12), 0),
            notification(1, day(2), 0),
        ],
    )
    assert collect_tuples(first_df) == [(1, day(12), None, 12, "Sécheresse modérée")]
    assert collect_tuples(second_df) == [(1, day(12), day(9), 3, "Normal")]


def test_water_deficit_uses_sliding_window_and_max_daily_rainfall(spark, after):
    et0_rows = [
        {"id_station": 1, "date_et0": day(day_number), "et0_mm": 30}
        for day_number in range(1, 32)
    ]
    live_table = WaterDeficit(make_df(spark, ET0, et0_rows))
    first_df = after(
        live_table,
        notifications=[notification(1, day(1), 0), notification(1, day(2), 5)],
    )
    second_df = after(
        live_table,
        notifications=[
            notification(1, day(day_number), rainfall)
            for day_number, rainfall in ((2, 12), (2, 1), (31, 0), (40, 0))
        ],
    )
    assert collect_tuples(first_df) == [(1, day(2), 2, 55, "Modéré")]
    assert collect_tuples(second_df) == [(1, day(31), 2, 48, "Normal")]


def test_readings_join_alerts_regardless_of_arrival_order(after):
    live_table = ReadingsUnderAlert()
    reading_row = reading(1, "2024-01-01 23:59:59", 10)
    alert_row = notification(1, day(1), 20, severity_index="Jaune")
    unmatched_rows = [
        notification(1, day(2), 20, severity_index="Rouge"),
        notification(1, day(1), 1, severity_index="RAS"),
    ]
    batches = [
        ([reading_row], unmatched_rows),
        ([], [alert_row]),
        ([reading_row], []),
        ([reading_row], [alert_row]),
    ]
    assert [after(live_table, *batch).count() for batch in batches] == [0, 1, 2, 6]


def test_new_alert_reads_only_matching_date_partition(after, store):
    live_table = ReadingsUnderAlert()
    after(
        live_table,
        [reading(1, "2024-01-01 10:00", 10), reading(1, "2024-01-02 10:00", 20)],
    )
    # Corrupt the other day's partition so that the batch fails if it reads it.
    (other_day_file,) = Path(store.folder.path(live_table.seen_readings.name)).glob(
        "*/periode=20240101/*.parquet"
    )
    other_day_file.write_bytes(b"not Parquet")
    assert collect_tuples(
        after(
            live_table,
            notifications=[notification(1, day(2), 20, severity_index="Jaune")],
        ),
        "temp_c",
    ) == [(20,)]


@pytest.mark.parametrize(
    "make", [lambda et0_df: DrySpell(), WaterDeficit, lambda et0_df: LatestReading()]
)
def test_batch_writes_state_and_rows_only_for_affected_stations(
    spark, after, land, store, make
):
    et0_rows = [
        {"id_station": station_id, "date_et0": day(day_number), "et0_mm": 3}
        for station_id in range(60)
        for day_number in (1, 2)
    ]
    live_table = make(make_df(spark, ET0, et0_rows))

    def make_feeds(day_number: int, station_ids) -> tuple[list, list]:
        readings = [
            reading(station_id, f"{day(day_number)} 10:00", 9)
            for station_id in station_ids
        ]
        return readings, [
            notification(station_id, day(day_number), 0) for station_id in station_ids
        ]

    rows_before = set(collect_tuples(after(live_table, *make_feeds(1, range(60)))))
    folder_count = len(store.current().paths(live_table.table))
    stream = start(live_table, land(*make_feeds(2, [7] * 500)), store)
    stream.wait()
    (state_metrics,) = stream.queries[-1].lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (1, 60)
    assert store.current().read_appended(live_table.table, folder_count).count() == 1
    rows_after = set(collect_tuples(live_table.read(store.current())))
    assert [row[0] for row in rows_after ^ rows_before] == [7, 7]


def test_status_table_accepts_arbitrarily_late_data_recovers_from_crash_and_drops_stale_rows(
    after, store, monkeypatch
):
    monkeypatch.setattr("droughtmart.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
    live_table = DrySpell()
    create_text = Folder.create_text

    def crash_after_commit(*args):
        create_text(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", crash_after_commit)
        after(live_table, notifications=[notification(1, day(9000), 0)])
    after(
        live_table,
        notifications=[notification(1, day(3), 0), notification(1, day(1), 0)],
    )
    assert collect_tuples(
        after(live_table, notifications=[notification(1, day(2), 4)])
    ) == [(1, day(9000), day(2), 2, "Normal")]
    assert store.read(live_table.table).count() == 1


def test_running_stream_picks_up_new_files(land, store):
    live_table = DrySpell()
    stream = start(
        live_table,
        land(notifications=[notification(1, day(1), 0)]),
        store,
        every="100 milliseconds",
    )
    try:
        stream.catch_up()
        land(notifications=[notification(1, day(2), 0)])
        stream.catch_up()
    finally:
        stream.stop()
    assert collect_tuples(live_table.read(store.current()), "jours_sans_pluie") == [
        (2,)
    ]


def test_result_is_independent_of_batch_boundaries(spark, awkward_data):
    tables = open_tables(spark, awkward_data)
    assert_same_rows(
        *(
            replay(WaterDeficit(tables.et0), tables.notifications, batches=num_batches)
            for num_batches in (1, 5)
        )
    )
