"""Streaming jobs that build live tables from the recorded feeds."""

from droughtmart.plans.live.jobs import (
    stream_daily_rollup,
    stream_dry_spell,
    stream_heat_alerts,
    stream_latest_reading,
    stream_readings_under_alert,
    stream_water_deficit,
    stream_zone_heat_windows,
)

__all__ = [
    "stream_daily_rollup",
    "stream_dry_spell",
    "stream_heat_alerts",
    "stream_latest_reading",
    "stream_readings_under_alert",
    "stream_water_deficit",
    "stream_zone_heat_windows",
]
