"""Jobs that prepare and monitor the readings and notifications feeds."""

from droughtmart.plans.feeds.jobs import (
    alert_lookup,
    approx_feed_coverage,
    approx_flooding_stations,
    approx_temperature_quantiles,
    conditions_at_alerts,
    daily_rollup,
    deduplicate_readings,
    monitor_feed,
    reconcile_feed_with_facts,
    resolve_feed_keys,
    station_outages,
)

__all__ = [
    "alert_lookup",
    "approx_feed_coverage",
    "approx_flooding_stations",
    "approx_temperature_quantiles",
    "conditions_at_alerts",
    "daily_rollup",
    "deduplicate_readings",
    "monitor_feed",
    "reconcile_feed_with_facts",
    "resolve_feed_keys",
    "station_outages",
]
