"""Station network maintenance jobs."""

from droughtmart.plans.stations.jobs import (
    nearest_stations,
    number_new_stations,
    standardise_codes,
    zone_from_code,
)

__all__ = [
    "nearest_stations",
    "number_new_stations",
    "standardise_codes",
    "zone_from_code",
]
