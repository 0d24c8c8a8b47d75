"""Jobs that create the warehouse, load it from feeds, files and deliveries, and materialise the dashboard."""

from droughtmart.plans.loads.constrained import load_star_constrained
from droughtmart.plans.loads.dashboard import (
    publish_dashboard_concurrent,
    refresh_dashboard,
    refresh_dashboard_incremental,
)
from droughtmart.plans.loads.deliveries import (
    append_facts_resumable,
    upsert_facts,
    upsert_stations,
)
from droughtmart.plans.loads.feeds import load_documented_kpis, load_warehouse
from droughtmart.plans.loads.files import load_star_from_csv
from droughtmart.plans.loads.ids import assign_stable_ids
from droughtmart.plans.loads.landed import (
    ingest_notifications_json,
    ingest_readings_csv,
    load_landed_files,
)
from droughtmart.plans.loads.serving import serve_live_views
from droughtmart.plans.loads.setup import (
    create_star,
    extend_calendar,
    load_dimensions_if_empty,
)
from droughtmart.plans.loads.stations import (
    merge_duplicate_stations,
    propagate_station_changes,
)
from droughtmart.plans.loads.storage import organise_fact_storage

__all__ = [
    "append_facts_resumable",
    "assign_stable_ids",
    "create_star",
    "extend_calendar",
    "ingest_notifications_json",
    "ingest_readings_csv",
    "load_dimensions_if_empty",
    "load_documented_kpis",
    "load_landed_files",
    "load_star_constrained",
    "load_star_from_csv",
    "load_warehouse",
    "merge_duplicate_stations",
    "organise_fact_storage",
    "propagate_station_changes",
    "publish_dashboard_concurrent",
    "refresh_dashboard",
    "refresh_dashboard_incremental",
    "serve_live_views",
    "upsert_facts",
    "upsert_stations",
]
