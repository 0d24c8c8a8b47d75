"""Data quality: checks, the audit trail and repairs."""

from droughtmart.plans.quality.checks import (
    audit_dimension_rules,
    audit_fact_rules,
    audit_station_rules,
    check_reference_complete,
    check_unique_keys,
    missing_station_days,
    orphan_facts,
    verify_kpis,
    verify_notifications,
)
from droughtmart.plans.quality.repairs import (
    conform_types,
    estimate_missing_days,
    estimate_missing_temperatures,
    impute_zone_season,
    replace_outliers,
)

__all__ = [
    "audit_dimension_rules",
    "audit_fact_rules",
    "audit_station_rules",
    "check_reference_complete",
    "check_unique_keys",
    "conform_types",
    "estimate_missing_days",
    "estimate_missing_temperatures",
    "impute_zone_season",
    "missing_station_days",
    "orphan_facts",
    "replace_outliers",
    "verify_kpis",
    "verify_notifications",
]
