"""Data quality jobs that report violations without modifying the data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart import rules
from droughtmart.errors import DataQualityError
from droughtmart.operators import checks
from droughtmart.operators.scoring import MISMATCH_RULES, with_kpi_checks
from droughtmart.operators.validation import violates_any, find_violations
from droughtmart.schemas import DELIVERED_STATIONS, FACTS
from droughtmart.sources import audit
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables

log = logging.getLogger(__name__)


def _select_violations_with_id(audit_entries: DataFrame, id_column: str) -> DataFrame:
    return audit_entries.select(
        F.col("row_key").cast("bigint").alias(id_column),
        "rule",
        "column_name",
        "bad_value",
    )


def audit_fact_rules(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Log and return range, label and ordering violations in the facts, plus warnings for deficits above 500 mm.

    The overall result ignores those warnings and is committed with the audit table as ``fact_rules_passed``.
    A failure is logged or, if ``strict``, raised after the audit log is committed.
    """
    fact_rules = (
        *rules.FACT_VALUE_RULES,
        *rules.FACT_LABEL_RULES,
        rules.DEFICIT_WARNING,
    )
    violations = find_violations(
        open_tables(spark, data_dir).facts, fact_rules, "id_releve"
    )
    with Store(spark, warehouse_dir).change() as change:
        audit_entries = audit.record(
            change, audit.build_audit_entries(FACTS, violations, "kept")
        )
        passed = audit_entries.filter(
            F.col("rule") != rules.DEFICIT_WARNING.kind
        ).isEmpty()
        change.note(fact_rules_passed=passed)
    if not passed:
        message = f"Stored facts break their rules; see run {change.run_id} in the audit table."
        if strict:
            raise DataQualityError(message)
        log.warning(message)
    return _select_violations_with_id(audit_entries, "id_releve")


def audit_station_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return the missing, over-long, out-of-range and unknown values in the delivered station lines."""
    violations = find_violations(
        open_tables(spark, data_dir).delivered_stations, rules.STATION_RULES, "id_ligne"
    )
    with Store(spark, warehouse_dir).change() as change:
        return _select_violations_with_id(
            audit.record(
                change,
                audit.build_audit_entries(DELIVERED_STATIONS, violations, "kept"),
            ),
            "id_ligne",
        )


def audit_dimension_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return rule violations, duplicate natural keys and unknown zones in the four dimensions."""
    tables = open_tables(spark, data_dir)
    violations_by_table = checks.validate_dimensions(
        tables.calendar, tables.stations, tables.regions, tables.alerts
    )
    with Store(spark, warehouse_dir).change() as change:
        audit_entries = audit.record(
            change,
            *(
                audit.build_audit_entries(table, df, "kept")
                for table, df in violations_by_table
            ),
        )
    return audit_entries.select(
        "table_name", "row_key", "rule", "column_name", "bad_value"
    )


def verify_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return the facts whose stored score, heat flag or stress level differs from the recomputed value."""
    result_columns = (
        "id_releve",
        "ecart_score",
        "score_faux",
        "flag_faux",
        "niveau_faux",
    )
    mismatches = with_kpi_checks(open_tables(spark, data_dir).facts).filter(
        violates_any(MISMATCH_RULES)
    )
    mismatches = materialise(
        mismatches.select(*result_columns, *(rule.column for rule in MISMATCH_RULES)),
        "kpi-mismatches",
    )
    with Store(spark, warehouse_dir).change() as change:
        audit.record(
            change,
            audit.build_audit_entries(
                FACTS, find_violations(mismatches, MISMATCH_RULES, "id_releve"), "kept"
            ),
        )
    return mismatches.select(*result_columns)


def verify_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications whose declared type or severity is inconsistent with their rainfall."""
    return checks.find_mislabelled_notifications(
        open_tables(spark, data_dir).notifications
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate station-days, dashboard keys, station names and delivered codes; empty if all are unique."""
    tables = open_tables(spark, data_dir)
    return checks.find_duplicate_warehouse_keys(
        tables.facts,
        tables.calendar,
        tables.stations,
        tables.regions,
        tables.delivered_stations,
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's date, station, region or alert foreign keys that have no matching dimension row."""
    return checks.orphan_facts(open_tables(spark, data_dir).star)


def check_reference_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station zones missing from the region dimension, and the regions with no stations."""
    tables = open_tables(spark, data_dir)
    return checks.find_unmatched_zones(tables.stations, tables.regions, tables.facts)


def missing_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an active station has no fact, so that a backfill can be requested."""
    tables = open_tables(spark, data_dir)
    return checks.missing_station_days(tables.facts, tables.calendar, tables.stations)
