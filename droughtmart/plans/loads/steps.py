"""Shared load steps. Each runs inside a transaction, so its writes are visible only after the load commits."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from droughtmart.errors import DataQualityError
from droughtmart.operators import reports
from droughtmart.operators.checks import validate_dimensions
from droughtmart.operators.joins import lookup
from droughtmart.operators.star import Star
from droughtmart.operators.validation import has_no_violations
from droughtmart.plans.loads.dashboard import store_dashboard
from droughtmart.schemas import Table
from droughtmart.session import run_concurrently
from droughtmart.sources import audit
from droughtmart.sources.formats import conform_to_schema
from droughtmart.sources.store import Transaction, read_affected_partitions
from droughtmart.sources.tables import Tables

log = logging.getLogger(__name__)


def fill_if_empty(change: Transaction, table: Table, offered: DataFrame) -> bool:
    """Seed the table with ``offered`` if it is empty, and return whether it was empty. Never merges rows."""
    is_empty = change.read(table).isEmpty()
    if is_empty:
        change.replace(table, offered)
    return is_empty


def fill_those_empty(change: Transaction, *offers: tuple[Table, DataFrame]) -> bool:
    """Run ``fill_if_empty`` on several tables concurrently, and return whether any rows were inserted."""
    empty_flags = run_concurrently(
        change.spark, *(partial(fill_if_empty, change, *seed) for seed in offers)
    )
    return any(
        was_empty and not df.isEmpty()
        for was_empty, (_, df) in zip(empty_flags, offers, strict=True)
    )


def upsert(change: Transaction, table: Table, rows: DataFrame, keys: DataFrame) -> None:
    """Upsert ``rows``, replacing those that match ``keys``. Keys must be distinct and determine the partitions."""
    retained = lookup(
        read_affected_partitions(change, table, keys), keys, keys.columns, "left_anti"
    )
    change.replace_partitions(
        table, retained.unionByName(conform_to_schema(rows, table))
    )


def get_new_rejected_lines(
    change: Transaction, table: Table, checked: DataFrame
) -> DataFrame:
    """Return the invalid lines with their violations, excluding those quarantined by a previous run."""
    return checked.filter(~has_no_violations()).join(
        change.read(table).select("id_ligne"), "id_ligne", "left_anti"
    )


def quarantine(change: Transaction, table: Table, checked: DataFrame) -> None:
    """Append invalid lines to the quarantine table, skipping those already in it."""
    change.append(table, get_new_rejected_lines(change, table, checked))


def audit_dimensions(change: Transaction, strict: bool) -> None:
    """Log rule violations in the staged dimensions. If ``strict``, raise on any except an unknown zone."""
    warehouse = Tables(change.read)
    violations_by_table = validate_dimensions(
        warehouse.calendar, warehouse.stations, warehouse.regions, warehouse.alerts
    )
    audit_entries = audit.record(
        change,
        *(
            audit.build_audit_entries(table, df, "kept")
            for table, df in violations_by_table
        ),
    )
    if strict and (violation := audit_entries.filter("rule != 'reference'").first()):
        raise DataQualityError(
            f"{violation.table_name} breaks a {violation.rule} rule: {violation.column_name} = {violation.bad_value}"
        )


def check_integrity(change: Transaction, star: Star, strict: bool) -> None:
    """Record the counts of orphan facts with no matching date, station or region. If ``strict``, raise on any."""
    integrity = reports.integrity_report(
        star.facts, star.calendar, star.stations, star.regions
    ).first()
    change.note(integrity=integrity.asDict())
    if not integrity.integre:
        message = f"Some facts lack their date, station or region: {integrity.asDict()}"
        if strict:
            raise DataQualityError(message)
        log.warning(message)


def validate_and_refresh(change: Transaction, strict: bool = True) -> None:
    """Record the staged star schema's row counts, check its referential integrity and rebuild the dashboard."""
    star = Tables(change.read).star
    statistics, *_ = run_concurrently(
        change.spark,
        reports.load_statistics(star).first,
        partial(check_integrity, change, star, strict),
        partial(store_dashboard, change, star),
    )
    change.note(statistics=statistics.asDict())
