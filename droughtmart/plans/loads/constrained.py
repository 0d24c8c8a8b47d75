"""Constraint-enforcing load: each row is stored without repair or rejected with the rule it violates."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart import rules
from droughtmart.errors import DataQualityError
from droughtmart.operators.constraints import (
    ValidationResult,
    split_by_rules,
    split_facts_by_rules,
    split_by_rules_and_uniqueness,
)
from droughtmart.operators.keys import require_unique, assign_unused_ids
from droughtmart.operators.stations import with_standard_codes
from droughtmart.plans.loads.steps import validate_and_refresh
from droughtmart.schemas import (
    ALERTS,
    CALENDAR,
    DELIVERED_STATIONS,
    FACTS,
    REGIONS,
    STAR_TABLES,
    STATIONS,
    Table,
)
from droughtmart.session import run_concurrently
from droughtmart.sources import audit
from droughtmart.sources.formats import conform_to_schema
from droughtmart.sources.store import Transaction, Store
from droughtmart.sources.tables import Tables, open_tables

# The column that must be unique in each table, in addition to its id.
_NATURAL_KEYS = {
    CALENDAR.name: "date_complete",
    REGIONS.name: "zone_geo",
    STATIONS.name: "code_station",
}


def _get_id_column(table: Table) -> str:
    return table.schema.names[0]


def _validate_stations(given: Tables) -> tuple[ValidationResult, ValidationResult]:
    """Validate the station dimension and the delivered lines. Dimension rows take precedence on duplicate codes."""
    dimension_rows = given.stations.withColumns(
        {"id_ligne": F.lit(None).cast("bigint"), "delivered": F.lit(False)}
    )
    lines = conform_to_schema(
        given.delivered_stations, STATIONS, "id_ligne"
    ).withColumn("delivered", F.lit(True))
    candidates = with_standard_codes(dimension_rows.unionByName(lines))
    key = _NATURAL_KEYS[STATIONS.name]
    result = split_by_rules_and_uniqueness(
        candidates, rules.STATION_RULES, key, "delivered", "id_station", "id_ligne"
    )
    return tuple(
        ValidationResult(*(rows.filter(source_filter) for rows in result))
        for source_filter in ("NOT delivered", "delivered")
    )


def _handle_rejected_rows(
    change: Transaction, strict: bool, *offers: tuple[Table, ValidationResult]
) -> DataFrame:
    """Log the rejected rows and return their statuses. If ``strict``, raise on any rejected row."""
    audit_entries = (
        audit.build_audit_entries(
            table,
            result.refused.select(
                _get_id_column(table), "rule", "column_name", "bad_value"
            ),
            "rejected",
        )
        for table, result in offers
    )
    logged = audit.record(change, *audit_entries)
    if strict and (row := logged.first()):
        raise DataQualityError(
            f"Row {row.row_key} of {row.table_name} breaks a {row.rule} rule on {row.column_name}."
        )
    return logged.select(
        "table_name",
        F.col("row_key").cast("bigint").alias("row_id"),
        F.col("rule").alias("statut"),
    )


def _append_accepted_rows(
    change: Transaction, table: Table, rows: DataFrame, source: Table | None = None
) -> DataFrame:
    """Append accepted rows and return their statuses, using the table name and ids of ``source`` if provided."""
    stored = (
        change.append(table, rows, _get_id_column(source))
        if source
        else change.append(table, rows)
    )
    source = source or table
    return stored.select(
        F.lit(source.name), _get_id_column(source), F.lit("stored")
    ).toDF("table_name", "row_id", "statut")


def _load_dimensions(
    change: Transaction, given: Tables, strict: bool
) -> list[DataFrame]:
    def validate_dimension(
        table: Table, row_rules: tuple[rules.Rule, ...]
    ) -> ValidationResult:
        return split_by_rules_and_uniqueness(
            given.read(table),
            row_rules,
            _NATURAL_KEYS[table.name],
            _get_id_column(table),
        )

    def append_new_stations() -> DataFrame:
        # Include the ids of rejected rows, so a new station never inherits another station's facts.
        used_ids = given.stations.select("id_station").union(
            given.facts.select("id_station")
        )
        new_stations = assign_unused_ids(
            delivered.accepted, "id_ligne", used_ids, "id_station"
        )
        return _append_accepted_rows(change, STATIONS, new_stations, DELIVERED_STATIONS)

    calendar, regions, (stations, delivered) = run_concurrently(
        change.spark,
        partial(validate_dimension, CALENDAR, rules.CALENDAR_RULES),
        partial(validate_dimension, REGIONS, rules.REGION_RULES),
        partial(_validate_stations, given),
    )
    alerts = split_by_rules(given.alerts, rules.ALERT_RULES)
    results = (
        (CALENDAR, calendar),
        (REGIONS, regions),
        (ALERTS, alerts),
        (STATIONS, stations),
    )
    statuses = run_concurrently(
        change.spark,
        partial(
            _handle_rejected_rows,
            change,
            strict,
            *results,
            (DELIVERED_STATIONS, delivered),
        ),
        *(
            partial(_append_accepted_rows, change, table, result.accepted)
            for table, result in results
        ),
    )
    return [*statuses, append_new_stations()]


def _require_unique_keys(change: Transaction, table: Table) -> None:
    keys = filter(None, (_get_id_column(table), _NATURAL_KEYS.get(table.name)))
    require_unique(change.read(table), table.name, *([key] for key in keys))


def load_star_constrained(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the star schema with the input rows that satisfy its constraints, and return each row's status.

    Dimensions are loaded before facts, with the delivered station lines as additional stations, so a fact
    whose date, station, region or alert was rejected is rejected too. Station codes are standardised; nothing else
    is changed. Among valid rows sharing a date, zone or code, the lowest id is kept, and stations from the dimension
    take precedence over delivered ones. Delivered stations are active and get ids that no input station or fact uses.

    ``statut`` is ``stored`` or the type of the first violated rule; the audit table has the details.
    If ``strict``, any rejected row fails the load. A failed load leaves the existing warehouse unchanged.
    """
    tables = open_tables(spark, data_dir)
    with Store(spark, warehouse_dir).change() as change:
        change.truncate(*STAR_TABLES)
        statuses = _load_dimensions(change, tables, strict)
        facts = split_facts_by_rules(
            Tables(change.read).star._replace(facts=tables.facts)
        )
        statuses += run_concurrently(
            spark,
            partial(_handle_rejected_rows, change, strict, (FACTS, facts)),
            partial(_append_accepted_rows, change, FACTS, facts.accepted),
        )
        key_checks = (
            partial(_require_unique_keys, change, table) for table in STAR_TABLES
        )
        run_concurrently(spark, partial(validate_and_refresh, change), *key_checks)
    return reduce(DataFrame.union, statuses)
