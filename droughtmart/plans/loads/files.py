"""Load the star schema from CSV files."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart import rules
from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.operators import deliveries, exchange, repair
from droughtmart.operators.keys import require_unique
from droughtmart.operators.scoring import MISMATCH_RULES, with_kpi_checks
from droughtmart.operators.star import with_date
from droughtmart.operators.stations import with_standard_codes
from droughtmart.operators.validation import (
    has_no_violations,
    explode_violations,
    find_violations,
    with_violations,
)
from droughtmart.plans.loads.steps import (
    audit_dimensions,
    fill_if_empty,
    validate_and_refresh,
)
from droughtmart.rules import Rule
from droughtmart.schemas import (
    ALERTS,
    CALENDAR,
    DELIVERED_FACTS,
    FACT_FIELDS,
    FACTS,
    REGIONS,
    REQUIRED_KEY_COLUMNS,
    STATIONS,
)
from droughtmart.session import run_concurrently
from droughtmart.sources import audit, formats
from droughtmart.sources.filesystem import Folder
from droughtmart.sources.scratch import new_scratch_path, materialise
from droughtmart.sources.store import Transaction, Store
from droughtmart.sources.tables import Tables, open_tables

_MALFORMED_LINE = Rule("format", "ligne", "ligne IS NOT NULL")


class StarFiles(NamedTuple):
    """Paths of the four CSV sources, each a file with a header row or a folder of such files.

    A source may list its table's columns in any order and omit some, as the exchange layout does.
    Fact files are split across tasks unless ``facts_span_lines`` is set to allow multiline quoted fields.
    """

    calendar: str
    regions: str
    stations: str
    facts: str
    facts_span_lines: bool = False

    @classmethod
    def in_folder(cls, spark: SparkSession, csv_dir: str) -> "StarFiles":
        """Resolve the paths in a folder written by ``export_star_csv``, falling back to four ``<name>.csv`` files."""
        layouts = (
            exchange.CALENDAR_FILE,
            exchange.REGIONS_FILE,
            exchange.STATIONS_FILE,
            exchange.FACTS_FILE,
        )
        folder = Folder(spark, csv_dir)
        if folder.exists(exchange.FACTS_FILE.name):
            return cls(
                *(folder.path(layout.name) for layout in layouts), facts_span_lines=True
            )
        return cls(*(folder.path(f"{layout.name}.csv") for layout in layouts))


def _load_dimensions(change: Transaction, files: StarFiles, alerts: DataFrame) -> None:
    spark = change.spark
    calendar, regions, stations, _ = run_concurrently(
        spark,
        partial(formats.read_csv_table, spark, files.calendar, CALENDAR),
        partial(formats.read_csv_table, spark, files.regions, REGIONS),
        partial(formats.read_csv_table, spark, files.stations, STATIONS),
        partial(fill_if_empty, change, ALERTS, alerts),
    )
    calendar = change.replace(CALENDAR, calendar)
    regions = change.replace(REGIONS, regions)
    stations = change.replace(STATIONS, with_standard_codes(stations))
    run_concurrently(
        spark,
        partial(
            require_unique, calendar, CALENDAR.name, ["id_temps"], ["date_complete"]
        ),
        partial(require_unique, regions, REGIONS.name, ["id_region"]),
        partial(require_unique, stations, STATIONS.name, ["id_station"]),
    )


def _read_fact_lines(change: Transaction, files: StarFiles) -> DataFrame:
    """Read the fact lines as text. A file without line ids or delivery times is one delivery, in file order."""
    lines = formats.read_csv_table(
        change.spark,
        files.facts,
        DELIVERED_FACTS,
        files.facts_span_lines,
        _MALFORMED_LINE.column,
    )
    defaults = {
        "id_ligne": F.monotonically_increasing_id() + 1,
        "recu_le": timestamp_ntz_literal(change.started_at),
    }
    lines = lines.withColumns(
        {name: value for name, value in defaults.items() if name not in lines.columns}
    )
    return formats.conform_to_schema(lines, DELIVERED_FACTS, _MALFORMED_LINE.column)


def _deduplicate_and_repair(lines: DataFrame, stored: Tables) -> DataFrame:
    """Keep the latest line per station-day, replace outliers, impute missing values and revalidate."""
    calendar = stored.calendar
    stations = stored.stations
    deduplicated = deliveries.deduplicate_lines(
        lines.drop("texte", "violations"), deliveries.FACT_GRAIN
    )
    means = materialise(
        repair.zone_season_means(deduplicated, calendar, stations), "zone-season-means"
    )
    repaired = repair.impute(
        repair.replace_outliers(with_date(deduplicated, calendar)),
        calendar,
        stations,
        means,
    )
    return with_violations(repaired, rules.FACT_VALUE_RULES)


def _log_findings(change: Transaction, checked: DataFrame, repaired: DataFrame) -> None:
    mismatches = find_violations(
        with_kpi_checks(repaired.filter(has_no_violations())),
        MISMATCH_RULES,
        "id_ligne",
    )
    audit.record(
        change,
        audit.build_audit_entries(
            DELIVERED_FACTS,
            explode_violations(checked, "id_ligne").union(
                explode_violations(repaired, "id_ligne")
            ),
            "rejected",
        ),
        audit.build_audit_entries(
            DELIVERED_FACTS,
            repair.replacement_findings(repaired, "id_ligne"),
            "replaced",
        ),
        audit.build_audit_entries(
            DELIVERED_FACTS, repair.imputation_findings(repaired, "id_ligne"), "imputed"
        ),
        audit.build_audit_entries(DELIVERED_FACTS, mismatches, "kept"),
    )


def _record_stage_counts(
    change: Transaction, checked: DataFrame, repaired: DataFrame
) -> None:
    (read_count, well_formed_count), (deduplicated_count, stored_count) = (
        stage.agg(F.count("*"), F.count_if(has_no_violations())).first()
        for stage in (checked, repaired)
    )
    change.note(
        lines={
            "read": read_count,
            "rejected_on_reading": read_count - well_formed_count,
            "superseded": well_formed_count - deduplicated_count,
            "rejected_after_repair": deduplicated_count - stored_count,
            "stored": stored_count,
        }
    )


def load_csv_star(
    store: Store, files: StarFiles, alerts: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the star schema from ``files``, and return the stored facts with their ``id_ligne``.

    Lines that are malformed or have invalid keys are rejected, and the rest are deduplicated to the latest per
    station-day. Outliers are replaced with the station's mean over the previous week, and missing values are imputed
    with the zone and season mean. Lines that still violate range or ordering rules are also rejected. Rejections,
    repairs, KPIs inconsistent with their measures and dimension violations are all logged to the audit table.

    A duplicate id or date in a dimension fails the load, since it would fan out joins with the facts. If ``strict``,
    so does any other dimension rule violation, such as a duplicate station code.
    """
    spark = store.spark
    with store.change() as change:
        stored = Tables(change.read)
        _, lines = run_concurrently(
            spark,
            partial(_load_dimensions, change, files, alerts),
            partial(_read_fact_lines, change, files),
        )
        audit_dimensions(change, strict)
        checked = deliveries.validate_lines(
            lines,
            (_MALFORMED_LINE, *deliveries.STRUCTURAL_RULES),
            id_temps=stored.calendar,
            id_region=stored.regions,
            id_station=stored.stations,
        )
        checked = materialise(checked, "checked-lines")
        repaired = materialise(
            _deduplicate_and_repair(checked.filter(has_no_violations()), stored),
            "repaired-lines",
        )
        new_facts = deliveries.lines_to_facts(
            repaired.filter(has_no_violations()), F.col("id_ligne")
        )
        facts, *_ = run_concurrently(
            spark,
            partial(change.replace, FACTS, new_facts, "id_ligne"),
            partial(_log_findings, change, checked, repaired),
            partial(_record_stage_counts, change, checked, repaired),
        )
        validate_and_refresh(change)
    return facts


def load_star_from_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the dimensions and the delivered fact lines through the CSV load, with all its checks and repairs.

    The inputs are first staged as CSV files in the delivery format, and ``load_csv_star`` reads only those files.
    """
    tables = open_tables(spark, data_dir)
    staging_dir = new_scratch_path(spark, "csv-inbox")
    sources = (CALENDAR, REGIONS, STATIONS, DELIVERED_FACTS)
    paths = [f"{staging_dir}/{table.name}" for table in sources]
    writers = (formats.build_writer(tables.read(table), "csv") for table in sources)
    run_concurrently(
        spark,
        *(
            partial(writer.save, path)
            for writer, path in zip(writers, paths, strict=True)
        ),
    )
    facts = load_csv_star(
        Store(spark, warehouse_dir),
        StarFiles(*paths, facts_span_lines=True),
        tables.alerts,
        strict,
    )
    return facts.select(*REQUIRED_KEY_COLUMNS, *FACT_FIELDS, "id_ligne")
