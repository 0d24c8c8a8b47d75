"""Parsing, validation and upsert of delivered fact lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart import rules
from droughtmart.functions.fields import (
    MISSING_NUMBER_MARKERS,
    NUMBER_PATTERN,
    parse_field,
)
from droughtmart.operators.checks import with_foreign_key_checks
from droughtmart.operators.joins import join_large
from droughtmart.operators.keys import get_latest_records
from droughtmart.operators.validation import (
    VIOLATIONS_TYPE,
    has_no_violations,
    with_violations,
)
from droughtmart.rules import Rule
from droughtmart.schemas import (
    BOOLEAN,
    DELIVERED_FACTS,
    FACT_FIELDS,
    FACTS,
    REQUIRED_KEY_COLUMNS,
    TEXT,
    Table,
    columns,
)
from droughtmart.sizing import repartition_if_small

FACT_GRAIN = ["id_temps", "id_station"]

_LINE_KEY_TYPES = DELIVERED_FACTS.types("id_ligne", "recu_le", *REQUIRED_KEY_COLUMNS)
_QUARANTINE_SCHEMA = columns(
    **_LINE_KEY_TYPES,
    texte=columns(**DELIVERED_FACTS.types(*FACT_FIELDS)),
    violations=VIOLATIONS_TYPE,
)

TYPED_LINES = Table(
    "faits_livres_types", columns(**_LINE_KEY_TYPES, **FACTS.types(*FACT_FIELDS))
)
UNPARSEABLE_LINES = Table("faits_livres_illisibles", _QUARANTINE_SCHEMA)
REJECTED_LINES = Table("faits_livres_rejetes", _QUARANTINE_SCHEMA)


def _parsing_rules(name: str) -> tuple[Rule, ...]:
    """Build the length, format or overflow rules for a field. Regexes run only on values that failed to parse."""
    raw_column = f"_raw_{name}"
    data_type = FACTS.schema[name].dataType
    if data_type == TEXT:
        return (
            Rule(
                "length",
                name,
                f"length({name}) > {rules.MAX_LENGTHS[name]}",
                raw_column,
            ),
        )
    if data_type == BOOLEAN:
        return (
            Rule(
                "format",
                name,
                f"{name} IS NULL AND trim({raw_column}) != ''",
                raw_column,
            ),
        )
    parse_failed = (
        f"{name} IS NULL AND trim({raw_column}) NOT IN {MISSING_NUMBER_MARKERS}"
    )
    is_numeric = f"trim({raw_column}) RLIKE r'{NUMBER_PATTERN}'"
    return (
        Rule("format", name, f"{parse_failed} AND NOT {is_numeric}", raw_column),
        Rule("overflow", name, f"{parse_failed} AND {is_numeric}", raw_column),
    )


TYPE_RULES = tuple(rule for name in FACT_FIELDS for rule in _parsing_rules(name))
# A line that violates any of these rules cannot be repaired.
STRUCTURAL_RULES = (*TYPE_RULES, *rules.FACT_IDENTITY_RULES, *rules.FACT_LABEL_RULES)
ALL_RULES = (*STRUCTURAL_RULES, *rules.FACT_VALUE_RULES)


def validate_lines(
    lines: DataFrame, line_rules: Sequence[Rule], **dimensions: DataFrame
) -> DataFrame:
    """Parse each line into typed fields and add ``violations``; invalid lines keep their raw text in ``texte``.

    ``dimensions`` maps foreign key columns to the dimension tables they reference.
    """
    flagged_lines, foreign_key_rules = with_foreign_key_checks(
        repartition_if_small(lines, "id_ligne"), **dimensions
    )
    parsed_lines = flagged_lines.withColumnsRenamed(
        {name: f"_raw_{name}" for name in FACT_FIELDS}
    ).withColumns(
        {
            name: parse_field(F.col(f"_raw_{name}"), data_type)
            for name, data_type in FACTS.types(*FACT_FIELDS).items()
        }
    )
    raw_fields = F.struct(*(F.col(f"_raw_{name}").alias(name) for name in FACT_FIELDS))
    return with_violations(parsed_lines, (*line_rules, *foreign_key_rules)).select(
        *TYPED_LINES.schema.names,
        F.when(~has_no_violations(), raw_fields).alias("texte"),
        "violations",
    )


def deduplicate_lines(lines: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the most recently delivered line per key, breaking ties by the highest line id."""
    return get_latest_records(lines, key_columns, "recu_le", "id_ligne")


def lines_to_facts(lines: DataFrame, fact_id: Column) -> DataFrame:
    """Convert valid lines to new facts, using the delivery time as the load and update timestamps."""
    return lines.withColumns(
        {
            "id_releve": fact_id,
            "date_chargement": F.col("recu_le"),
            "date_maj": F.col("recu_le"),
        }
    )


def merge_facts(facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Upsert ``lines_to_facts`` rows into ``facts``, returning one row per station-day with the ``action`` taken.

    On a match, the region, all delivered fields and the update timestamp are overwritten, while the id,
    alert and load timestamp are preserved. Deduplication of each side shares its shuffle with the join.
    """
    update_columns = ("id_region", *FACT_FIELDS, "date_maj")
    insert_only_columns = ("id_releve", "date_chargement")
    source = deduplicate_lines(new_facts, FACT_GRAIN).select(
        *FACT_GRAIN,
        *(
            F.col(name).alias(f"_new_{name}")
            for name in (*update_columns, *insert_only_columns)
        ),
    )
    is_in_source = F.col("_new_id_releve").isNotNull()
    is_insert = F.col("id_releve").isNull()
    overwrite_conditions = {
        **dict.fromkeys(update_columns, is_in_source),
        **dict.fromkeys(insert_only_columns, is_insert),
    }
    merged_columns = (
        (
            F.when(overwrite_conditions[name], F.col(f"_new_{name}"))
            .otherwise(F.col(name))
            .alias(name)
            if name in overwrite_conditions
            else name
        )
        for name in FACTS.schema.names
    )
    action = (
        F.when(is_insert, "inserted").when(is_in_source, "updated").otherwise("kept")
    )
    target = get_latest_records(facts, FACT_GRAIN, "id_releve")
    return join_large(target, source, FACT_GRAIN, "full").select(
        *merged_columns, action.alias("action")
    )
