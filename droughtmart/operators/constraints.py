"""Database-style constraints for the star schema: each row is accepted in full or rejected with one reason."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart import rules
from droughtmart.operators.checks import with_foreign_key_checks
from droughtmart.operators.joins import lookup_skewed
from droughtmart.operators.star import Star
from droughtmart.operators.validation import violates_any, passes_all, with_violations
from droughtmart.rules import Rule
from droughtmart.sources.scratch import materialise

# When a row violates several rules, the kind listed first here is reported as the rejection reason.
RULE_PRECEDENCE = (
    "required",
    "length",
    "range",
    "label",
    "order",
    "reference",
    "unique",
)

_FACT_RULES = (
    *rules.FACT_IDENTITY_RULES,
    *rules.lengths("source_donnee"),
    *rules.FACT_LABEL_RULES,
    *rules.FACT_VALUE_RULES,
)


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows include the violation's ``rule``, ``column_name`` and ``bad_value``."""

    accepted: DataFrame
    refused: DataFrame


def split_by_rules(df: DataFrame, row_rules: Sequence[Rule]) -> ValidationResult:
    """Split rows into accepted and rejected using row-level rules, without a shuffle."""
    sorted_rules = sorted(row_rules, key=lambda rule: RULE_PRECEDENCE.index(rule.kind))
    invalid_rows = with_violations(df.filter(violates_any(sorted_rules)), sorted_rules)
    first_violation = F.inline(F.slice("violations", 1, 1))
    return ValidationResult(
        df.filter(passes_all(sorted_rules)),
        invalid_rows.select(*df.columns, first_violation),
    )


def split_by_rules_and_uniqueness(
    df: DataFrame, row_rules: Sequence[Rule], key: str, *order: str
) -> ValidationResult:
    """Apply ``split_by_rules``, accepting only the first valid row per ``key``, sorted by the ``order`` columns.

    Invalid rows do not count towards uniqueness. Only duplicate keys are joined back to the input.
    """
    rows_with_sort_key = df.withColumn("_turn", F.struct(*order))
    duplicate_keys = (
        rows_with_sort_key.filter(passes_all(row_rules))
        .groupBy(key)
        .agg(F.min("_turn").alias("_first_turn"), F.count("*").alias("_claims"))
        .filter(F.col("_claims") > 1)
    )
    flagged_rows = lookup_skewed(
        rows_with_sort_key, materialise(duplicate_keys, "contested-keys"), key, "left"
    )
    return split_by_rules(
        flagged_rows, (*row_rules, Rule("unique", key, "_turn > _first_turn"))
    )


def split_facts_by_rules(star: Star) -> ValidationResult:
    """Split facts into accepted and rejected using row-level rules and foreign key checks against the dimensions."""
    flagged_facts, foreign_key_rules = with_foreign_key_checks(
        star.facts,
        id_temps=star.calendar,
        id_region=star.regions,
        id_alerte=star.alerts,
        id_station=star.stations,
    )
    return split_by_rules(flagged_facts, (*_FACT_RULES, *foreign_key_rules))
