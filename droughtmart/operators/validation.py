"""Row-level validation. All rules are evaluated in a single pass, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from droughtmart.rules import Rule
from droughtmart.schemas import TEXT, columns

VIOLATIONS_TYPE = ArrayType(columns(rule=TEXT, column_name=TEXT, bad_value=TEXT))


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that violate any rule, and false or null otherwise."""
    return F.expr(" OR ".join(f"({rule.broken})" for rule in rules))


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that violate no rule, and false otherwise."""
    return ~F.coalesce(violates_any(rules), F.lit(False))


def _evaluate_rules(rules: Sequence[Rule]) -> Column:
    """Build an array with one element per rule: a violation struct, or null if the rule passes."""
    violation_exprs = (
        f"IF({rule.broken}, named_struct('rule', '{rule.kind}', 'column_name', '{rule.column}', "
        f"'bad_value', CAST({rule.shown or rule.column} AS STRING)), NULL)"
        for rule in rules
    )
    return F.expr(f"array({', '.join(violation_exprs)})")


def find_violations(df: DataFrame, rules: Sequence[Rule], *key_cols: str) -> DataFrame:
    """Return one row per input row and violated rule: ``key_cols``, ``rule``, ``column_name`` and ``bad_value``."""
    return (
        df.filter(violates_any(rules))
        .select(*key_cols, F.inline(_evaluate_rules(rules)))
        .filter(F.col("rule").isNotNull())
    )


def with_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``violations``, an array of each row's rule violations; it is null for valid rows."""
    return df.withColumn(
        "violations",
        F.when(violates_any(rules), F.array_compact(_evaluate_rules(rules))),
    )


def has_no_violations() -> Column:
    """Return a predicate that is true for valid rows in the output of ``with_violations``."""
    return F.col("violations").isNull()


def explode_violations(validated_df: DataFrame, *key_cols: str) -> DataFrame:
    """Explode the output of ``with_violations`` into the format returned by ``find_violations``."""
    return validated_df.select(*key_cols, F.inline("violations"))
