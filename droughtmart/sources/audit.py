"""Audit log of the data quality findings of each run and the actions taken."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.schemas import AUDIT, Table
from droughtmart.sources.store import Transaction

_FINDING_COLUMNS = ("rule", "column_name", "bad_value")


def build_audit_entries(table: Table, findings: DataFrame, action: str) -> DataFrame:
    """Build audit entries from the findings for ``table``.

    ``findings`` must contain ``rule``, ``column_name`` and ``bad_value``. Its other columns identify the row
    and are concatenated into ``row_key``, separated by ``|``.
    """
    key_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in findings.columns
        if name not in _FINDING_COLUMNS
    ]
    return findings.select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws("|", *key_cols).alias("row_key"),
        *(F.col(name).cast("string") for name in _FINDING_COLUMNS),
        F.lit(action).alias("action"),
    )


def record(change: Transaction, *batches: DataFrame) -> DataFrame:
    """Append entries in a single write with the transaction's run id and start time, and return the written rows."""
    run_metadata = {
        "run_id": F.lit(change.run_id),
        "logged_at": timestamp_ntz_literal(change.started_at),
    }
    return change.append(
        AUDIT, reduce(DataFrame.unionByName, batches).withColumns(run_metadata)
    )
