"""Helpers for building small test tables and comparing results against DuckDB."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from droughtmart import schemas
from droughtmart.schemas import Table

INPUT_TABLES = (
    *schemas.STAR_TABLES,
    schemas.READINGS,
    schemas.NOTIFICATIONS,
    schemas.ET0,
    schemas.DELIVERED_FACTS,
    schemas.DELIVERED_STATIONS,
    schemas.LANDED_FILES,
)


def _coerce_value(value, arrow_type):
    """Coerce a value so tests can write decimals as numbers, and dates and timestamps as ISO strings."""
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling omitted columns with nulls."""
    schema = to_arrow_schema(table.schema)
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.table(
        {
            f.name: [_coerce_value(row.get(f.name), f.type) for row in rows]
            for f in schema
        },
        schema=schema,
    )


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; tables missing from `rows_by_table` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order; doubles use a tolerance of 1e-9."""
    actual, expected = (
        dataset.toArrow() if isinstance(dataset, DataFrame) else dataset
        for dataset in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for row_index, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_match(
                    *values
                ), f"{name} should be {values[1]!r} in {actual.slice(row_index, 1).to_pylist()}"


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, preserving row order and converting decimals to floats."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
