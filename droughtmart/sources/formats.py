"""Readers and writers for Parquet, CSV and JSON Lines, configured for lossless round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from droughtmart.errors import DataQualityError
from droughtmart.schemas import BOOLEAN, TEXT, Table

# UTF-8 CSV with a header row, quotes escaped by doubling (RFC 4180), and leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        **_CSV_OPTIONS,
        "emptyValue": "",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        # Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
        "maxRecordsPerFile": 1_000_000,
    },
}

_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    # CSV columns bind by position; disabling enforceSchema makes Spark validate each header against the schema.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}


def build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Build a writer for ``df``. In CSV, booleans are written as True and False, and nulls as empty fields."""
    if file_format == "csv":
        boolean_columns = [
            field.name for field in df.schema if field.dataType == BOOLEAN
        ]
        df = df.withColumns(
            {
                name: F.when(df[name], "True").when(~df[name], "False")
                for name in boolean_columns
            }
        )
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def build_reader(
    spark: SparkSession, schema: StructType, file_format: str
) -> DataFrameReader:
    """Build a reader that uses an explicit schema and fails on malformed records."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
    )


def _build_cast_exprs(schema: StructType, source_exprs: dict[str, str]) -> list[str]:
    types = {field.name: field.dataType.simpleString() for field in schema}
    return [
        f"CAST({source_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in types.items()
    ]


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select the table's columns by name and cast them to its types, then append ``extra_columns``.

    Columns missing from ``df`` are filled with their default, or null. Existing nulls are preserved.
    """
    source_exprs = {**table.defaults, **{name: name for name in df.columns}}
    return df.selectExpr(*_build_cast_exprs(table.schema, source_exprs), *extra_columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.range(0).selectExpr(*_build_cast_exprs(schema, {})).limit(0)


def read_csv_table(
    spark: SparkSession,
    path: str,
    table: Table,
    multi_line: bool = True,
    malformed_column: str | None = None,
) -> DataFrame:
    """Read CSV whose header lists a subset of the table's columns, in any order, using the table's types.

    With ``multi_line``, quoted fields may span lines, but files are not splittable.
    A malformed record fails the read, unless ``malformed_column`` is given to capture its raw text.
    """
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    unknown_columns = [name for name in header if name not in table.schema.names]
    if unknown_columns:
        raise DataQualityError(
            f"{path} has columns that {table.name} lacks: {unknown_columns}"
        )
    schema = StructType([table.schema[name] for name in header])
    options = {"multiLine": multi_line}
    if malformed_column:
        schema.add(malformed_column, TEXT)
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": malformed_column}
    return build_reader(spark, schema, "csv").options(**options).load(path)
