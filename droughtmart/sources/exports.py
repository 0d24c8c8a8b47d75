"""Export tables as plain directories for downstream systems that do not read the warehouse's version files."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from droughtmart.schemas import Table
from droughtmart.session import run_concurrently
from droughtmart.sources import formats
from droughtmart.sources.store import Store


def export_tables(
    spark: SparkSession,
    export_dir: str | None,
    tables: Sequence[tuple[Table, DataFrame]],
) -> list[DataFrame]:
    """Overwrite ``<export_dir>/<name>`` with each table's DataFrame, and read the exported data back.

    All tables are written to hidden staging directories first, so a failed write leaves the previous export intact.
    Each directory is then renamed into place, and the one it replaces is archived under ``_earlier``. If
    ``export_dir`` is None, a new directory is used.
    """
    store = Store(spark, export_dir)
    run_id = uuid.uuid4().hex
    if store.current().number:
        raise ValueError(f"{export_dir} is a warehouse; export to a folder of its own.")
    folder = store.folder

    def stage_table(table: Table, df: DataFrame) -> None:
        formats.build_writer(
            formats.conform_to_schema(df, table), table.file_format
        ).save(folder.path(f"_{run_id}-{table.name}"))

    run_concurrently(spark, *(partial(stage_table, table, df) for table, df in tables))
    for table, _ in tables:
        if folder.exists(table.name):
            folder.rename(table.name, f"_earlier/{run_id}/{table.name}")
        folder.rename(f"_{run_id}-{table.name}", table.name)
    return [
        formats.build_reader(spark, spec.schema, spec.file_format).load(
            folder.path(spec.name)
        )
        for spec, _ in tables
    ]
