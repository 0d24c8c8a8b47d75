"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from droughtmart import seeds
from droughtmart.errors import ConcurrentChangeError, DataQualityError
from droughtmart.plans.catalogue import JOBS, Job
from droughtmart.plans.loads.files import StarFiles, load_csv_star
from droughtmart.plans.loads.setup import seed_empty_dimensions, set_up
from droughtmart.schemas import STATIONS
from droughtmart.session import build_session
from droughtmart.sources.database import Database
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables
from droughtmart.sources.views import register_views
from droughtmart.streaming import rain, readings
from droughtmart.streaming.live import start

LIVE_TABLES = {
    "daily_rollup": lambda tables: readings.DailyRollup(),
    "heat_alerts": lambda tables: readings.HeatAlerts(tables.stations),
    "zone_heat_windows": lambda tables: readings.ZoneHeatWindows(tables.stations),
    "latest_reading": lambda tables: readings.LatestReading(),
    "dry_spell": lambda tables: rain.DrySpell(),
    "water_deficit": lambda tables: rain.WaterDeficit(tables.et0),
    "readings_under_alert": lambda tables: rain.ReadingsUnderAlert(),
}

_ARG_CONVERTERS = {arg_type: arg_type for arg_type in (str, int, float, Database)}
_ARG_CONVERTERS |= {arg_type: arg_type.fromisoformat for arg_type in (date, datetime)}


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement on the warehouse's tables and views; "double quotes" mark identifiers, as in PostgreSQL."""
    spark.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    register_views(spark, data_dir)
    return spark.sql(statement)


def setup(spark: SparkSession, warehouse_dir: str, demo_stations: bool = False) -> None:
    """Create an empty warehouse seeded with the built-in regions and alerts, and optionally three demo stations."""
    store = Store(spark, warehouse_dir)
    set_up(store)
    if demo_stations:
        seed_empty_dimensions(store, [(STATIONS, seeds.stations(spark))])


def load_csv(spark: SparkSession, csv_dir: str, warehouse_dir: str) -> DataFrame:
    """Clean and load a CSV export, or dim_temps.csv, dim_region.csv, dim_station.csv and fait_releves.csv."""
    return load_csv_star(
        Store(spark, warehouse_dir),
        StarFiles.in_folder(spark, csv_dir),
        seeds.alerts(spark),
    )


def follow(
    spark: SparkSession,
    live_table: str,
    data_dir: str,
    inbox_dir: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update a live table from the feed files in an inbox, either once or at an interval such as "5 minutes"."""
    table = LIVE_TABLES[live_table](open_tables(spark, data_dir))
    store = Store(spark, store_dir)
    start(table, inbox_dir, store, every).wait()
    return table.read(store.current())


def stale(spark: SparkSession, warehouse_dir: str) -> None:
    """Print the folders that the current version no longer uses, for a retention job to remove."""
    for folder in Store(spark, warehouse_dir).stale_folders():
        print(folder)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "live_table":
        parser.add_argument(parameter.name, choices=LIVE_TABLES)
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=_ARG_CONVERTERS[arg_type])
    elif arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(
            flag,
            type=_ARG_CONVERTERS[arg_type],
            default=parameter.default,
            help="default: %(default)s",
        )


def _build_parser(
    program: str, description: str, commands: dict[str, Job]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in commands.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print otherwise (default: %(default)s)",
        )
    return parser


def run_command(
    program: str,
    description: str,
    commands: dict[str, Job],
    argv: Sequence[str] | None = None,
) -> int:
    """Run one command. On missing or invalid data, or a concurrent write conflict, print the error and return 1."""
    args = vars(_build_parser(program, description, commands).parse_args(argv))
    job = commands[args.pop("command")]
    output_dir = args.pop("output")
    rows_to_show = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("droughtmart").setLevel(logging.INFO)
    try:
        result = job(build_session(), **args)
    except (AnalysisException, DataQualityError, ConcurrentChangeError) as error:
        print(f"{program}: {error}", file=sys.stderr)
        return 1
    if result is not None and output_dir:
        result.write.parquet(output_dir)
    elif result is not None:
        result.show(rows_to_show, truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run the warehouse CLI."""
    commands = {
        command.__name__: command for command in (setup, load_csv, follow, sql, stale)
    } | JOBS
    return run_command(
        "droughtmart", "A drought and heat warehouse for farm zones.", commands, argv
    )
