"""Parse landed feed files, provided as one row per file, into typed records.

Each parser returns one row per record, or a single row if the entire file is rejected. ``motif`` is null for
accepted records; otherwise it holds the rejection reason and ``texte`` the raw text. Files in a directory can be
any size and are read with one task per block. Files stored inline in a table are single values, limited to 2 GB.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions.fields import (
    MISSING_NUMBER_MARKERS,
    parse_date,
    parse_field,
    parse_id,
    parse_timestamp,
)
from droughtmart.operators.joins import lookup_skewed
from droughtmart.schemas import (
    BIGINT,
    LANDED_FILES,
    NOTIFICATIONS,
    READINGS,
    SENSOR_COLUMNS,
    TEXT,
    Table,
    columns,
)
from droughtmart.sizing import repartition_if_small
from droughtmart.sources import landing
from droughtmart.sources.json_arrays import parse_array_elements
from droughtmart.sources.scratch import materialise

READINGS_HEADER = "timestamp,st_id,temp_c,hum_pct,wind_speed"
_BYTE_ORDER_MARK = r"\x{FEFF}"

_NOTICE_TEXT_COLUMNS = ("type_precip", "severity_index", "alert_msg")
_REJECTED_SCHEMA = columns(nom_fichier=TEXT, numero=BIGINT, motif=TEXT, texte=TEXT)

INGESTED_FILES = Table(
    "fichiers_ingeres", columns(**LANDED_FILES.types("nom_fichier", "recu_le"))
)
LANDED_READINGS = Table(
    "releves_recus",
    columns(
        nom_fichier=TEXT,
        **READINGS.types("horodatage", "st_id", *SENSOR_COLUMNS, "recu_le"),
    ),
)
REJECTED_READING_LINES = Table("releves_recus_rejetes", _REJECTED_SCHEMA)
LANDED_NOTICES = Table(
    "notifications_recues",
    columns(
        nom_fichier=TEXT,
        **NOTIFICATIONS.types(
            "date_notif", "station_code", "precip_mm", *_NOTICE_TEXT_COLUMNS, "recu_le"
        ),
    ),
)
REJECTED_NOTICES = Table("notifications_recues_rejetees", _REJECTED_SCHEMA)

# A bigint field accepts only unquoted integers.
_NOTICE_SCHEMA = columns(
    date=TEXT, station_code=BIGINT, **NOTIFICATIONS.types(*_NOTICE_TEXT_COLUMNS)
)
_FILE_METADATA_TYPES = LANDED_FILES.types("nom_fichier", "recu_le")


def filter_by_suffix(files: DataFrame, *suffixes: str) -> DataFrame:
    """Return the files whose name ends with any of the given suffixes."""
    return files.filter(reduce(or_, map(F.col("nom_fichier").endswith, suffixes)))


def _split_inline_files(files: DataFrame) -> DataFrame:
    """Split inline files into lines numbered from 1. A file without the header yields one row with a null line number."""
    content = F.col("contenu")
    lines = F.when(
        content.rlike(rf"\A{_BYTE_ORDER_MARK}?{READINGS_HEADER}(\r?\n|\z)"),
        F.split(content, r"\r?\n"),
    )
    line_number = (F.col("position") + 1).cast("bigint")
    return (
        files.select(*_FILE_METADATA_TYPES, lines.alias("lines"), content)
        .select(
            *_FILE_METADATA_TYPES,
            "lines",
            F.when(F.col("lines").isNull(), content).alias("bad_file"),
        )
        .select(
            *_FILE_METADATA_TYPES,
            "bad_file",
            F.posexplode_outer("lines").alias("position", "line"),
        )
        .filter(F.col("position").isNotNull() | F.col("bad_file").isNotNull())
        .select(
            *_FILE_METADATA_TYPES,
            line_number.alias("numero"),
            F.coalesce("line", "bad_file").alias("texte"),
        )
    )


def _read_lines_from_paths(files: DataFrame, paths: list[str]) -> DataFrame:
    """Read numbered lines from ``paths``. A file without the header stays on disk, so only its first line is recorded."""
    lines_df = landing.read_lines(files, paths)
    first_lines_df = lines_df.filter("block = 0 AND numero = 1").select(
        "nom_fichier", "texte"
    )
    headers_df = (
        files.select(*_FILE_METADATA_TYPES)
        .join(first_lines_df, "nom_fichier", "left")
        .fillna("", "texte")
    )
    invalid_files_df = materialise(
        headers_df.filter(F.col("texte") != READINGS_HEADER), "bad-files"
    )
    valid_file_lines_df = lookup_skewed(
        lines_df.drop("block"),
        invalid_files_df.select("nom_fichier"),
        "nom_fichier",
        "left_anti",
    )
    return valid_file_lines_df.unionByName(invalid_files_df, allowMissingColumns=True)


def _with_rejection_reason(
    records_df: DataFrame, table: Table, rejection_rules: dict[str, Column]
) -> DataFrame:
    """Add each record's first rejection reason, keeping the raw text only for rejected records."""
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in rejection_rules.items())
    )
    return records_df.withColumn("motif", reason).select(
        *table.schema.names,
        "numero",
        "motif",
        F.when(F.col("motif").isNotNull(), F.col("texte")).alias("texte"),
    )


def _strip_quotes(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(
        is_quoted, F.substring(field, F.lit(2), F.length(field) - 2)
    ).otherwise(field)


def parse_readings_files(files: DataFrame) -> DataFrame:
    """Parse ``.csv`` files into readings. Each file must start with the exact readings header.

    Valid fields never contain a comma or a quote, so splitting on commas rejects the same lines as
    a full CSV parser would, and an unclosed quote cannot corrupt subsequent lines.
    """
    files = filter_by_suffix(files, ".csv")
    line = F.col("texte")
    fields = F.col("fields")
    paths = landing.get_file_paths(files)
    lines_df = (
        _read_lines_from_paths(files, paths)
        if paths
        else _split_inline_files(landing.prune_file_scan(files))
    )
    field_names = READINGS_HEADER.split(",")
    raw_fields = {name: F.col(f"_raw_{name}") for name in field_names}
    records_df = (
        repartition_if_small(lines_df, "nom_fichier", "numero")
        .filter(F.col("numero").isNull() | ((F.col("numero") > 1) & (line != "")))
        .withColumn("fields", F.split(line, ",", len(field_names) + 1))
        .withColumns(
            {
                f"_raw_{name}": _strip_quotes(F.get(fields, index))
                for index, name in enumerate(field_names)
            }
        )
        .withColumns(
            {
                "horodatage": parse_timestamp(raw_fields["timestamp"]),
                "st_id": parse_id(raw_fields["st_id"]),
                **{
                    name: parse_field(raw_fields[name], data_type)
                    for name, data_type in READINGS.types(*SENSOR_COLUMNS).items()
                },
            }
        )
    )
    rejection_rules = {
        "header": F.col("numero").isNull(),
        "field count": F.size(fields) != len(field_names),
        "timestamp": F.col("horodatage").isNull(),
        "st_id": F.col("st_id").isNull(),
        **{
            name: F.col(name).isNull()
            & ~F.trim(raw_fields[name]).isin(*MISSING_NUMBER_MARKERS)
            for name in SENSOR_COLUMNS
        },
    }
    return _with_rejection_reason(records_df, LANDED_READINGS, rejection_rules)


def _parse_precipitation(raw_value: Column) -> Column:
    """Cast a raw JSON number to decimal, rounding once. Extreme exponents would fail the cast, so are handled first."""
    magnitude = F.abs(raw_value.try_cast("double"))
    return (
        F.when(magnitude < 1e-3, "0")
        .when(magnitude < 1e5, raw_value)
        .try_cast("decimal(6,2)")
    )


def parse_notification_files(files: DataFrame) -> DataFrame:
    """Parse ``.json`` files into notifications. Each file must contain a single well-formed array.

    The array is split into raw elements that are parsed independently, so a malformed record cannot affect other
    records and parsing does not depend on file size. Precipitation is rounded from its raw text, because Spark's
    JSON reader would convert it through a double or accept a quoted string.
    """
    elements_df = parse_array_elements(filter_by_suffix(files, ".json"), "precip_mm")
    notification = F.col("notice")
    records_df = (
        repartition_if_small(elements_df, "nom_fichier", "numero")
        .withColumn("notice", F.from_json("texte", _NOTICE_SCHEMA))
        .withColumns(
            {
                "date_notif": parse_date(notification["date"]),
                "precip_mm": _parse_precipitation(F.col("digits")),
                **{
                    name: notification[name]
                    for name in ("station_code", *_NOTICE_TEXT_COLUMNS)
                },
            }
        )
    )
    rejection_rules = {
        "not a JSON array": F.col("numero").isNull(),
        "date": F.col("date_notif").isNull(),
        "station_code": F.col("station_code").isNull(),
        "precip_mm": F.col("precip_mm").isNull() & F.col("digits").isNotNull(),
    }
    return _with_rejection_reason(records_df, LANDED_NOTICES, rejection_rules)


class Feed(NamedTuple):
    """Feed definition: the file suffix, the parser, and the target tables for accepted and rejected records."""

    ending: str
    parse: Callable[[DataFrame], DataFrame]
    accepted: Table
    rejected: Table


READINGS_FILES = Feed(
    ".csv", parse_readings_files, LANDED_READINGS, REJECTED_READING_LINES
)
NOTICE_FILES = Feed(".json", parse_notification_files, LANDED_NOTICES, REJECTED_NOTICES)
