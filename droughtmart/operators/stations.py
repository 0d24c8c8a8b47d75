"""Station dimension operators: code standardisation, region lookups, validation and upserts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions import codes
from droughtmart.operators.deliveries import deduplicate_lines
from droughtmart.operators.joins import lookup, lookup_skewed
from droughtmart.operators.keys import highest_id, number_rows
from droughtmart.operators.validation import (
    VIOLATIONS_TYPE,
    has_no_violations,
    with_violations,
)
from droughtmart.rules import STATION_RULES, Rule
from droughtmart.schemas import (
    DELIVERED_STATIONS,
    STATION_ATTRIBUTES,
    STATIONS,
    Table,
    columns,
)
from droughtmart.sources.formats import conform_to_schema
from droughtmart.sources.scratch import materialise

DEFAULT_REGION = 1
# The columns that identify a station to report users, used to detect duplicates.
STATION_MATCH_KEY = ("nom_station", "ville", "zone_geo")

# Applies to the output of ``with_standard_codes``.
CODE_RULE = Rule("format", "code_station", "NOT reconnu")

REJECTED_STATIONS = Table(
    "stations_livrees_rejetees",
    columns(**DELIVERED_STATIONS.types(), violations=VIOLATIONS_TYPE),
)


def with_region(
    df: DataFrame, regions: DataFrame, default: int | None = DEFAULT_REGION
) -> DataFrame:
    """Add ``id_region`` by exact match on ``zone_geo``. Unmatched zones get ``default``."""
    region_by_zone = regions.groupBy("zone_geo").agg(
        F.min("id_region").alias("id_region")
    )
    return (
        lookup(df, region_by_zone, "zone_geo", "left")
        .withColumn("region_par_defaut", F.col("id_region").isNull())
        .withColumn("id_region", F.coalesce("id_region", F.lit(default)))
    )


def with_standard_codes(df: DataFrame) -> DataFrame:
    """Standardise ``code_station`` where possible, and flag recognised codes in ``reconnu``."""
    standard_code = F.col("_standard")
    return (
        df.withColumn("_standard", codes.standardised(F.col("code_station")))
        .withColumns(
            {
                "code_station": F.coalesce(standard_code, "code_station"),
                "reconnu": standard_code.isNotNull(),
            }
        )
        .drop("_standard")
    )


def match_codes(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Standardise each delivered line's code and look up the matching station id, if any."""
    station_by_code = stations.groupBy("code_station").agg(
        F.min("id_station").alias("id_station")
    )
    return lookup_skewed(
        with_standard_codes(lines), station_by_code, "code_station", "left"
    ).select("id_ligne", "code_station", "reconnu", "id_station")


def zone_from_code(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Assign each line the lowest region id whose zone prefix occurs in its code, defaulting to the highest id.

    A "contains" join would compare every line with every region. Exploding each code into substrings of
    the prefix lengths allows an equi-join instead.
    """
    code = F.col("code_station")
    width = F.col("width")
    prefixes = regions.select(
        codes.zone_prefix(F.col("zone_geo")).alias("token"), "id_region"
    )
    widths, max_region_id = prefixes.agg(
        F.collect_set(F.length("token")), F.max("id_region")
    ).first()
    substrings = (
        lines.select("id_ligne", code, F.col("zone_geo").alias("declared"))
        .withColumn("width", F.explode_outer(F.lit(widths).cast("array<int>")))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(1), F.greatest(F.length(code) - width + 1, F.lit(1)))
            ),
        )
        .withColumn("token", F.substring(code, F.col("start"), width))
    )
    region_by_line = (
        lookup(substrings, prefixes, "token", "left")
        .groupBy("id_ligne", "declared")
        .agg(F.min("id_region").alias("matched"))
        .withColumn("id_region", F.coalesce("matched", F.lit(max_region_id)))
    )
    return lookup(
        region_by_line, regions.select("id_region", "zone_geo"), "id_region", "left"
    ).select(
        "id_ligne",
        "id_region",
        "zone_geo",
        F.col("matched").isNull().alias("par_defaut"),
        F.coalesce(F.col("declared") == F.col("zone_geo"), F.lit(False)).alias(
            "conforme"
        ),
    )


def generate_station_codes(
    regions: DataFrame, stations: DataFrame, per_zone: int = 3
) -> DataFrame:
    """Generate codes and names for ``per_zone`` new stations in each zone, starting after the highest number in use.

    Zones that share a prefix get consecutive number ranges, so the codes are unique.
    """
    prefix, digits = (
        F.regexp_extract("code_station", codes.STANDARD_CODE_PATTERN, group)
        for group in (1, 2)
    )
    max_by_prefix = stations.groupBy(prefix.alias("letters")).agg(
        F.max(digits.try_cast("bigint")).alias("highest")
    )
    zone_index = (
        F.row_number().over(Window.partitionBy("letters").orderBy("id_region")) - 1
    )
    number = F.col("numero")
    return (
        regions.withColumn("letters", codes.zone_prefix(F.col("zone_geo")))
        .join(max_by_prefix, "letters", "left")
        .withColumn("taken", F.coalesce("highest", F.lit(0)) + zone_index * per_zone)
        .withColumn(
            "numero",
            F.explode(
                F.sequence(F.col("taken") + 1, F.col("taken") + per_zone, F.lit(1))
            ),
        )
        .select(
            codes.station_code(F.col("letters"), number).alias("code_station"),
            codes.station_name(F.col("zone_geo"), number).alias("nom_station"),
            "zone_geo",
            number,
        )
    )


def validate_station_lines(lines: DataFrame) -> DataFrame:
    """Add ``violations``. Valid lines get their standardised code; invalid lines keep the original code."""
    standardised = with_standard_codes(
        lines.withColumn("_delivered", F.col("code_station"))
    )
    return (
        with_violations(standardised, (CODE_RULE, *STATION_RULES))
        .withColumn(
            "code_station",
            F.when(has_no_violations(), F.col("code_station")).otherwise(
                F.col("_delivered")
            ),
        )
        .drop("_delivered", "reconnu")
    )


def merge_stations(stations: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Upsert the latest line for each code into ``stations``, recording the ``action`` taken for each row.

    New codes get the table's defaults and sequential ids after the current maximum, in code order.
    """
    changes = deduplicate_lines(valid_lines, ["code_station"]).select(
        "code_station", *STATION_ATTRIBUTES
    )
    new_stations = number_rows(
        changes.join(stations, "code_station", "left_anti"), "code_station", "position"
    )
    stations_by_action = {
        "kept": stations.join(changes, "code_station", "left_anti"),
        "updated": stations.drop(*STATION_ATTRIBUTES).join(changes, "code_station"),
        "inserted": new_stations.withColumn(
            "id_station", highest_id(stations, "id_station") + F.col("position")
        ),
    }
    unchanged, updated, inserted = (
        conform_to_schema(df, STATIONS).withColumn("action", F.lit(action))
        for action, df in stations_by_action.items()
    )
    return unchanged.union(updated).union(inserted)


def find_duplicate_stations(stations: DataFrame) -> DataFrame:
    """Return the id and code of each station with a duplicate ``STATION_MATCH_KEY``.

    ``id_survivant`` is the lowest id in each group of duplicates.
    """
    keyed = stations.select(
        "id_station", "code_station", F.struct(*STATION_MATCH_KEY).alias("identity")
    )
    groups = keyed.groupBy("identity").agg(
        F.min("id_station").alias("id_survivant"), F.count("*").alias("members")
    )
    duplicate_keys = materialise(
        groups.filter("members > 1").drop("members"), "shared-identities"
    )
    return lookup_skewed(keyed, duplicate_keys, "identity").drop("identity")
