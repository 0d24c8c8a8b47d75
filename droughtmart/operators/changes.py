"""Detect changes between two versions of the dimensions and find the affected facts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.operators.joins import lookup_skewed
from droughtmart.operators.star import Star
from droughtmart.schemas import FACTS
from droughtmart.sources.formats import conform_to_schema
from droughtmart.sources.scratch import materialise

# For each dimension of the star schema: its key, followed by the attributes that the dashboard shows.
_TRACKED_COLUMNS = {
    "calendar": ("id_temps", "date_complete", "annee", "mois", "saison"),
    "stations": ("id_station", "nom_station", "ville", "zone_geo"),
    "regions": ("id_region", "region_admin"),
    "alerts": ("id_alerte", "severity_index", "code_couleur"),
}
_KEYS = [key for key, *_ in _TRACKED_COLUMNS.values()]


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference of two versions. An updated row appears twice, with its old and new values."""
    combined = before.withColumn("_side", F.lit(-1)).unionByName(
        after.withColumn("_side", F.lit(1))
    )
    return (
        combined.groupBy(*before.columns)
        .agg(F.sum("_side").alias("_side"))
        .filter("_side != 0")
        .drop("_side")
    )


def snapshot_dimensions(star: Star) -> DataFrame:
    """Union the columns that the dashboard uses from the four dimensions into one snapshot table."""
    projections = (
        getattr(star, dimension).select(*columns)
        for dimension, columns in _TRACKED_COLUMNS.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        projections,
    )


def with_dimension_snapshot(star: Star, snapshot: DataFrame) -> Star:
    """Return the star with its dimensions replaced by an earlier ``snapshot_dimensions`` result."""
    return star._replace(
        **{
            dimension: snapshot.select(*columns).dropna(subset=columns[0])
            for dimension, columns in _TRACKED_COLUMNS.items()
        }
    )


def find_changed_ids(star: Star, snapshot: DataFrame) -> list[DataFrame]:
    """Return the keys of inserted, deleted and updated rows for each dimension that differs from ``snapshot``."""
    changed_ids = materialise(
        diff_rows(snapshot, snapshot_dimensions(star)).select(*_KEYS), "changed-ids"
    )
    counts = changed_ids.agg(*(F.count(key).alias(key) for key in _KEYS)).first()
    return [changed_ids.select(key) for key in _KEYS if counts[key]]


def find_affected_facts(facts: DataFrame, changed_ids: list[DataFrame]) -> DataFrame:
    """Return the facts that reference any of ``changed_ids``. Only their four keys are read; other columns are null."""
    affected = (
        lookup_skewed(facts.select(*_KEYS), ids, ids.columns, "left_semi")
        for ids in changed_ids
    )
    return conform_to_schema(
        materialise(reduce(DataFrame.unionByName, affected), "affected-facts"), FACTS
    )
