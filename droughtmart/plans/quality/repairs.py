"""Data quality jobs for type casting, outlier replacement and imputation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.operators import deliveries, repair
from droughtmart.operators.checks import missing_station_days
from droughtmart.operators.neighbours import nearest_stations
from droughtmart.operators.star import station_days
from droughtmart.operators.validation import has_no_violations, explode_violations
from droughtmart.schemas import FACTS
from droughtmart.session import run_concurrently
from droughtmart.sources import audit
from droughtmart.sources.scratch import materialise
from droughtmart.sources.store import Store
from droughtmart.sources.tables import open_tables


def conform_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast delivered fact rows to the warehouse schema, write them, and return the values that fail validation.

    A row is quarantined if any field is unparseable, overflows its type or exceeds its maximum length.
    Ranges and allowed values are validated downstream.
    """
    validated_df = deliveries.validate_lines(
        open_tables(spark, data_dir).delivered_facts, deliveries.TYPE_RULES
    )
    with Store(spark, warehouse_dir).change() as txn:
        txn.split(
            validated_df,
            has_no_violations(),
            deliveries.TYPED_LINES,
            deliveries.UNPARSEABLE_LINES,
        )
    violations_df = explode_violations(
        txn.read(deliveries.UNPARSEABLE_LINES), "id_ligne"
    )
    return violations_df.select("id_ligne", "column_name", "rule", "bad_value")


def replace_outliers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table, replacing out-of-range measures with the station's mean over the preceding week.

    Only the most recently loaded fact per station-day is repaired. Replacements are audited and returned.
    """
    tables = open_tables(spark, data_dir)
    facts, calendar = tables.facts, tables.calendar
    station_days_df = repair.replace_outliers(
        station_days(repair.get_outlier_context(facts, calendar), calendar)
    )
    repaired_df = materialise(
        station_days_df.filter(F.col("replacements").isNotNull()), "repaired-facts"
    )
    audit_df = audit.build_audit_entries(
        FACTS, repair.replacement_findings(repaired_df, "id_releve"), "replaced"
    )
    with Store(spark, warehouse_dir).change() as txn:
        run_concurrently(
            spark,
            partial(txn.replace, FACTS, repair.apply_replacements(facts, repaired_df)),
            partial(audit.record, txn, audit_df),
        )
    return repair.explode_repairs(repaired_df, "replacements", "id_releve")


def impute_zone_season(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute null measures with their zone and season mean, rewrite the fact table, and return the imputed values."""
    tables = open_tables(spark, data_dir)
    facts = tables.facts
    calendar = tables.calendar
    stations = tables.stations
    means_df = materialise(
        repair.zone_season_means(facts, calendar, stations), "zone-season-means"
    )
    imputed_df = repair.impute(
        facts.filter(repair.has_missing_measure()), calendar, stations, means_df
    )
    with Store(spark, warehouse_dir).change() as txn:
        txn.replace(
            FACTS,
            facts.filter(~repair.has_missing_measure()).union(
                imputed_df.select(*facts.columns)
            ),
        )
    imputations_df = repair.explode_repairs(
        imputed_df, "imputations", "id_releve", "zone_geo", "saison"
    )
    return imputations_df.select(
        "id_releve", "mesure", "zone_geo", "saison", "valeur_imputee", "nb_valeurs"
    )


def estimate_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing mean or minimum temperatures from the daily maximum, and flag whether they are consistent."""
    return repair.estimate_temperatures(open_tables(spark, data_dir).facts)


def estimate_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and precipitation for missing station-days from the three nearest stations."""
    tables = open_tables(spark, data_dir)
    missing_df = missing_station_days(tables.facts, tables.calendar, tables.stations)
    return repair.estimate_from_neighbours(
        missing_df, nearest_stations(tables.stations), tables.station_days
    )
