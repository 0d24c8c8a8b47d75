"""Dashboard loads: full refresh, incremental refresh by month, and publishing with the unique key enforced."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.functions.dates import timestamp_ntz_literal
from droughtmart.operators.changes import (
    find_changed_ids,
    find_affected_facts,
    snapshot_dimensions,
    with_dimension_snapshot,
)
from droughtmart.operators.dashboard import (
    DASHBOARD_KEY,
    dashboard,
    find_superseded_facts,
)
from droughtmart.operators.joins import lookup
from droughtmart.operators.keys import require_unique
from droughtmart.operators.star import Star, with_date
from droughtmart.schemas import DASHBOARD, FACTS, Table
from droughtmart.session import run_concurrently
from droughtmart.sources import audit
from droughtmart.sources.store import (
    Transaction,
    Store,
    partition_name,
    get_affected_partitions,
    read_affected_partitions,
)
from droughtmart.sources.tables import Tables, open_tables

DEFAULT_LAST_REFRESH = datetime(2024, 9, 10)

# Snapshot of the dimensions behind the stored dashboard, used by later refreshes to detect changes.
DIMENSION_SNAPSHOT = Table("mv_dashboard_dimensions")


def _overwrite_month_partitions(
    change: Transaction, months: set[str], rows: DataFrame, star: Star
) -> DataFrame:
    """Overwrite the given dashboard partitions with ``rows`` and update the dimension snapshot."""
    change.drop_partitions(DASHBOARD, months)
    written, _ = run_concurrently(
        change.spark,
        partial(change.append, DASHBOARD, rows),
        partial(
            change.replace,
            DIMENSION_SNAPSHOT,
            snapshot_dimensions(star).hint("rebalance"),
        ),
    )
    return written


def store_dashboard(change: Transaction, star: Star) -> DataFrame:
    """Overwrite the whole dashboard within a transaction and return it."""
    return _overwrite_month_partitions(
        change, change.partitions(DASHBOARD), dashboard(star), star
    )


def propagate_dimension_changes(
    change: Transaction,
    changed_facts: DataFrame | None = None,
    given: Star | None = None,
) -> set[str]:
    """Rebuild the dashboard's month partitions affected by changed dimension rows or by ``changed_facts``.

    Dimensions are compared with the dashboard's snapshot, so it does not matter which job changed them, or how
    often. A row counts as changed if it was inserted, deleted or updated in a column the dashboard uses. Whole months
    are recomputed, so the update is idempotent, and the files of other months are neither read nor written.
    Uses the transaction's star schema unless ``given`` is provided. Returns the names of the rebuilt partitions.
    """
    stored = Tables(change.read)
    if not change.has(DIMENSION_SNAPSHOT):
        store_dashboard(change, given or stored.star)
        return change.partitions(DASHBOARD)
    # Avoid listing every fact directory unless a dimension has changed.
    star = given or stored.dimensions
    months = set()
    snapshot = change.read(DIMENSION_SNAPSHOT)
    if changed_facts is not None:
        months |= get_affected_partitions(
            DASHBOARD, with_date(changed_facts, star.calendar, "annee", "mois")
        )
    if changed_ids := find_changed_ids(star, snapshot):
        affected_star = star._replace(
            facts=find_affected_facts((given or stored).facts, changed_ids)
        )
        months |= get_affected_partitions(
            DASHBOARD,
            dashboard(affected_star).union(
                dashboard(with_dimension_snapshot(affected_star, snapshot))
            ),
        )
    if months or changed_ids:
        period = star.calendar.filter(partition_name(DASHBOARD).isin(months))
        source_star = given or star._replace(
            facts=read_affected_partitions(change, FACTS, period)
        )
        _overwrite_month_partitions(
            change, months, dashboard(source_star.during(period)), star
        )
    return months


def refresh(store: Store, star: Star) -> DataFrame:
    """Overwrite the whole stored dashboard and return it."""
    with store.change() as change:
        return store_dashboard(change, star)


def _loaded_since(cutoff: datetime) -> Column:
    return F.col("date_chargement") >= timestamp_ntz_literal(cutoff)


def refresh_months(
    store: Store, star: Star, loaded_since: datetime, corrections: bool = False
) -> set[str]:
    """Rebuild the month partitions affected by new facts or changed dimension rows, and return their names.

    Facts are new if loaded at or after ``loaded_since``. With ``corrections``, facts updated since then are included.
    """
    is_corrected = F.lit(corrections) & (
        F.col("date_maj") >= timestamp_ntz_literal(loaded_since)
    )
    incremental_star = star._replace(
        facts=star.facts.filter(_loaded_since(loaded_since) | is_corrected)
    )
    with store.change() as change:
        return propagate_dimension_changes(
            change, dashboard(incremental_star, "id_temps").select("id_temps"), star
        )


def publish_deduplicated(store: Store, star: Star) -> DataFrame:
    """Overwrite the dashboard, deduplicated by date and station name, and return it.

    Superseded facts are logged. The unique key is checked on the written files, and readers
    see the previous version until that check has passed.
    """
    with store.change() as change:
        logged = audit.record(
            change,
            audit.build_audit_entries(FACTS, find_superseded_facts(star), "displaced"),
        )
        superseded_ids = logged.select(
            F.col("row_key").cast("bigint").alias("id_releve")
        )
        deduplicated_facts = lookup(
            star.facts, superseded_ids, "id_releve", "left_anti"
        )
        written = store_dashboard(change, star._replace(facts=deduplicated_facts))
        require_unique(written, DASHBOARD.name, DASHBOARD_KEY)
    return store.read(DASHBOARD)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute and materialise the whole dashboard so that readers need no joins, and return the stored result."""
    return refresh(Store(spark, warehouse_dir), open_tables(spark, data_dir).star)


def publish_dashboard_concurrent(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a new dashboard version, unique by date and station name, without blocking readers.

    A new warehouse is first initialised with an empty dashboard. Returns the published version.
    """
    store = Store(spark, warehouse_dir)
    with store.change() as change:
        if not change.has(DASHBOARD):
            change.truncate(DASHBOARD)
    return publish_deduplicated(store, open_tables(spark, data_dir).star)


def refresh_dashboard_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    last_refresh: datetime = DEFAULT_LAST_REFRESH,
    corrections: bool = False,
) -> DataFrame:
    """Refresh the stored dashboard by rewriting only the months affected by new facts or changed dimensions.

    A warehouse without a dashboard is first seeded with one as of ``last_refresh``. Returns, per month,
    the row counts before and after, the critical row count, and whether the month was rewritten. Pass ``corrections``
    after a merge, which updates facts without changing their load timestamp.
    """
    star = open_tables(spark, data_dir).star
    store = Store(spark, warehouse_dir)
    before = store.read(DASHBOARD)
    if before.isEmpty():
        baseline_facts = star.facts.filter(
            F.col("date_chargement").isNull() | ~_loaded_since(last_refresh)
        )
        before = refresh(store, star._replace(facts=baseline_facts))
    rewritten_months = refresh_months(store, star, last_refresh, corrections)
    is_final = F.col("final")
    return (
        before.withColumn("final", F.lit(False))
        .union(store.read(DASHBOARD).withColumn("final", F.lit(True)))
        .groupBy("annee", "mois")
        .agg(
            F.count_if(~is_final).alias("nb_avant"),
            F.count_if(is_final).alias("nb_apres"),
            F.count_if(is_final & (F.col("categorie_risque") == "Critique")).alias(
                "nb_critiques"
            ),
        )
        .withColumn("reecrit", partition_name(DASHBOARD).isin(rewritten_months))
    )
