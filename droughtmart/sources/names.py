"""A store's permanent catalog views, which each load updates to point at the version it published."""

from typing import TYPE_CHECKING

from droughtmart.functions import kpis
from droughtmart.schemas import ALERT_VIEW, AUDIT, DASHBOARD, STAR_TABLES, Table
from droughtmart.sources import catalog

if TYPE_CHECKING:
    from droughtmart.sources.store import Version

VIEW_NAMES = (*(table.name for table in (*STAR_TABLES, AUDIT, DASHBOARD)), ALERT_VIEW)

_ALERT_SQL = f"""
    SELECT nom_station, ville, zone_geo, date_complete, temperature_max, idhc_30j, jours_sans_pluie, score_risque,
           severity_index, code_couleur,
           IF(temperature_max > {kpis.HEAT_ALERT} OR idhc_30j > {kpis.DEFICIT_CRITICAL}
              OR score_risque > {kpis.SCORE_CRITICAL}, 'URGENT', 'SURVEILLANCE') AS priorite
    FROM fait_releves_climatiques
    JOIN dim_temps USING (id_temps)
    JOIN dim_station USING (id_station)
    LEFT JOIN dim_alerte USING (id_alerte)
    ORDER BY priorite DESC, score_risque DESC NULLS FIRST, date_complete, nom_station
"""


def _case_when_sql(conditions: list[str], labels: tuple[str, ...]) -> str:
    """Build a CASE expression that returns the label of the first true condition, defaulting to the last label."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for condition, label in zip(conditions, labels, strict=False)
    )
    return f"CASE {branches} ELSE '{labels[-1]}' END"


def _dashboard_sql() -> str:
    """Build the fallback dashboard query for a store that has no materialised dashboard table."""
    deficit_conditions = [
        f"idhc_30j < {kpis.DEFICIT_MODERATE}",
        f"idhc_30j <= {kpis.DEFICIT_CRITICAL}",
    ]
    heat_conditions = [
        f"temperature_max > {threshold}"
        for threshold in (kpis.HEAT_EXTREME, kpis.HEAT_ALERT)
    ]
    drought_conditions = [
        f"jours_sans_pluie > {threshold}"
        for threshold in (kpis.DROUGHT_SEVERE, kpis.DROUGHT_MODERATE)
    ]
    column_exprs = {
        "zone_geo": "dim_station.zone_geo",
        "categorie_idhc": _case_when_sql(deficit_conditions, kpis.DEFICIT_CATEGORIES),
        "statut_temperature": _case_when_sql(heat_conditions, kpis.HEAT_STATUSES[::-1]),
        "statut_secheresse": _case_when_sql(
            drought_conditions, kpis.DROUGHT_STATUSES[::-1]
        ),
        "categorie_risque": _case_when_sql(
            [f"score_risque < {threshold}" for threshold in kpis.SCORE_THRESHOLDS],
            kpis.RISK_CATEGORIES,
        ),
    }
    return f"""
        SELECT {", ".join(f"{column_exprs.get(name, name)} AS {name}" for name in DASHBOARD.schema.names)}
        FROM fait_releves_climatiques
        JOIN dim_temps USING (id_temps)
        JOIN dim_station USING (id_station)
        JOIN dim_region USING (id_region)
        LEFT JOIN dim_alerte USING (id_alerte)
    """


def _select_table_sql(version: "Version", table: Table) -> str:
    """Build a SELECT for the published table, falling back to ``<name>.parquet`` and then to an empty result."""
    if version.paths(table):
        source = version.catalog_table(table)
    elif not version.has(table) and version.folder.exists(f"{table.name}.parquet"):
        source = catalog.register_external_table(
            version.spark, table, f"{version.folder.location()}/{table.name}.parquet"
        )
        version.spark.catalog.refreshTable(source)
    else:
        null_exprs = (
            f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
            for name, data_type in table.types().items()
        )
        source = f"(SELECT {', '.join(null_exprs)} LIMIT 0)"
    return f"SELECT {', '.join(table.schema.names)} FROM {source}"


def qualified_view_name(version: "Version", name: str) -> str:
    """Return the fully qualified name of one of the store's views."""
    return f"{catalog.DATABASE}.{name}_of_{catalog.digest(version.folder.location())}"


def define_store_views(version: "Version") -> None:
    """Point the store's views at this version. Each view references its tables directly, so it never mixes versions."""
    statements = {
        table.name: _select_table_sql(version, table) for table in (*STAR_TABLES, AUDIT)
    }
    star_ctes = "WITH " + ", ".join(
        f"{table.name} AS ({statements[table.name]})" for table in STAR_TABLES
    )
    statements[DASHBOARD.name] = (
        _select_table_sql(version, DASHBOARD)
        if version.has(DASHBOARD)
        else star_ctes + _dashboard_sql()
    )
    statements[ALERT_VIEW] = star_ctes + _ALERT_SQL
    version.spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog.DATABASE}")
    for name, statement in statements.items():
        catalog.define_view(
            version.spark, qualified_view_name(version, name), statement
        )


def refresh_store_views(version: "Version") -> None:
    """Redefine the store's views if they exist in the catalog, regardless of which session created them."""
    if version.spark.catalog.tableExists(qualified_view_name(version, ALERT_VIEW)):
        define_store_views(version)
