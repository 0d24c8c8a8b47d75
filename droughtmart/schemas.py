"""Table definitions. Table names, column names and labels are in French to match their users' terminology."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from droughtmart.functions import kpis

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema from the given columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    If ``schema`` is omitted, the schema of the written DataFrame is used. ``partition_by`` maps each partition
    column to an integer SQL expression. ``defaults`` holds SQL default values for columns missing on write.
    With ``bucket_by``, each partition has a file per hash bucket of that column. Each file is sorted by the SQL
    expressions in ``cluster_by``. The id column, if any, comes first.

    Each write task sorts all of its rows by partition. For rows that are much wider than their input on disk,
    ``rows_per_task`` sets the per-task row count above which the data is repartitioned by size.
    """

    name: str
    schema: StructType | None = None
    partition_by: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    bucket_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    rows_per_task: int | None = None

    def types(self, *names: str) -> dict[str, DataType]:
        """Return the data types of the named columns (all columns by default), in order."""
        return {name: self.schema[name].dataType for name in names or self.schema.names}


def monthly_partitions(date_col: str) -> dict[str, str]:
    """Return a partition spec with one partition per month of ``date_col``."""
    return {"periode": f"year({date_col}) * 100 + month({date_col})"}


def _bitmask_sql(*conditions: str) -> str:
    """Build a SQL bitmask expression with one bit per condition, most significant bit first."""
    return " + ".join(
        f"if({condition}, {2**bit}, 0)"
        for bit, condition in enumerate(reversed(conditions))
    )


CALENDAR = Table(
    "dim_temps",
    columns(
        id_temps=BIGINT,
        date_complete=DATE,
        annee=SMALLINT,
        mois=SMALLINT,
        jour=SMALLINT,
        trimestre=SMALLINT,
        semaine_annee=SMALLINT,
        jour_semaine=TEXT,
        est_weekend=BOOLEAN,
        saison=TEXT,
    ),
)

STATIONS = Table(
    "dim_station",
    columns(
        id_station=BIGINT,
        code_station=TEXT,
        nom_station=TEXT,
        ville=TEXT,
        zone_geo=TEXT,
        altitude=INT,
        capteur_type=TEXT,
        latitude=DecimalType(9, 6),
        longitude=DecimalType(9, 6),
        date_installation=DATE,
        actif=BOOLEAN,
    ),
    defaults={"actif": "true"},
)

ALERTS = Table(
    "dim_alerte",
    columns(
        id_alerte=BIGINT,
        type_precip=TEXT,
        severity_index=TEXT,
        niveau_urgence=SMALLINT,
        code_couleur=TEXT,
        description=TEXT,
    ),
)

REGIONS = Table(
    "dim_region",
    columns(
        id_region=BIGINT,
        zone_geo=TEXT,
        region_admin=TEXT,
        superficie_ha=DecimalType(12, 2),
        population=INT,
        principal_culture=TEXT,
        risque_secheresse=TEXT,
    ),
)

FACTS = Table(
    "fait_releves_climatiques",
    columns(
        id_releve=BIGINT,
        id_temps=BIGINT,
        id_station=BIGINT,
        id_alerte=BIGINT,
        id_region=BIGINT,
        temperature_max=DecimalType(5, 2),
        temperature_min=DecimalType(5, 2),
        temperature_moy=DecimalType(5, 2),
        humidite_moyenne=DecimalType(5, 2),
        precipitations_jour=DecimalType(6, 2),
        wind_speed_max=DecimalType(6, 2),
        radiation_solaire=DecimalType(7, 2),
        idhc_30j=DecimalType(8, 2),
        flag_alerte_temperature=BOOLEAN,
        jours_sans_pluie=INT,
        score_risque=DecimalType(5, 2),
        niveau_stress_hydrique=TEXT,
        qualite_donnee=TEXT,
        source_donnee=TEXT,
        date_chargement=TIMESTAMP_NTZ,
        date_maj=TIMESTAMP_NTZ,
    ),
    # About one month of calendar ids per partition. 1,200 partitions cover the longest allowed calendar,
    # and the modulus stops out-of-range ids from creating more.
    partition_by={"bloc_temps": "pmod(id_temps div 32, 1200)"},
    defaults={"flag_alerte_temperature": "false"},
    bucket_by="id_station",
    # Two-level Z-order on the three KPIs, with the region as a sort key between the levels. The first level splits
    # each KPI at its urgent threshold, and the second splits both halves again.
    cluster_by=(
        _bitmask_sql(
            f"temperature_max > {kpis.HEAT_ALERT}",
            f"idhc_30j > {kpis.DEFICIT_CRITICAL}",
            f"score_risque > {kpis.SCORE_CRITICAL}",
        ),
        "id_region",
        _bitmask_sql(
            f"temperature_max > if(temperature_max > {kpis.HEAT_ALERT}, {kpis.HEAT_EXTREME}, 30)",
            f"idhc_30j > if(idhc_30j > {kpis.DEFICIT_CRITICAL}, 150, {kpis.DEFICIT_MODERATE})",
            f"score_risque > if(score_risque > {kpis.SCORE_CRITICAL}, 90, 50)",
        ),
        "id_station",
        "id_temps",
    ),
)

STAR_TABLES = (CALENDAR, STATIONS, ALERTS, REGIONS, FACTS)

REQUIRED_KEY_COLUMNS = ("id_temps", "id_station", "id_region")

MEASURE_COLUMNS = (
    "temperature_max",
    "temperature_min",
    "temperature_moy",
    "humidite_moyenne",
    "precipitations_jour",
    "wind_speed_max",
    "radiation_solaire",
)

DASHBOARD = Table(
    "mv_dashboard_kpis",
    columns(
        **CALENDAR.types("date_complete", "annee", "mois", "saison"),
        **STATIONS.types("nom_station", "ville", "zone_geo"),
        region_admin=TEXT,
        **FACTS.types(
            "temperature_max",
            "temperature_moy",
            "humidite_moyenne",
            "precipitations_jour",
            "idhc_30j",
        ),
        categorie_idhc=TEXT,
        statut_temperature=TEXT,
        statut_secheresse=TEXT,
        **ALERTS.types("severity_index", "code_couleur"),
        **FACTS.types("score_risque"),
        categorie_risque=TEXT,
        **FACTS.types("niveau_stress_hydrique", "qualite_donnee"),
    ),
    partition_by={"annee": "annee", "mois": "mois"},
    # A fact row takes under 20 bytes on disk, but its dashboard row takes about 400 bytes during a sort.
    rows_per_task=1_500_000,
)

ALERT_VIEW = "v_alertes_urgentes"

AUDIT = Table(
    "audit",
    columns(
        run_id=TEXT,
        table_name=TEXT,
        row_key=TEXT,
        rule=TEXT,
        column_name=TEXT,
        bad_value=TEXT,
        action=TEXT,
        logged_at=TIMESTAMP_NTZ,
    ),
)

READINGS = Table(
    "releves_meteo",
    columns(
        st_id=BIGINT,
        horodatage=TIMESTAMP_NTZ,
        temp_c=DecimalType(5, 2),
        hum_pct=DecimalType(5, 2),
        wind_speed=DecimalType(6, 2),
        recu_le=TIMESTAMP_NTZ,
    ),
)

SENSOR_COLUMNS = ("temp_c", "hum_pct", "wind_speed")

NOTIFICATIONS = Table(
    "notifications",
    columns(
        station_code=BIGINT,
        date_notif=DATE,
        precip_mm=DecimalType(6, 2),
        type_precip=TEXT,
        severity_index=TEXT,
        alert_msg=TEXT,
        recu_le=TIMESTAMP_NTZ,
    ),
)

ET0 = Table(
    "et0_journalier",
    columns(id_station=BIGINT, date_et0=DATE, et0_mm=DecimalType(5, 2)),
)

# Fact columns that upstream sources deliver as strings, in the column order of the exchange files.
FACT_FIELDS = (
    "temperature_max",
    "temperature_moy",
    "temperature_min",
    "humidite_moyenne",
    "precipitations_jour",
    "wind_speed_max",
    "radiation_solaire",
    "idhc_30j",
    "jours_sans_pluie",
    "score_risque",
    "niveau_stress_hydrique",
    "flag_alerte_temperature",
    "qualite_donnee",
    "source_donnee",
)

DELIVERED_FACTS = Table(
    "faits_livres",
    columns(
        id_ligne=BIGINT,
        recu_le=TIMESTAMP_NTZ,
        **FACTS.types(*REQUIRED_KEY_COLUMNS),
        **dict.fromkeys(FACT_FIELDS, TEXT),
    ),
)

# Attribute columns of a delivered station record, excluding the station code.
STATION_ATTRIBUTES = (
    "nom_station",
    "ville",
    "zone_geo",
    "altitude",
    "capteur_type",
    "latitude",
    "longitude",
)

DELIVERED_STATIONS = Table(
    "stations_livrees",
    columns(
        id_ligne=BIGINT,
        recu_le=TIMESTAMP_NTZ,
        **STATIONS.types("code_station", *STATION_ATTRIBUTES),
    ),
)

LANDED_FILES = Table(
    "fichiers_sources", columns(nom_fichier=TEXT, recu_le=TIMESTAMP_NTZ, contenu=TEXT)
)
