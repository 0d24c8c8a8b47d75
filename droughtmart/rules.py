"""Data quality rules. Parquet does not enforce constraints, so they are declared here for jobs to validate."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from droughtmart.functions.kpis import DEFICIT_CEILING, SEVERITIES, STRESS_LEVELS
from droughtmart.schemas import MEASURE_COLUMNS, REQUIRED_KEY_COLUMNS, SENSOR_COLUMNS

# Inclusive bounds by column name; None means no upper bound.
RANGES = {
    "annee": (2000, 2100),
    "mois": (1, 12),
    "jour": (1, 31),
    "trimestre": (1, 4),
    "semaine_annee": (1, 53),
    "altitude": (-100, 5000),
    "latitude": (21, 36),
    "longitude": (-17, -1),
    "niveau_urgence": (0, 3),
    "temperature_max": (-50, 60),
    "temperature_min": (-50, 60),
    "temperature_moy": (-50, 60),
    "humidite_moyenne": (0, 100),
    "precipitations_jour": (0, None),
    "wind_speed_max": (0, None),
    "radiation_solaire": (0, None),
    "idhc_30j": (0, None),
    "jours_sans_pluie": (0, None),
    "score_risque": (0, 100),
    "temp_c": (-50, 60),
    "hum_pct": (0, 100),
    "wind_speed": (0, None),
    "precip_mm": (0, None),
    "et0_mm": (0, None),
}

# Allowed values by column name. Matching is sensitive to case, whitespace and Unicode normalisation form.
ALLOWED_VALUES = {
    "saison": ("Hiver", "Printemps", "Eté", "Automne"),
    "capteur_type": ("Digital", "Analogique"),
    "type_precip": ("Pluie", "Grêle", "Neige", "Aucune"),
    "severity_index": SEVERITIES,
    "code_couleur": ("GREEN", "YELLOW", "ORANGE", "RED"),
    "risque_secheresse": ("Faible", "Moyen", "Élevé"),
    "niveau_stress_hydrique": STRESS_LEVELS,
    "qualite_donnee": ("Excellente", "Bonne", "Moyenne", "Faible"),
}

# Maximum string length by column name, in characters.
MAX_LENGTHS = {
    "jour_semaine": 10,
    "code_station": 20,
    "nom_station": 100,
    "ville": 50,
    "zone_geo": 50,
    "region_admin": 100,
    "principal_culture": 50,
    "niveau_stress_hydrique": 20,
    "qualite_donnee": 20,
    "source_donnee": 30,
}


@dataclass(frozen=True)
class Rule:
    """A constraint on one column.

    ``broken`` is a SQL predicate that is true on failing rows; null passes, as in a SQL CHECK.
    ``shown`` is the SQL expression to report as the bad value, and defaults to the column itself.
    """

    kind: str
    column: str
    broken: str
    shown: str | None = None


def _within_range(name: str) -> str:
    low, high = RANGES[name]
    return (
        f"{name} >= {low}" if high is None else f"{name} >= {low} AND {name} <= {high}"
    )


def in_range(name: str) -> Column:
    """Return whether the named column is within its valid range, or null if the value is null."""
    return F.expr(_within_range(name))


def null_if_out_of_range(name: str) -> Column:
    """Return the named column with out-of-range values set to null."""
    return F.when(in_range(name), F.col(name))


def required(*names: str) -> tuple[Rule, ...]:
    """Build not-null rules for the named columns."""
    return tuple(Rule("required", name, f"{name} IS NULL") for name in names)


def ranges(*names: str) -> tuple[Rule, ...]:
    """Build rules that check the named columns against ``RANGES``."""
    return tuple(Rule("range", name, f"NOT ({_within_range(name)})") for name in names)


def allowed_values(*names: str) -> tuple[Rule, ...]:
    """Build rules that check the named columns against ``ALLOWED_VALUES``."""
    return tuple(
        Rule(
            "label",
            name,
            f"{name} NOT IN ({', '.join(map(repr, ALLOWED_VALUES[name]))})",
        )
        for name in names
    )


def lengths(*names: str) -> tuple[Rule, ...]:
    """Build rules that check the named columns against ``MAX_LENGTHS``."""
    return tuple(
        Rule("length", name, f"length({name}) > {MAX_LENGTHS[name]}") for name in names
    )


CALENDAR_RULES = (
    *required(
        "id_temps",
        "date_complete",
        "annee",
        "mois",
        "jour",
        "trimestre",
        "semaine_annee",
    ),
    *required("jour_semaine", "est_weekend", "saison"),
    *ranges("annee", "mois", "jour", "trimestre", "semaine_annee"),
    *lengths("jour_semaine"),
    *allowed_values("saison"),
)

STATION_RULES = (
    *required("code_station", "nom_station", "ville", "zone_geo", "capteur_type"),
    *lengths("code_station", "nom_station", "ville", "zone_geo"),
    *ranges("altitude", "latitude", "longitude"),
    *allowed_values("capteur_type"),
)

ALERT_RULES = (
    *required(
        "id_alerte", "type_precip", "severity_index", "niveau_urgence", "code_couleur"
    ),
    *ranges("niveau_urgence"),
    *allowed_values("type_precip", "severity_index", "code_couleur"),
)

REGION_RULES = (
    *required("id_region", "zone_geo", "region_admin"),
    *lengths("zone_geo", "region_admin", "principal_culture"),
    Rule("range", "superficie_ha", "superficie_ha <= 0"),
    *allowed_values("risque_secheresse"),
)

FACT_IDENTITY_RULES = required(*REQUIRED_KEY_COLUMNS, "source_donnee")
FACT_LABEL_RULES = allowed_values("niveau_stress_hydrique", "qualite_donnee")
FACT_ORDER_RULES = (
    Rule("order", "temperature_max", "temperature_max < temperature_min"),
    Rule(
        "order",
        "temperature_moy",
        "temperature_moy < temperature_min OR temperature_moy > temperature_max",
    ),
)
FACT_VALUE_RULES = (
    *ranges(*MEASURE_COLUMNS, "idhc_30j", "jours_sans_pluie", "score_risque"),
    *FACT_ORDER_RULES,
)

# Warning only: a deficit this large is suspicious, but the row is not rejected.
DEFICIT_WARNING = Rule("warning", "idhc_30j", f"idhc_30j > {DEFICIT_CEILING}")

READING_KEY_RULES = required("st_id", "horodatage")
READING_RULES = (*READING_KEY_RULES, *ranges(*SENSOR_COLUMNS))
