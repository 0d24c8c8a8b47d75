"""Thresholds, categories and scores for the five KPIs: deficit, heat, dry spell, alerts and risk."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from droughtmart.functions.numeric import clip, to_hundredths

# Water deficit, in mm.
DEFICIT_MODERATE = 50
DEFICIT_CRITICAL = 100
DEFICIT_CEILING = 500
DEFICIT_WINDOW_DAYS = 30
# Daily maximum temperature, in °C.
HEAT_ALERT, HEAT_EXTREME = 40, 45
# Days without rain.
DROUGHT_MODERATE, DROUGHT_SEVERE = 10, 20
# Daily rainfall, in mm, above which the severity increases by one level.
RAIN_THRESHOLDS = (15, 30, 50)
# Risk score boundaries for the four stress levels and the four risk categories.
SCORE_THRESHOLDS = (25, 50, 75)
SCORE_CRITICAL = SCORE_THRESHOLDS[-1]

# Labels for each scale, from least to most severe.
DEFICIT_CATEGORIES = ("Normal", "Modéré", "Critique")
HEAT_STATUSES = ("Normal", "Alerte", "Extrême")
DROUGHT_STATUSES = ("Normal", "Sécheresse modérée", "Sécheresse sévère")
SEVERITIES = ("RAS", "Jaune", "Orange", "Rouge")
STRESS_LEVELS = ("Normal", "Modéré", "Élevé", "Critique")
RISK_CATEGORIES = ("Faible", "Modéré", "Élevé", "Critique")


def _classify_by_thresholds(
    value: Column, thresholds: Sequence[int], scale: Sequence[str]
) -> Column:
    """Return the label for the highest threshold that ``value`` exceeds; null gets the first label."""
    label = F.lit(scale[0])
    for threshold, name in zip(thresholds, scale[1:], strict=True):
        label = F.when(value > threshold, name).otherwise(label)
    return label


def deficit_category(deficit: Column) -> Column:
    """Return Normal below 50 mm, Modéré up to 100 mm, and Critique otherwise, including for null."""
    normal, moderate, critical = DEFICIT_CATEGORIES
    return (
        F.when(deficit < DEFICIT_MODERATE, normal)
        .when(deficit <= DEFICIT_CRITICAL, moderate)
        .otherwise(critical)
    )


def deficit_from_rain(rain: Column) -> Column:
    """Approximate the 30-day deficit from one day's rainfall, for loads without evapotranspiration data."""
    return clip(30 - 3 * rain, 0, 150)


def heat_status(temperature: Column) -> Column:
    """Return Alerte above 40 °C, Extrême above 45 °C, and Normal otherwise, including for null."""
    return _classify_by_thresholds(
        temperature, (HEAT_ALERT, HEAT_EXTREME), HEAT_STATUSES
    )


def drought_status(dry_days: Column) -> Column:
    """Classify drought as moderate above 10 dry days, severe above 20, and Normal otherwise, including for null."""
    return _classify_by_thresholds(
        dry_days, (DROUGHT_MODERATE, DROUGHT_SEVERE), DROUGHT_STATUSES
    )


def rain_severity(rain: Column) -> Column:
    """Map daily rainfall to a severity level, preserving nulls."""
    return F.when(
        rain.isNotNull(), _classify_by_thresholds(rain, RAIN_THRESHOLDS, SEVERITIES)
    )


def precipitation_type(rain: Column) -> Column:
    """Return Pluie for positive rainfall and Aucune otherwise, preserving nulls."""
    return F.when(rain > 0, "Pluie").when(rain.isNotNull(), "Aucune")


def severity_rank(severity: Column) -> Column:
    """Map a severity to its rank, from 0 for RAS to 3 for Rouge; return null for any other value."""
    return F.coalesce(
        *(F.when(severity == name, rank) for rank, name in enumerate(SEVERITIES))
    )


def stress_level(score: Column, denominator: int = 1) -> Column:
    """Return the water stress level for ``score / denominator``. Boundary values get the lower level."""
    thresholds = [threshold * denominator for threshold in SCORE_THRESHOLDS]
    return F.when(
        score.isNotNull(), _classify_by_thresholds(score, thresholds, STRESS_LEVELS)
    )


def risk_category(
    score: Column, scale: Sequence[str | int] = RISK_CATEGORIES
) -> Column:
    """Return the dashboard risk category. Boundary values get the higher category, and null gets the most severe."""
    label = F.lit(scale[-1])
    for threshold, name in reversed(
        list(zip(SCORE_THRESHOLDS, scale[:-1], strict=True))
    ):
        label = F.when(score < threshold, name).otherwise(label)
    return label


def is_urgent() -> Column:
    """Check if a fact row exceeds the heat, deficit or risk threshold; null if it exceeds none but an input is null."""
    return (
        (F.col("temperature_max") > HEAT_ALERT)
        | (F.col("idhc_30j") > DEFICIT_CRITICAL)
        | (F.col("score_risque") > SCORE_CRITICAL)
    )


def priority() -> Column:
    """Return URGENT if a fact row is known to exceed a threshold, otherwise SURVEILLANCE."""
    return F.when(is_urgent(), "URGENT").otherwise("SURVEILLANCE")


@dataclass(frozen=True)
class RiskTerm:
    """A risk score component that increases linearly from 0 at ``start`` to ``weight`` at ``full``.

    It is capped at ``weight`` above ``full``, and floored at 0 below ``start`` unless ``floored`` is false.
    """

    column: str
    weight: int
    start: int
    full: int
    floored: bool = True

    @property
    def slope(self) -> Fraction:
        return Fraction(self.weight, self.full - self.start)

    def progress(self) -> Column:
        """Return the column's clipped offset from ``start``, in hundredths of its unit."""
        offset = to_hundredths(F.col(self.column)) - self.start * 100
        capped = F.least(offset, F.lit((self.full - self.start) * 100))
        return F.when(
            F.col(self.column).isNotNull(),
            F.greatest(capped, F.lit(0)) if self.floored else capped,
        )


@dataclass(frozen=True)
class RiskFormula:
    """A composite risk score from 0 to 100 and its associated heat flag threshold.

    Slopes such as 4/15 have no exact decimal representation. The score, in hundredths, is therefore kept as the
    integer ratio ``numerator() / denominator``, and divided only when it is rounded for storage.
    """

    terms: tuple[RiskTerm, ...]
    heat_flag_above: int

    @property
    def denominator(self) -> int:
        return math.lcm(*(term.slope.denominator for term in self.terms))

    def numerator(self) -> Column:
        """Return the exact score in hundredths, multiplied by ``denominator``; null if any input is null."""
        return reduce(
            add,
            (
                term.progress() * int(term.slope * self.denominator)
                for term in self.terms
            ),
        )

    def stress_level(self, numerator: Column) -> Column:
        """Return the stress level for the unrounded score."""
        return stress_level(numerator, self.denominator * 100)

    def heat_flag(self) -> Column:
        return F.col("temperature_max") > self.heat_flag_above


# Three formulas are in use: one in the feed loader, one from the upstream producers of fact files, and
# one from the KPI's documented definition, which weights alerts instead of dry days.
LOADER_FORMULA = RiskFormula(
    terms=(
        RiskTerm("temperature_max", weight=40, start=20, full=40),
        RiskTerm("idhc_30j", weight=40, start=0, full=150),
        RiskTerm("jours_sans_pluie", weight=20, start=0, full=30),
    ),
    heat_flag_above=35,
)
FACT_FILE_FORMULA = RiskFormula(
    terms=(
        RiskTerm("temperature_max", weight=40, start=20, full=40),
        RiskTerm("idhc_30j", weight=40, start=0, full=100, floored=False),
        RiskTerm("jours_sans_pluie", weight=20, start=0, full=20, floored=False),
    ),
    heat_flag_above=40,
)
DOCUMENTED_FORMULA = RiskFormula(
    terms=(
        RiskTerm("idhc_30j", weight=40, start=0, full=150),
        RiskTerm("temperature_max", weight=30, start=20, full=40),
        RiskTerm("niveau_urgence", weight=30, start=0, full=3),
    ),
    heat_flag_above=40,
)
