"""Train a classifier on manually assigned quality grades so that new facts can be graded automatically."""

from collections.abc import Sequence
import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart import rules
from droughtmart.operators.star import prune_facts_to_period, with_date, with_station
from droughtmart.rules import Rule
from droughtmart.schemas import MEASURE_COLUMNS
from droughtmart.sources.scratch import materialise

log = logging.getLogger(__name__)

GRADES = rules.ALLOWED_VALUES["qualite_donnee"]
# Fallback when there are no graded facts to train on.
DEFAULT_GRADE = "Bonne"


def _count_violations(checks: Sequence[Rule]) -> Column:
    return F.expr(" + ".join(f"IF({rule.broken}, 1, 0)" for rule in checks))


def _quality_features() -> dict[str, Column]:
    """Return feature columns that count a fact's missing, out-of-range and inconsistent values."""
    return {
        "gaps": _count_violations(rules.required(*MEASURE_COLUMNS)),
        "no_radiation": _count_violations(rules.required("radiation_solaire")),
        "outliers": _count_violations(rules.ranges(*MEASURE_COLUMNS)),
        "contradictions": _count_violations(rules.FACT_ORDER_RULES),
    }


def _with_quality_features(facts: DataFrame, period: DataFrame) -> DataFrame:
    """Filter facts to the dates in ``period``, add quality features and set invalid grades to null."""
    grade = F.col("qualite_donnee")
    period_facts = with_date(prune_facts_to_period(facts, period), period)
    return period_facts.withColumns(
        {**_quality_features(), "qualite_donnee": F.when(grade.isin(*GRADES), grade)}
    )


def _with_analogue_flag(stations: DataFrame) -> DataFrame:
    return stations.withColumn(
        "analogue", (F.col("capteur_type") == "Analogique").cast("int")
    )


def train_model(
    facts: DataFrame, period: DataFrame, stations: DataFrame
) -> PipelineModel | None:
    """Fit a decision tree on the quality features and sensor type of graded facts in ``period``.

    The features are small counts, so one pass aggregates the facts into a few hundred weighted combinations,
    and the tree is trained only on those. Returns None if there are no graded facts.
    """
    feature_names = list(_quality_features())
    grade = F.col("qualite_donnee")
    label = (F.array_position(F.lit(list(GRADES)), grade) - 1).alias("label")
    station_counts = (
        _with_quality_features(facts, period)
        .filter(grade.isNotNull())
        .groupBy("id_station", *feature_names, label)
        .count()
    )
    grouped = with_station(
        station_counts, _with_analogue_flag(stations), "analogue"
    ).groupBy(*feature_names, "analogue", "label")
    weighted_examples = materialise(
        grouped.agg(F.sum("count").alias("weight")), "grade-patterns"
    )
    if weighted_examples.isEmpty():
        log.warning("No earlier fact has a grade; every fact gets the default one.")
        return None
    assembler = VectorAssembler(
        inputCols=[*feature_names, "analogue"], outputCol="features"
    )
    return Pipeline(
        stages=[
            assembler,
            DecisionTreeClassifier(weightCol="weight", maxDepth=6, seed=0),
        ]
    ).fit(weighted_examples)


def apply(
    model: PipelineModel | None,
    facts: DataFrame,
    period: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Return the actual and predicted grade of every fact in ``period`` that belongs to a known station."""
    df = with_station(
        _with_quality_features(facts, period),
        _with_analogue_flag(stations),
        "analogue",
        skewed=True,
    )
    predicted_grade = F.lit(DEFAULT_GRADE)
    if model is not None:
        df = model.transform(df)
        predicted_grade = F.lit(list(GRADES))[F.col("prediction").cast("int")]
    return df.select(
        "id_releve", "qualite_donnee", predicted_grade.alias("qualite_predite")
    )


def predict_grades(
    facts: DataFrame, calendar: DataFrame, stations: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on graded facts dated before ``cutoff_date``, then predict a grade for every fact on or after it."""
    is_training = F.col("date_complete") < cutoff_date
    return apply(
        train_model(facts, calendar.filter(is_training), stations),
        facts,
        calendar.filter(~is_training),
        stations,
    )
