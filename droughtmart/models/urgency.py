"""Predict the probability that a station under surveillance becomes urgent within a week."""

import logging
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtmart.functions import kpis
from droughtmart.functions.dates import year_angle
from droughtmart.functions.numeric import clip
from droughtmart.operators.star import (
    STATION_DAY,
    station_window,
    trailing_sum,
    with_day_number,
    with_station,
)
from droughtmart.rules import null_if_out_of_range
from droughtmart.sources.scratch import materialise

log = logging.getLogger(__name__)

HORIZON_DAYS = 7

_THRESHOLDS = {
    "temperature_max": kpis.HEAT_ALERT,
    "idhc_30j": kpis.DEFICIT_CRITICAL,
    "score_risque": kpis.SCORE_CRITICAL,
}


def _features() -> dict[str, Column]:
    """Build point-in-time features: seasonality, recent share of urgent days, and daily and weekly threshold ratios."""
    angle = year_angle(F.col("date_complete"))
    features = {
        "cos": F.cos(angle),
        "sin": F.sin(angle),
        "urgent_share": trailing_sum(F.col("urgent").cast("int"), HORIZON_DAYS)
        / HORIZON_DAYS,
    }
    for name, threshold in _THRESHOLDS.items():
        value = null_if_out_of_range(name)
        weekly_sum, weekly_count = (
            trailing_sum(expr, HORIZON_DAYS)
            for expr in (value, value.isNotNull().cast("int"))
        )
        weekly_mean = F.coalesce(
            F.try_divide(weekly_sum.cast("double"), weekly_count), F.lit(threshold / 2)
        )
        features[f"week_{name}"] = weekly_mean / threshold
        features[f"today_{name}"] = (
            F.coalesce(value.cast("double"), weekly_mean) / threshold
        )
    return features


def build_urgency_examples(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Return features for each non-urgent day at a known station, labelled by whether the next week has an urgent day."""
    features = _features()
    next_week = station_window().rangeBetween(1, HORIZON_DAYS)
    examples = (
        with_day_number(days)
        .withColumn("urgent", F.coalesce(kpis.is_urgent(), F.lit(False)))
        .withColumns(
            {**features, "devient_urgent": F.count_if("urgent").over(next_week) > 0}
        )
        .filter(~F.col("urgent"))
        .select(
            *STATION_DAY,
            "devient_urgent",
            *(F.col(name).cast("float") for name in features),
        )
    )
    return with_station(examples, stations)


def train_model(training: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on ``build_urgency_examples`` output; return None unless both classes are present."""
    if training.select("devient_urgent").distinct().count() < 2:
        log.warning(
            "The history lacks one of the outcomes; nearness to a threshold stands in for a model."
        )
        return None
    assembler = VectorAssembler(inputCols=list(_features()), outputCol="features")
    labelled = training.withColumn("label", F.col("devient_urgent").cast("double"))
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=1e-3, maxIter=15)]
    ).fit(labelled)


def apply(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return the label and predicted probability. Without a model, use the highest threshold ratio clipped to [0, 1]."""
    if model is None:
        probability = clip(
            F.greatest(*(f"today_{name}" for name in _THRESHOLDS)), 0.0, 1.0
        )
    else:
        examples = model.transform(examples)
        probability = vector_to_array(F.col("probability"))[1]
    return examples.select(
        *STATION_DAY, "devient_urgent", probability.alias("probabilite")
    )


def predict_urgent(
    days: DataFrame, stations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Predict from ``start_date`` to ``end_date``, training on days whose label window ends before ``start_date``."""
    day = F.col("date_complete")
    examples = materialise(
        build_urgency_examples(days, stations).filter(day <= end_date),
        "urgency-examples",
    )
    return apply(
        train_model(examples.filter(day < start_date - timedelta(HORIZON_DAYS))),
        examples.filter(day >= start_date),
    )
