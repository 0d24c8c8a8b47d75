"""Cluster stations into climate types from their measurements, regardless of their declared zone."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.functions.numeric import mean
from droughtmart.operators.star import with_station
from droughtmart.rules import null_if_out_of_range
from droughtmart.session import run_concurrently
from droughtmart.sources.scratch import materialise

# Maps each climate feature to the measure it averages.
CLIMATE_FEATURES = {
    "tmax_moyenne": "temperature_max",
    "humidite": "humidite_moyenne",
    "pluie_moyenne": "precipitations_jour",
}
# A standard deviation below this is rounding noise in a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-9


def compute_station_climates(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Average the valid maximum temperature, humidity and rainfall of each known station that has all three."""
    means = facts.groupBy("id_station").agg(
        *(
            mean(null_if_out_of_range(measure)).alias(name)
            for name, measure in CLIMATE_FEATURES.items()
        )
    )
    return with_station(means.dropna(), stations)


def cluster_climates(
    facts: DataFrame, stations: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster stations with k-means on standardised climate features, numbering clusters from coolest to hottest.

    K-means can converge to a poor local optimum or leave a cluster empty, so the best of ``num_runs`` runs is kept.
    """
    climates = materialise(
        compute_station_climates(facts, stations), "station-climates"
    )
    feature_stats = climates.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in CLIMATE_FEATURES)
    ).first()
    standardised = [
        (F.col(name) - avg) / stddev
        for name, (avg, stddev) in zip(CLIMATE_FEATURES, feature_stats, strict=True)
        if stddev is not None and stddev > _ZERO_VARIANCE_TOLERANCE
    ]
    if not standardised:
        return climates.withColumn("groupe", F.lit(0))
    features = climates.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = (
        KMeans(k=num_clusters, initSteps=4, maxIter=100, tol=1e-3, seed=seed)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        facts.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_id = F.lit([sorted(centroids).index(centroid) for centroid in centroids])[
        F.col("prediction")
    ]
    return best_model.transform(features).select(
        *climates.columns, cluster_id.alias("groupe")
    )
