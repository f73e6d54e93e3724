"""Cluster cities with similar signal profiles into market segments."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    sqrt,
    transform,
    var_pop,
)

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.functions.arithmetic import sum_in_order, lookup_literal
from curbscore.model.demand import SCORE_COLUMNS
from curbscore.operators.joins import broadcast_if_small
from curbscore.plans.market.all_cities import score_market
from curbscore.plans.market.peers import build_signal_profiles
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
# A run converges when no centroid moves by more than this fraction of the profiles' RMS spread.
_CONVERGENCE_TOLERANCE = 0.01
_FEATURE_INDICES = range(len(SCORE_COLUMNS))


def _distance_to(centre: Column) -> Column:
    return sqrt(
        sum_in_order(F.pow(col("profile")[i] - centre[i], 2) for i in _FEATURE_INDICES)
    )


def _fit_centroids(profiles: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means and return the centroids in ascending order of total score.

    Identical profiles are collapsed into one weighted point, so duplicates cannot attract
    multiple centroids.
    """
    profile_counts = materialize(
        profiles.groupBy("profile").count().sortWithinPartitions("profile")
    )
    centroids = [row.profile for row in profile_counts.take(segments + 1)]
    if len(centroids) > segments:
        points = profile_counts.select(
            array_to_vector("profile").alias("features"), "count"
        )
        variance = sum_in_order(var_pop(col("profile")[i]) for i in _FEATURE_INDICES)
        tolerance = (
            _CONVERGENCE_TOLERANCE * profile_counts.agg(sqrt(variance)).first()[0]
        )
        params = {
            "weightCol": "count",
            "initSteps": 3,
            "tol": tolerance,
            "maxIter": 100,
        }
        estimators = [
            KMeans(k=segments, seed=seed, **params)
            for seed in range(NUM_INITIALIZATIONS)
        ]
        models = run_concurrently(
            profiles.sparkSession, *(partial(e.fit, points) for e in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    return sorted(centroids, key=sum)


def segment_profiles(profiles: DataFrame, segments: int, outputs: Outputs) -> DataFrame:
    """Return ``(city, segment, distance)`` per profile and write the ``segment_centres`` table."""
    fitted_centroids = lookup_literal(
        _fit_centroids(profiles, segments), "array<array<double>>"
    )
    nearest_segment = array_position("distances", array_min("distances"))
    assignments = profiles.withColumn(
        "distances", transform(fitted_centroids, _distance_to)
    )
    assignments = materialize(
        assignments.select("city", "profile", nearest_segment.alias("segment"))
    )
    segment_means = assignments.groupBy("segment").agg(
        count("*").alias("cities"),
        array(*(avg(col("profile")[i]) for i in _FEATURE_INDICES)).alias("centre"),
    )
    centroids_df = broadcast_if_small(
        outputs.replace_table("segment_centres", segment_means), segments
    )
    distance = _distance_to(col("centre")).alias("distance")
    return assignments.join(centroids_df, "segment").select("city", "segment", distance)


def city_segments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    segments: int = 5,
) -> DataFrame:
    """Cluster cities into market segments, numbered in ascending order of total score.

    ``distance`` is the Euclidean distance from a city's profile to its segment's saved centroid.
    """
    profiles = materialize(build_signal_profiles(score_market(spark, source, model)))
    return segment_profiles(profiles, segments, Outputs.at(spark, output))
