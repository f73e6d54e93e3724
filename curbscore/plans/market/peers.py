"""Skyline and nearest-neighbour comparisons of cities across all six signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, greatest, lit, log

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import materialize
from curbscore.model.demand import SCORE_COLUMNS
from curbscore.operators.neighbours import nearest_neighbours
from curbscore.operators.shares import global_aggregate
from curbscore.operators.skyline import compute_skyline
from curbscore.plans.market.all_cities import score_market
from curbscore.sources.inputs import Source


def build_signal_profiles(matrix: DataFrame) -> DataFrame:
    """Return ``(city, profile)`` feature vectors of ``ln(1 + score / equal share)`` per signal.

    This normalizes the signals to one scale and stops a few very large cities from dominating
    the distances. Negative scores are clamped to 0.
    """
    city_count = global_aggregate(matrix, count("*"))
    features = [
        log(1 + city_count * greatest(name, lit(0.0)) / 100) for name in SCORE_COLUMNS
    ]
    return matrix.select("city", array(*features).alias("profile"))


def undominated_cities(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Find the Pareto-optimal cities over the six signals, which include the top city for any weights."""
    matrix = score_market(spark, source, model).select("city", *SCORE_COLUMNS)
    return compute_skyline(matrix, SCORE_COLUMNS)


def similar_cities(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    neighbours: int = 5,
) -> DataFrame:
    """Find each city's comparable markets: its nearest neighbours by signal profile.

    The neighbour search is approximate; the reported distances are exact.
    """
    profiles = materialize(build_signal_profiles(score_market(spark, source, model)))
    return nearest_neighbours(profiles, "city", "profile", neighbours)
