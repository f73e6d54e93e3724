"""The time signal: relative demand by hour of day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    format_string,
    get,
    lit,
    raise_error,
)

from curbscore.config import Clock, DemandModel
from curbscore.functions.arithmetic import percent, lookup_literal
from curbscore.operators.shares import share_of_total

_MISSING_SCORE_MESSAGE = "hour %d has no time score"


def build_hour_profile(spark: SparkSession, model: DemandModel) -> DataFrame:
    """Return ``(hour, time_value)`` for each hour that has a value in the model."""
    all_integers = not any(isinstance(value, float) for value in model.hour_values)
    values = lookup_literal(
        model.hour_values, "array<long>" if all_integers else "array<double>"
    )
    hours = spark.range(0, 24, numPartitions=1).toDF("hour")
    return hours.withColumn("time_value", get(values, col("hour").cast("int"))).dropna()


def score_hours(profile: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``time_score``, each hour's rounded share of the daily total."""
    share = share_of_total(profile, "time_value")
    return profile.withColumn("time_score", F.round(share, model.decimals))


def build_time_scores(spark: SparkSession, model: DemandModel) -> DataFrame:
    """Return ``(hour, time_value, time_score)`` for the model's hourly profile."""
    return score_hours(build_hour_profile(spark, model), model)


def get_current_time_score(model: DemandModel, clock: Clock | None) -> Column:
    """Return the score for the clock's hour (default: now). Fails fast if the hour has no score."""
    hour = (clock or Clock.now()).hour
    value = model.hour_values[hour]
    total = math.fsum(filter(None, model.hour_values))
    if value is None or total == 0:
        raise ValueError(_MISSING_SCORE_MESSAGE % hour)
    return F.round(percent(lit(value), lit(total)), model.decimals)


def lookup_time_score(scores: DataFrame, hour: int) -> Column:
    """Look up the score for ``hour`` and return it as a literal. Fails fast if it is missing."""
    (score,) = scores.filter(col("hour") == hour).select("time_score").first() or [None]
    if score is None:
        raise ValueError(_MISSING_SCORE_MESSAGE % hour)
    return lit(score)


def with_time_score(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Broadcast join the scores (at most 24 rows) on ``hour``. A missing score fails the query."""
    joined = df.join(broadcast(scores), "hour", "left")
    missing_score_error = raise_error(format_string(_MISSING_SCORE_MESSAGE, "hour"))
    return joined.withColumn("time_score", coalesce("time_score", missing_score_error))
