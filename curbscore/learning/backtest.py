"""Backtest the demand model against observed ride counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from curbscore.config import DEFAULT_MODEL, SIGNALS, DemandModel
from curbscore.execution import materialize
from curbscore.model import rides
from curbscore.model.weather import get_valid_readings
from curbscore.operators.ordered import with_rank
from curbscore.plans.market.all_cities import score_market
from curbscore.sources.inputs import Source, read_input
from curbscore.sources.weather_log import read_responses


def read_ride_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid ride counts from the source."""
    return rides.usable_counts(read_input(spark, source, "ride_counts"))


def rides_by_weather_marks(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    max_age: timedelta = rides.MAX_WEATHER_AGE,
) -> DataFrame:
    """Compute the mean ride count for each pair of temperature and rain scores.

    Each count is joined to its city's latest reading as of the start of its hour, and is dropped
    if that reading is older than ``max_age``.
    """
    hourly_counts_df = rides.aggregate_hourly_counts(read_ride_counts(spark, source))
    readings_df = get_valid_readings(read_responses(spark, source))
    return (
        rides.with_prior_weather(hourly_counts_df, readings_df, model, max_age)
        .dropna(subset="temp_marks")
        .groupBy("temp_marks", "rain_marks")
        .agg(
            F.sum("counts").alias("counts"),
            count_distinct("city").alias("cities"),
            (F.sum("rides") / F.sum("counts")).alias("mean_rides"),
        )
    )


def _correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null for a constant column, where ``corr`` raises or returns noise."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def demand_backtest(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Correlate each signal and the blended score with the mean ride count per city.

    ``pearson`` correlates values and ``spearman`` correlates ranks, using average ranks for ties.
    """
    predictors = {signal: f"{signal}_score" for signal in SIGNALS} | {
        "blend": "base_demand"
    }
    value_columns = [*predictors.values(), "mean_rides"]
    cities_df = rides.with_mean_rides(
        score_market(spark, source, model), read_ride_counts(spark, source)
    )
    unpivoted_df = materialize(
        cities_df.unpivot("city", value_columns, "series", "value")
    )
    average_rank = col("rank") + (col("ties") - 1) / 2
    pivoted_df = (
        with_rank(unpivoted_df, "value", per=["series"])
        .groupBy("city")
        .pivot("series", value_columns)
        .agg(F.max("value").alias("value"), F.max(average_rank).alias("rank"))
    )
    correlations = [
        struct(
            lit(signal).alias("signal"),
            count("*").alias("cities"),
            _correlation(f"{column}_value", "mean_rides_value").alias("pearson"),
            _correlation(f"{column}_rank", "mean_rides_rank").alias("spearman"),
        )
        for signal, column in predictors.items()
    ]
    return pivoted_df.agg(array(*correlations).alias("results")).select(
        inline("results")
    )
