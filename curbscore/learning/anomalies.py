"""Anomaly detection for weather readings.

A city's baseline temperature is the global daily cycle plus a per-city offset. Offsets and spreads
are estimated with medians and interquartile ranges, which are robust to outliers. For cities with
few readings, both are shrunk towards the estimates across all cities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    hour,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import materialize
from curbscore.model.weather import (
    MEASUREMENT_COLUMNS,
    comfort_score,
    drop_missing_city,
)
from curbscore.operators.joins import salted_join
from curbscore.operators.shares import global_aggregate
from curbscore.plans.weather.readings import weather_readings
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source

# Plausibility bounds based on world records, in degrees Celsius and millimetres per hour.
COLDEST, HOTTEST, WETTEST = -90.0, 60.0, 305.0
ZERO_CELSIUS_IN_KELVIN = 273.15

# Prior strengths: the global estimate is weighted as this many of a city's own readings.
_OFFSET_PRIOR, _SPREAD_PRIOR = 1, 20
_MIN_SIGMA = 1.0
_IQR_PER_SIGMA = 1.349


def _robust_sigma(column: str) -> Column:
    quartiles = percentile_approx(column, [0.25, 0.75])
    return (quartiles[1] - quartiles[0]) / _IQR_PER_SIGMA


def _with_daily_cycle(readings_df: DataFrame) -> DataFrame:
    """Add ``cycle``, the median temperature across all cities for the reading's hour of day."""
    with_hour_df = readings_df.withColumn("hour", hour("fetched_at"))
    valid_df = with_hour_df.filter(col("temperature").between(COLDEST, HOTTEST))
    cycle_df = valid_df.groupBy("hour").agg(
        percentile_approx("temperature", 0.5).alias("cycle")
    )
    return with_hour_df.join(broadcast(materialize(cycle_df)), "hour", "left")


def _compute_city_baselines(
    residuals_df: DataFrame, global_spread: Column
) -> DataFrame:
    """Estimate each city's ``offset`` from the daily cycle and the expected ``spread`` around it.

    The spread combines the city's variance, shrunk towards the pooled variance, with the
    uncertainty of the offset estimate, which is larger for cities with few readings.
    """
    count = col("readings")
    city_variance = F.pow("spread", 2)
    city_stats_df = materialize(
        drop_missing_city(residuals_df)
        .groupBy("city")
        .agg(
            F.count("*").alias("readings"),
            percentile_approx("residual", 0.5).alias("offset"),
            _robust_sigma("residual").alias("spread"),
        )
    )
    pooled_variance = global_aggregate(
        city_stats_df, F.sum(count * city_variance) / F.sum(count)
    )
    variance = (count * city_variance + _SPREAD_PRIOR * pooled_variance) / (
        count + _SPREAD_PRIOR
    )
    offset_variance = F.pow(global_spread, 2) / (count + _OFFSET_PRIOR)
    offset = col("offset") * count / (count + _OFFSET_PRIOR)
    return city_stats_df.withColumns(
        {"offset": offset, "spread": sqrt(variance + offset_variance)}
    )


def flag_anomalies(
    readings_df: DataFrame, outputs: Outputs, max_deviation: float
) -> DataFrame:
    """Flag anomalies in scored readings, which are scanned several times; see ``weather_anomalies``."""
    temperature = col("temperature")
    rainfall = col("rainfall_mm")
    with_cycle_df = _with_daily_cycle(readings_df)
    residuals_df = with_cycle_df.filter(temperature.between(COLDEST, HOTTEST)).select(
        "city", (temperature - col("cycle")).alias("residual")
    )
    global_spread = lit(residuals_df.agg(_robust_sigma("residual")).first()[0])
    baselines_df = outputs.replace_table(
        "weather_norms", _compute_city_baselines(residuals_df, global_spread)
    )

    expected = col("cycle") + coalesce("offset", lit(0.0))
    spread = greatest(coalesce("spread", global_spread), lit(_MIN_SIGMA))
    anomaly = (
        when((temperature - ZERO_CELSIUS_IN_KELVIN).between(COLDEST, HOTTEST), "kelvin")
        .when(~temperature.between(COLDEST, HOTTEST), "impossible_temperature")
        .when(~rainfall.between(0, WETTEST), "impossible_rain")
        .when(F.abs("deviation") > max_deviation, "unusual_for_city")
    )
    return (
        salted_join(with_cycle_df, baselines_df, ["city"])
        .withColumn("deviation", (temperature - expected) / spread)
        .select(
            "response_id",
            "city",
            "fetched_at",
            *MEASUREMENT_COLUMNS,
            expected.alias("expected_temperature"),
            "deviation",
            anomaly.alias("anomaly"),
            when(anomaly.isNull(), comfort_score()).alias("trusted_marks"),
        )
    )


def weather_anomalies(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    max_deviation: float = 4.0,
) -> DataFrame:
    """Compare each reading with its city's baseline and null out the comfort score of anomalies.

    ``deviation`` is the z-score relative to ``expected_temperature``, using the city's spread.
    ``anomaly`` is ``kelvin``, ``impossible_temperature``, ``impossible_rain``,
    ``unusual_for_city`` or null. The fitted baselines are written to the ``weather_norms`` table.
    """
    readings_df = materialize(weather_readings(spark, source, model))
    return flag_anomalies(readings_df, Outputs.at(spark, output), max_deviation)
