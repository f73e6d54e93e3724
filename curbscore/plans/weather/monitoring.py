"""Monitoring metrics for the weather log: arrival latency, city coverage and key skew."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from curbscore.execution import materialize
from curbscore.functions.times import seconds_between
from curbscore.model.cities import normalize_city_key
from curbscore.model.weather import get_valid_readings, drop_missing_city
from curbscore.operators.joins import filter_by_keys
from curbscore.operators.ordered import exact_percentiles
from curbscore.operators.shares import global_aggregate
from curbscore.sources.inputs import Source, read_input
from curbscore.sources.weather_log import read_responses

# 2 ** 14 HyperLogLog registers give a distinct count with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def weather_arrival_delays(
    spark: SparkSession, source: Source, late_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute daily arrival delay statistics (in seconds) and duplicate response counts.

    The exact median and 99th percentile indicate how long a run should wait for late weather data.
    """
    log_df = read_input(spark, source, "weather_payloads")
    day = col("fetched_at").cast("date").alias("day")
    delay = (
        seconds_between(col("fetched_at"), col("stored_at"))
        .cast("double")
        .alias("delay")
    )
    responses_df = log_df.groupBy("response_id", day, delay).agg(
        (count("*") - 1).alias("repeats")
    )
    histogram_df = materialize(
        responses_df.groupBy("day", "delay").agg(
            count("*").alias("count"), F.sum("repeats").alias("repeats")
        )
    )
    is_late = col("delay") > late_after.total_seconds()
    daily_df = histogram_df.groupBy("day").agg(
        F.sum("count").alias("responses"),
        F.sum("repeats").alias("repeats"),
        F.sum(col("count") * is_late.cast("long")).alias("late_responses"),
        F.max("delay").alias("max_delay"),
    )
    percentiles = {"median_delay": 50, "p99_delay": 99}
    return daily_df.join(
        exact_percentiles(histogram_df, "delay", percentiles, ["day"]), "day"
    ).select("day", "responses", "repeats", "late_responses", *percentiles, "max_delay")


def approx_daily_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the daily and cumulative number of distinct cities with a reading.

    Both counts come from one HyperLogLog sketch per day, so the unpartitioned window processes
    only one row per calendar day.
    """
    readings_df = drop_missing_city(
        get_valid_readings(read_responses(spark, source))
    ).select("response_id", "city", col("fetched_at").cast("date").alias("day"))
    sketch = hll_sketch_agg("city", _SKETCH_BITS).alias("sketch")
    daily_df = (
        readings_df.distinct().groupBy("day").agg(count("*").alias("readings"), sketch)
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("day"))
    return daily_df.select(
        "day",
        "readings",
        hll_sketch_estimate("sketch").alias("day_cities"),
        hll_sketch_estimate(cumulative_sketch).alias("cities_so_far"),
    )


def approx_busiest_cities(
    spark: SparkSession, source: Source, min_pct: float = 0.5
) -> DataFrame:
    """Find the cities that account for at least ``min_pct`` percent of the log's rows.

    Only the candidates from a fixed-size frequent-items summary are counted, so the long tail of
    cities is never shuffled.
    """
    cities_df = normalize_city_key(
        read_input(spark, source, "weather_payloads").select("city")
    )
    support = min_pct / 200
    freq_items_df = cities_df.freqItems(["city"], support)
    candidates_df = freq_items_df.select(explode("city_freqItems").alias("city"))
    grouped = filter_by_keys(
        cities_df, candidates_df, "city", at_most=int(1 / support)
    ).groupBy("city")
    return grouped.agg(count("*").alias("estimated_rows")).filter(
        col("estimated_rows") * 100 >= global_aggregate(cities_df, count("*")) * min_pct
    )
