"""Weather history per city: daily comfort scores, gap detection and nearest-neighbor imputation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, lag, struct

from curbscore.config import DEFAULT_MODEL, Clock, DemandModel
from curbscore.execution import materialize
from curbscore.functions.arithmetic import percent
from curbscore.functions.times import (
    floor_time,
    interval_literal,
    is_on_days,
    timestamp_literal,
)
from curbscore.model import weather
from curbscore.model.cities import normalize_city_key
from curbscore.operators.joins import salted_join
from curbscore.operators.selection import union_by_name
from curbscore.operators.spatial import nearest_site
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source
from curbscore.sources.weather_log import read_responses


def daily_weather_scores(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Compute each city's mean comfort score per day and its share of that day's total.

    Writes ``daily_weather`` partitioned by day. If ``days`` is given, only those days are decoded
    and overwritten.
    """
    readings_df = weather.drop_missing_city(
        weather.deduplicate_readings(read_responses(spark, source), model)
    )
    readings_df = readings_df.withColumn("day", col("fetched_at").cast("date"))
    if days is not None:
        readings_df = readings_df.filter(is_on_days(col("day"), days))
    daily_df = materialize(
        readings_df.groupBy("day", "city").agg(
            count("*").alias("readings"),
            avg(weather.comfort_score()).alias("mean_marks"),
        )
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of cities.
    totals_df = daily_df.groupBy("day").agg(F.sum("mean_marks").alias("total"))
    shares_df = daily_df.join(broadcast(totals_df), "day").select(
        *daily_df.columns, percent(col("mean_marks"), col("total")).alias("weather_pct")
    )
    return Outputs.at(spark, output).replace_days("daily_weather", shares_df, days)


def weather_gaps(
    spark: SparkSession, source: Source, max_age: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find gaps longer than ``max_age`` between consecutive readings of a city, and count the
    failed polls in each gap.

    Polls are grouped into time buckets of width ``max_age``, so no gap fits within one bucket.
    Each bucket is pre-aggregated to its first and last reading and the failure counts before and
    after them, so the window processes only one row per bucket, even for a high-volume city.
    """
    fetched_at = col("fetched_at")
    bucket_keys = ["city", "step"]
    polls_df = materialize(
        normalize_city_key(read_responses(spark, source)).select(
            "response_id",
            "city",
            fetched_at,
            floor_time(fetched_at, max_age).alias("step"),
            col("temperature").isNull().alias("failed"),
        )
    )
    bounds = polls_df.filter("NOT failed").groupBy(bucket_keys)
    bounds = bounds.agg(
        F.min(fetched_at).alias("first"), F.max(fetched_at).alias("last")
    )
    failures_df = salted_join(
        polls_df.filter("failed").distinct(), bounds, bucket_keys
    ).select(
        *bucket_keys,
        (col("first").isNull() | (fetched_at < col("first"))).alias("before"),
        (fetched_at > col("last")).alias("after"),
    )
    buckets = union_by_name([bounds, failures_df]).groupBy(bucket_keys)
    buckets = buckets.agg(
        *(F.max(name).alias(name) for name in ("first", "last")),
        *(count_if(name).alias(name) for name in ("before", "after")),
    )
    city_window = Window.partitionBy("city").orderBy("step")
    cumulative_failures = F.sum(col("before") + col("after")).over(city_window) - col(
        "after"
    )
    return (
        buckets.withColumn("so_far", cumulative_failures)
        .filter(col("first").isNotNull())
        .select(
            "city",
            lag("last").over(city_window).alias("gap_start"),
            col("first").alias("gap_end"),
            (col("so_far") - lag("so_far").over(city_window)).alias("failed_responses"),
        )
        .filter(col("gap_end") > col("gap_start") + interval_literal(max_age))
    )


def weather_nearest_fill(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
    max_age: timedelta = timedelta(days=1),
    max_km: float = 10.0,
) -> DataFrame:
    """Impute the comfort score of each city whose latest reading is older than ``max_age`` from
    the nearest city with a fresh reading within ``max_km``. Unmatched cities are kept with nulls.
    """
    latest_df = weather.get_latest_geolocated_readings(
        read_responses(spark, source, with_place=True)
    )
    latest_df = materialize(weather.with_weather_marks(latest_df, model))
    is_fresh = col("fetched_at") >= timestamp_literal(
        (clock or Clock.now()).as_of - max_age
    )
    stale_df = latest_df.filter(~is_fresh).select("city", "lat", "lon")
    donor_struct = struct(
        col("city").alias("donor"), weather.comfort_score().alias("weather_raw_score")
    )
    fresh_df = latest_df.filter(is_fresh).select(
        donor_struct.alias("site"), "lat", "lon"
    )
    return stale_df.join(
        nearest_site(stale_df, fresh_df, "city", max_km), "city", "left"
    ).select("city", "site.donor", "distance_km", "site.weather_raw_score")
