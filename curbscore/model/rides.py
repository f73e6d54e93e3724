"""Observed ride counts, the ground truth used to validate and fit the model."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from curbscore.config import DemandModel
from curbscore.functions.times import HOUR, floor_time
from curbscore.model.cities import normalize_city_key
from curbscore.model.weather import (
    MEASUREMENT_COLUMNS,
    READING_ORDER_COLUMNS,
    drop_missing_city,
    with_weather_marks,
)
from curbscore.operators.selection import last_per_key
from curbscore.operators.timeline import as_of_grid, as_of_join

MAX_WEATHER_AGE = timedelta(hours=3)


def usable_counts(ride_counts: DataFrame) -> DataFrame:
    """Drop failed (negative or null) counts and rows without a city, and normalize the city key."""
    return normalize_city_key(ride_counts.filter(col("rides") >= 0))


def aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    """Return the number of records (``counts``) and total ``rides`` per city and hour."""
    return counts.groupBy("city", "hour_start").agg(
        count("*").alias("counts"), F.sum(col("rides").cast("double")).alias("rides")
    )


def with_mean_rides(cities: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``mean_rides``, the average rides per record, dropping cities with no ride counts."""
    return cities.join(
        counts.groupBy("city").agg(avg("rides").alias("mean_rides")), "city"
    )


def with_prior_weather(
    city_hours: DataFrame,
    readings: DataFrame,
    model: DemandModel,
    max_age: timedelta = MAX_WEATHER_AGE,
) -> DataFrame:
    """Add the marks of the city's latest reading as of ``hour_start``, or null if it is stale.

    ``city_hours`` has one row per city and ``hour_start``. If every timestamp is aligned to the
    hour, no sort is needed.
    """
    hour_start = col("hour_start")
    if city_hours.filter(hour_start > floor_time(hour_start, HOUR)).isEmpty():
        hourly_weather = as_of_grid(
            drop_missing_city(readings), "city", READING_ORDER_COLUMNS, HOUR, max_age
        )
        hourly_weather = hourly_weather.withColumnRenamed("as_of", "hour_start")
        joined = city_hours.join(hourly_weather, ["city", "hour_start"], "left")
    else:
        deduplicated = last_per_key(
            drop_missing_city(readings), ["city", "fetched_at"], ["response_id"]
        )
        deduplicated = deduplicated.select("city", "fetched_at", *MEASUREMENT_COLUMNS)
        joined = as_of_join(
            city_hours, deduplicated, "city", "hour_start", "fetched_at", max_age
        )
    return with_weather_marks(joined, model).select(
        *city_hours.columns, "temp_marks", "rain_marks"
    )
