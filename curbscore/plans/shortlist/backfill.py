"""Hourly backfill of historical demand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last, lit, sequence, struct
from pyspark.sql.types import DataType, DoubleType, LongType

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.functions.arithmetic import exact_sum, percent
from curbscore.functions.times import (
    HOUR,
    ceil_time,
    hour_of_day,
    interval_literal,
    seconds_between,
)
from curbscore.model import demand, hours, weather
from curbscore.operators.selection import last_per_key
from curbscore.operators.shares import global_aggregate
from curbscore.plans.shortlist import ingest
from curbscore.plans.shortlist.scores import compute_static_matrix
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source, read_input


def _build_hourly_grid(cities: DataFrame, weather_log: DataFrame) -> DataFrame:
    """Return one row per city and whole hour (``as_of``) over the weather log's time range."""
    first_hour, last_hour = (
        ceil_time(agg_fn("fetched_at"), HOUR) for agg_fn in (F.min, F.max)
    )
    num_steps = (seconds_between(first_hour, last_hour) / HOUR.total_seconds()).cast(
        "long"
    )
    time_range = global_aggregate(
        weather_log, struct(first_hour.alias("first"), num_steps.alias("steps"))
    )
    return (
        cities.withColumn("span", time_range)
        .withColumn("step", explode(sequence(lit(0), "span.steps")))
        .withColumn("as_of", col("span.first") + interval_literal(HOUR) * col("step"))
        .drop("span", "step")
    )


def _compute_hourly_marks(responses: DataFrame, model: DemandModel) -> DataFrame:
    """Return the comfort score of each city's latest reading in the hour ending at ``as_of``."""
    readings = weather.get_valid_readings(responses)
    readings = readings.withColumn("as_of", ceil_time(col("fetched_at"), HOUR))
    latest_per_hour = last_per_key(
        readings, ["city", "as_of"], weather.READING_ORDER_COLUMNS
    )
    marks = weather.comfort_score().alias("marks")
    return weather.with_weather_marks(latest_per_hour, model).select(
        "city", "as_of", marks
    )


def hourly_demand_backfill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    zone: str = "UTC",
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill the shortlist's hourly demand, using the latest weather as of each hour.

    Writes ``hourly_demand`` partitioned by day. If ``days`` is given, only those partitions are
    overwritten and later responses are filtered out. The log is first reduced to one row per city
    and hour, so window partitions are bounded by the number of hours or the shortlist size.
    """
    dimension = ingest.compute_dimension(spark, source, model)
    responses = ingest.read_shortlist_responses(spark, source, dimension, model)
    if days:
        responses = responses.filter(col("fetched_at").cast("date") <= max(days))
    matrix, hourly_marks = run_concurrently(
        spark,
        lambda: compute_static_matrix(spark, source, dimension, model),
        lambda: materialize(_compute_hourly_marks(responses, model)),
    )
    grid = _build_hourly_grid(matrix, read_input(spark, source, "weather_payloads"))
    grid = grid.withColumn("hour", hour_of_day(col("as_of"), zone))

    def percent_of_hourly_total(col_name: str, data_type: DataType) -> Column:
        total = exact_sum(col(col_name), data_type, Window.partitionBy("as_of"))
        return F.round(percent(col(col_name), total), model.decimals)

    forward_filled_marks = last("marks", True).over(
        Window.partitionBy("city").orderBy("as_of")
    )
    weather_scores = (
        hours.with_time_score(grid, hours.build_time_scores(spark, model))
        .join(hourly_marks, ["city", "as_of"], "left")
        .withColumn("marks", forward_filled_marks)
        .withColumn("weather_score", percent_of_hourly_total("marks", LongType()))
    )
    expected_demand = F.round(demand.blend(col("time_score"), model), model.decimals)
    hourly_demand = (
        demand.fill_missing_scores(weather_scores)
        .select(
            "as_of", "city", "weather_score", expected_demand.alias("expected_demand")
        )
        .withColumn(
            "contribution", percent_of_hourly_total("expected_demand", DoubleType())
        )
        .withColumn("day", col("as_of").cast("date"))
    )
    return (
        Outputs.at(spark, output)
        .replace_days("hourly_demand", hourly_demand, days)
        .drop("day")
    )
