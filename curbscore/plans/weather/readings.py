"""Response-level weather jobs: decoding, quarantining rejects and enrichment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.functions.times import hour_of_day
from curbscore.model import hours
from curbscore.model.cities import size_columns
from curbscore.model.weather import comfort_score, deduplicate_readings
from curbscore.operators.joins import salted_join
from curbscore.plans.population.listing import read_known_cities
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source, read_input
from curbscore.sources.weather_log import (
    DECODED_LOG_INPUT,
    read_responses,
    get_rejected_responses,
    drop_valid_payloads,
)


def decoded_weather(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Parse the weather log once and write it partitioned by day for the other batch jobs to read.

    All rows are retained, including duplicates, with all decoded fields; only rejects keep their
    raw payload. If ``days`` is given, only those days are parsed and overwritten.
    """
    decoded_df = drop_valid_payloads(read_responses(spark, source, with_place=True))
    with_day_df = decoded_df.withColumn("day", col("fetched_at").cast("date"))
    return Outputs.at(spark, output).replace_days(DECODED_LOG_INPUT, with_day_df, days)


def weather_readings(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Return valid, deduplicated weather readings with temperature, rain and comfort scores."""
    return deduplicate_readings(read_responses(spark, source), model)


def weather_rejects(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return the responses that yield no valid reading, with rejection reason and status code.

    They are also written, with their raw payloads, to the ``weather_quarantine`` table.
    """
    rejects_df = get_rejected_responses(read_responses(spark, source)).distinct()
    return (
        Outputs.at(spark, output)
        .replace_table("weather_quarantine", rejects_df)
        .drop("payload")
    )


def response_time_scores(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    zone: str = "Asia/Kolkata",
) -> DataFrame:
    """Return each weather poll's hour of day in time zone ``zone`` and that hour's time score."""
    polls_df = read_input(spark, source, "weather_payloads").select(
        "response_id", hour_of_day(col("fetched_at"), zone).alias("hour")
    )
    return hours.with_time_score(
        polls_df.distinct(), hours.build_time_scores(spark, model)
    ).select("response_id", col("hour").alias("local_hour"), "time_value", "time_score")


def readings_with_city_size(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Enrich readings with city state, population and visitors, using defaults for missing sizes."""
    readings_df = weather_readings(spark, source, model).select(
        "response_id", "city", comfort_score().alias("weather_raw_score")
    )
    cities_df = read_known_cities(spark, source).select(
        "city", "state", "population", "tourists_count_cr"
    )
    fact_df, lookup_df = run_concurrently(
        spark, lambda: materialize(readings_df), lambda: materialize(cities_df)
    )
    return salted_join(fact_df, lookup_df, ["city"]).select(
        *readings_df.columns,
        col("population").isNotNull().alias("listed"),
        "state",
        *(column.alias(name) for name, column in size_columns(model).items()),
    )
