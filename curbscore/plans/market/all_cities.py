"""Scoring every known city instead of a shortlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbscore.config import DEFAULT_MODEL, Clock, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.model import demand, hours
from curbscore.model.cities import build_full_dimension
from curbscore.model.signals import score_weather
from curbscore.model.weather import MEASUREMENT_COLUMNS, get_latest_weather
from curbscore.plans.population.listing import read_known_cities
from curbscore.plans.shortlist.scores import score_feeds
from curbscore.sinks.outputs import Dataset, Output, Outputs
from curbscore.sources.inputs import Source, has_explicit_input, read_input
from curbscore.sources.weather_log import read_responses

MATRIX = Dataset(
    "all_city_score_matrix",
    "city string, state string, "
    + ", ".join(f"{name} double" for name in demand.SCORE_COLUMNS),
)


def compute_static_signals(
    spark: SparkSession, source: Source, model: DemandModel
) -> DataFrame:
    """Return each known city's size and feed shares, i.e. all scoring inputs except weather."""
    dimension, feeds = run_concurrently(
        spark,
        lambda: build_full_dimension(read_known_cities(spark, source), model),
        lambda: score_feeds(spark, source, model),
    )
    sizes = dimension.select("city", "state", "population_L", "tourists_count_cr")
    return sizes.join(demand.get_max_feed_shares(feeds), "city", "left")


def score_market(
    spark: SparkSession,
    source: Source,
    model: DemandModel,
    parsed_responses: DataFrame | None = None,
) -> DataFrame:
    """Return every known city with its state, six unrounded scores and ``base_demand``.

    Pages and payloads are parsed once, and the result is cheap to reuse. Callers that also need
    the parsed weather log can pass it as ``parsed_responses``. If the source specifies a stored
    ``all_city_score_matrix``, it is read instead, so multiple views can share one scoring run.
    """
    if has_explicit_input(source, MATRIX.name):
        stored_matrix = read_input(
            spark, source, MATRIX.name, StructType.fromDDL(MATRIX.schema)
        )
        return stored_matrix.withColumn(
            "base_demand", demand.base_demand(model.weights)
        )
    cities, responses = run_concurrently(
        spark,
        lambda: compute_static_signals(spark, source, model),
        lambda: (
            read_responses(spark, source)
            if parsed_responses is None
            else parsed_responses
        ),
    )
    return demand.build_market_matrix(
        cities, get_latest_weather(responses, model), model
    )


def all_city_dimension(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Write the state and size of every city in the population list or the tourism feed."""
    dimension = build_full_dimension(read_known_cities(spark, source), model)
    return Outputs.at(spark, output).replace_table("all_city_dimension", dimension)


def all_city_weather(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the latest weather and comfort score share of each known city that has a reading."""
    weather = get_latest_weather(read_responses(spark, source), model)
    known_city_weather = materialize(
        weather.join(read_known_cities(spark, source), "city", "left_semi")
    )
    return score_weather(known_city_weather, model).select(
        "city", "fetched_at", *MEASUREMENT_COLUMNS, "weather_raw_score", "weather_pct"
    )


def all_city_score_matrix(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Write the six unrounded signal shares of every known city, filling missing values with 0."""
    matrix = score_market(spark, source, model)
    return Outputs.at(spark, output).write(MATRIX, matrix).drop("state")


def all_city_demand(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
) -> DataFrame:
    """Write every known city's unrounded demand, contribution and rank for the clock's hour."""
    time_score = hours.get_current_time_score(model, clock)
    market = score_market(spark, source, model).select("city", "state", "base_demand")
    columns = demand.demand_columns(market, time_score, model)
    ranked = demand.with_demand_rank(market).withColumns(columns)
    result = ranked.select(*market.columns, *columns, "demand_rank")
    return Outputs.at(spark, output).replace_table("all_city_demand", result)
