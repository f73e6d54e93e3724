"""Ingestion stages: cities, weather, transport, points of interest and the hour profile."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, when, xxhash64

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.model import cities, hours, signals
from curbscore.model.weather import READING_ORDER_COLUMNS, get_latest_weather
from curbscore.operators.selection import last_per_key
from curbscore.plans.population.listing import population_rows, read_tourism
from curbscore.plans.shortlist import datasets
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source, read_input
from curbscore.sources.weather_log import (
    read_responses,
    get_rejected_responses,
    drop_valid_payloads,
)


def compute_shortlist(
    spark: SparkSession, source: Source, model: DemandModel
) -> DataFrame:
    """Compute the shortlist from the raw inputs without writing it."""
    top_cities = cities.get_first_valid_rows(population_rows(spark, source), model)
    return cities.select_shortlist(read_tourism(spark, source), top_cities, model)


def compute_dimension(
    spark: SparkSession, source: Source, model: DemandModel
) -> DataFrame:
    """Compute and materialize the shortlist's city dimension from the raw inputs."""
    top_cities = materialize(
        cities.get_first_valid_rows(population_rows(spark, source), model)
    )
    tourism = read_tourism(spark, source)
    shortlist = cities.select_shortlist(tourism, top_cities, model)
    return materialize(
        cities.build_shortlist_dimension(shortlist, top_cities, tourism, model)
    )


def read_shortlist_responses(
    spark: SparkSession, source: Source, shortlist: DataFrame, model: DemandModel
) -> DataFrame:
    """Read the weather responses of shortlisted cities, filtering before payloads are parsed."""
    shortlist_filter = partial(cities.on_shortlist, shortlist=shortlist, model=model)
    return read_responses(spark, source, wanted=shortlist_filter)


def population_table(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Write the first valid rows of the population list to table ``most_pop_cities``."""
    top_cities = cities.get_first_valid_rows(population_rows(spark, source), model)
    return Outputs.at(spark, output).write(datasets.POPULATION, top_cities)


def tourism_table(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the tourism feed with standardized names to table ``tourism_city``."""
    return Outputs.at(spark, output).write(
        datasets.TOURISM, read_tourism(spark, source)
    )


def city_shortlist(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Select the cities to score and write them to table ``final_city_list``.

    The most visited cities come first and the population list fills the remaining slots. The
    three list sizes are configured by ``model``.
    """
    shortlist = compute_shortlist(spark, source, model)
    return Outputs.at(spark, output).write(datasets.SHORTLIST, shortlist)


def city_ingest_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Build the city dimension with each shortlisted city's visitor count and population.

    Writes the four city tables and ``cities.csv``, which is read back and verified by checksum.
    """
    outputs = Outputs.at(spark, output)
    top_cities, tourism = run_concurrently(
        spark,
        lambda: population_table(spark, source, outputs, model),
        lambda: tourism_table(spark, source, outputs),
    )
    shortlist = outputs.write(
        datasets.SHORTLIST, cities.select_shortlist(tourism, top_cities, model)
    )
    dimension = cities.build_shortlist_dimension(shortlist, top_cities, tourism, model)
    table = outputs.write(datasets.CITIES, dimension)
    exported = outputs.write(datasets.CITIES_FILE, table)
    if _fingerprint(exported) != _fingerprint(table):
        raise OSError(
            f"{outputs.path(datasets.CITIES_FILE.name)} does not read back as written"
        )
    return exported


def _fingerprint(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first())


def ingest_weather(
    spark: SparkSession, source: Source, outputs: Outputs, model: DemandModel
) -> DataFrame:
    """Write the latest weather and the failed responses for the cities in the stored shortlist."""
    responses = read_shortlist_responses(
        spark, source, outputs.read(datasets.SHORTLIST), model
    )
    # Key failures by response ID so one pass keeps all of them and each city's latest reading.
    failure_id = when(col("temperature").isNull(), col("response_id"))
    keyed_responses = drop_valid_payloads(responses).withColumn("failure", failure_id)
    deduplicated = materialize(
        last_per_key(keyed_responses, ["city", "failure"], READING_ORDER_COLUMNS)
    )
    weather, _ = run_concurrently(
        spark,
        lambda: outputs.write(
            datasets.WEATHER_FILE, get_latest_weather(deduplicated, model)
        ),
        lambda: outputs.write(
            datasets.WEATHER_FAILURES, get_rejected_responses(deduplicated)
        ),
    )
    return weather


def weather_ingest_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute each shortlisted city's comfort marks from its latest valid weather response.

    Writes the shortlist first, then ``weather.csv``. Failed responses do not fail the job; they
    are written to table ``weather_failures``.
    """
    outputs = Outputs.at(spark, output)
    city_shortlist(spark, source, outputs, model)
    return ingest_weather(spark, source, outputs, model)


def transport_ingest_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    single_file: bool = False,
) -> DataFrame:
    """Convert daily flight and train counts to passenger volumes.

    Writes the CSV directory ``transport``, or the file ``transport.csv`` if ``single_file`` is set.
    """
    volumes = signals.with_transport_volume(
        read_input(spark, source, "movements"), model
    )
    dataset = datasets.TRANSPORT_FILE if single_file else datasets.TRANSPORT
    return Outputs.at(spark, output).write(dataset, volumes)


def ingest_transport(
    spark: SparkSession, source: Source, outputs: Outputs, model: DemandModel
) -> DataFrame:
    """Write the passenger volumes to a typed table for scoring, and export them as CSV."""
    volumes = signals.with_transport_volume(
        read_input(spark, source, "movements"), model
    )
    return outputs.write(
        datasets.TRANSPORT, outputs.write(datasets.TRANSPORT_VOLUMES, volumes)
    )


def ingest_poi(spark: SparkSession, source: Source, outputs: Outputs) -> DataFrame:
    """Write the points-of-interest feed with its declared schema."""
    return outputs.write(datasets.POI, read_input(spark, source, "poi"))


def ingest_hours(outputs: Outputs, model: DemandModel) -> DataFrame:
    """Write the model's hour-of-day profile."""
    return outputs.write(
        datasets.HOUR_PROFILE_FILE, hours.build_hour_profile(outputs.spark, model)
    )
