"""Scoring stage: one job per signal, plus the score matrix that combines them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.model import demand, hours, signals
from curbscore.model.weather import get_latest_weather
from curbscore.plans.shortlist import datasets, ingest
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source, read_input

FEED_SIGNALS = tuple(signals.RAW_COLUMNS)


def scored_feed(
    spark: SparkSession, source: Source, signal: str, model: DemandModel
) -> DataFrame:
    """Return every row of a signal's input feed with its raw value, share and score."""
    read = partial(read_input, spark, source)
    match signal:
        case "revenue":
            return signals.score_revenue(read("third_parties"), model)
        case "transport":
            volumes_df = signals.with_transport_volume(read("movements"), model)
            return signals.score_transport(volumes_df, model)
        case "poi":
            return signals.score_poi(read("poi"), model)
        case "safety":
            return signals.score_safety(read("safety"), model)
    raise ValueError(f"no feed is behind the signal {signal}")


def score_feeds(
    spark: SparkSession, source: Source, model: DemandModel
) -> dict[str, DataFrame]:
    """Run ``scored_feed`` concurrently for all four feed signals, keyed by signal."""
    tasks = [
        partial(scored_feed, spark, source, signal, model) for signal in FEED_SIGNALS
    ]
    return dict(zip(FEED_SIGNALS, run_concurrently(spark, *tasks)))


def _write_score(output: Output, signal: str, scored_df: DataFrame) -> DataFrame:
    Outputs.at(scored_df.sparkSession, output).write(datasets.SCORES[signal], scored_df)
    return scored_df


def revenue_score(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Score every revenue row by its share of delivery plus ride-sharing revenue."""
    return _write_score(output, "revenue", scored_feed(spark, source, "revenue", model))


def transport_score(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Score every movements row by its share of air and rail passengers."""
    scored_df = _write_score(
        output, "transport", scored_feed(spark, source, "transport", model)
    )
    return scored_df.select(
        "city", "transport_raw_score", "transport_pct", "transport_score"
    )


def poi_score(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Score every POI row by its share of offices, guest lodgings, colleges and malls."""
    scored_df = _write_score(output, "poi", scored_feed(spark, source, "poi", model))
    return scored_df.select("city", "poi_raw_score", "poi_pct", "poi_score")


def safety_score(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Score every safety row by its share of safety net of crime."""
    scored_df = _write_score(
        output, "safety", scored_feed(spark, source, "safety", model)
    )
    return scored_df.select("city", "safety_raw", "safety_pct", "safety_score")


def city_score(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Score each shortlisted city by the mean of its shares of population and tourists."""
    dimension_df = ingest.compute_dimension(spark, source, model)
    scored_df = _write_score(output, "city", signals.score_city(dimension_df, model))
    return scored_df.select("city", "population_pct", "tourist_pct", "city_score")


def _compute_weather(
    spark: SparkSession, source: Source, shortlist: DataFrame, model: DemandModel
) -> DataFrame:
    responses_df = ingest.read_shortlist_responses(spark, source, shortlist, model)
    return materialize(get_latest_weather(responses_df, model))


def weather_score(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Score each shortlisted city that has weather data by its share of the total comfort score."""
    weather_df = _compute_weather(
        spark, source, ingest.compute_shortlist(spark, source, model), model
    )
    scored_df = _write_score(
        output, "weather", signals.score_weather(weather_df, model)
    )
    return scored_df.select("city", "weather_raw_score", "weather_score")


def compute_static_matrix(
    spark: SparkSession, source: Source, dimension_df: DataFrame, model: DemandModel
) -> DataFrame:
    """Compute and materialize the five shortlist scores that do not vary by hour."""
    scores = {
        "city": signals.score_city(dimension_df, model),
        **score_feeds(spark, source, model),
    }
    return materialize(demand.build_shortlist_matrix(dimension_df, scores, model))


def compute_matrix(
    spark: SparkSession, source: Source, model: DemandModel
) -> DataFrame:
    """Compute the shortlist score matrix from the raw inputs, leaving missing scores null."""
    dimension_df = ingest.compute_dimension(spark, source, model)
    static_df, weather_df = run_concurrently(
        spark,
        lambda: compute_static_matrix(spark, source, dimension_df, model),
        lambda: signals.score_weather(
            _compute_weather(spark, source, dimension_df, model), model
        ),
    )
    return static_df.join(weather_df.select("city", "weather_score"), "city", "left")


def store_scores(
    spark: SparkSession, source: Source, outputs: Outputs, model: DemandModel
) -> DataFrame:
    """Score the ingested datasets and write the seven score tables and the shortlist matrix.

    The matrix is written both with nulls and, as ``silver_all_scores.csv``, with nulls filled
    with 0, so downstream stages never need to reread the score tables.
    """
    read = outputs.read
    scorers = {
        "city": lambda: signals.score_city(read(datasets.CITIES_FILE), model),
        "weather": lambda: signals.score_weather(read(datasets.WEATHER_FILE), model),
        "transport": lambda: signals.score_transport(
            read(datasets.TRANSPORT_VOLUMES), model
        ),
        "poi": lambda: signals.score_poi(read(datasets.POI), model),
        "revenue": lambda: scored_feed(spark, source, "revenue", model),
        "safety": lambda: scored_feed(spark, source, "safety", model),
    }

    def write_signal_scores(signal: str) -> None:
        outputs.write(datasets.SCORES[signal], scorers[signal]())

    def write_time_scores() -> None:
        profile_df = read(datasets.HOUR_PROFILE_FILE)
        outputs.write(datasets.TIME_SCORES, hours.score_hours(profile_df, model))

    run_concurrently(
        spark,
        write_time_scores,
        *(partial(write_signal_scores, signal) for signal in scorers),
    )
    scores = {signal: read(dataset) for signal, dataset in datasets.SCORES.items()}
    matrix_df = demand.build_shortlist_matrix(scores["city"], scores, model)
    with_nulls_df = outputs.write(datasets.MATRIX_WITH_NULLS, matrix_df)
    return outputs.write(
        datasets.MATRIX_FILE, demand.fill_missing_scores(with_nulls_df)
    )
