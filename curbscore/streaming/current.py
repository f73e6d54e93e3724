"""Maintain each city's current weather and the demand derived from it.

Duplicate responses do not change the latest reading, so these streams need no deduplication
and keep no state beyond their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbscore.config import DEFAULT_MODEL, Clock, DemandModel
from curbscore.execution import materialize
from curbscore.model import demand, hours, weather
from curbscore.plans.market.all_cities import compute_static_signals
from curbscore.sinks.batches import Batch
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sinks.versioned import VersionedTable, partition_by_hash
from curbscore.sources.inputs import Source
from curbscore.streaming import runner
from curbscore.streaming.runner import DEFAULT_OPTIONS, StreamOptions

_LATEST_SCHEMA = (
    "city string, response_id long, fetched_at timestamp_ntz, "
    "temperature double, temp_marks long, rainfall_mm double, rain_marks long"
)
_DEMAND_SCHEMA = (
    "city string, weather_score double, expected_demand double, contribution double"
)


def _stream_readings_with_marks(
    spark: SparkSession, source: Source, model: DemandModel, options: StreamOptions
) -> DataFrame:
    readings_df = weather.get_valid_readings(
        runner.read_response_stream(spark, source, options)
    )
    return weather.with_weather_marks(weather.drop_missing_city(readings_df), model)


def stream_latest_weather(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert each city's most recently fetched reading into the ``latest_weather`` table."""
    outputs = Outputs.at(spark, output)
    by_city = partition_by_hash("city", options.buckets)
    latest_table = VersionedTable(outputs, "latest_weather", _LATEST_SCHEMA, by_city)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_table.merge(batch_df, ["city"], weather.latest_readings, batch)

    readings_df = _stream_readings_with_marks(spark, source, model, options)
    runner.run_stream(readings_df, outputs, "latest_weather", upsert_batch, options)
    return latest_table.read()


def stream_live_demand(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    follow_clock: bool = False,
) -> DataFrame:
    """Publish every city's demand and contribution to the ``live_demand`` table after each batch.

    Non-weather inputs are scored once at startup. A single new reading changes the weather total
    and therefore every city's share, so each batch overwrites the whole table. With
    ``follow_clock``, each version is scored for the current hour in the clock's time zone.
    """
    outputs, clock = Outputs.at(spark, output), clock or Clock.now()
    by_city = partition_by_hash("city", options.buckets)
    latest_table = VersionedTable(
        outputs, "live_demand_weather", _LATEST_SCHEMA, by_city
    )
    demand_table = VersionedTable(outputs, "live_demand", _DEMAND_SCHEMA)
    static_signals_df = materialize(compute_static_signals(spark, source, model))

    def publish_demand(batch: Batch | None = None) -> None:
        scoring_clock = Clock.now(clock.zone) if follow_clock else clock
        market_df = demand.build_market_matrix(
            static_signals_df, latest_table.read(), model
        )
        columns = demand.demand_columns(
            market_df, hours.get_current_time_score(model, scoring_clock), model
        )
        demand_table.overwrite(market_df.withColumns(columns), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_table.merge(batch_df, ["city"], weather.latest_readings, batch)
        publish_demand(batch)

    readings_df = _stream_readings_with_marks(spark, source, model, options)
    runner.run_stream(readings_df, outputs, "live_demand", process_batch, options)
    if not demand_table.exists:
        publish_demand()
    return demand_table.read()
