"""Streaming readers and a ``foreachBatch`` runner that applies micro-batches to tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbscore.config import DemandModel
from curbscore.model import weather
from curbscore.sinks.batches import Batch
from curbscore.sinks.outputs import Outputs
from curbscore.sinks.versioned import DEFAULT_BUCKETS
from curbscore.sources.inputs import (
    TABLE_PREFIX,
    Source,
    conform_to_schema,
    resolve_input_location,
)
from curbscore.sources.schemas import INPUT_SCHEMAS
from curbscore.sources.weather_log import decode_responses

# Starting a stream temporarily changes the session config, so only one may start at a time.
_STREAM_START_LOCK = threading.Lock()
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore."
# Keep state on disk instead of the JVM heap, and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Attributes:
        poll_interval: Keep running and poll for files at this interval, such as ``"1 minute"``.
        max_files_per_batch: Splits a backlog into micro-batches that commit independently.
        large_batches: Skip the repartition before parsing, which lets even a single file use all
            cores. Saves a shuffle when batches already have an input split per core.
        buckets: Number of buckets for a new table keyed by city. A micro-batch rewrites only
            the buckets it changes.
    """

    poll_interval: str | None = None
    max_files_per_batch: int = 10_000
    large_batches: bool = False
    buckets: int = DEFAULT_BUCKETS


DEFAULT_OPTIONS = StreamOptions()


def read_stream(
    spark: SparkSession, source: Source, name: str, options: StreamOptions
) -> DataFrame:
    """Stream the named input from a table or Parquet files, using its declared schema."""
    reader = spark.readStream.option("maxFilesPerTrigger", options.max_files_per_batch)
    location = resolve_input_location(spark, source, name)
    if location.startswith(TABLE_PREFIX):
        return conform_to_schema(
            reader.table(location.removeprefix(TABLE_PREFIX)), name
        )
    # File streams require a directory or a glob. Using a glob also supports single-file paths.
    parent_dir, separator, basename = location.rpartition("/")
    return reader.schema(INPUT_SCHEMAS[name]).parquet(
        f"{parent_dir}{separator}{{{basename}}}"
    )


def read_document_stream(
    spark: SparkSession, source: Source, name: str, options: StreamOptions
) -> DataFrame:
    """Stream rows that are expensive to parse, repartitioned unless ``large_batches`` is set."""
    stream = read_stream(spark, source, name, options)
    num_partitions = spark.sparkContext.defaultParallelism
    return stream if options.large_batches else stream.repartition(num_partitions)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id`` across batches and restarts, with no lateness limit."""
    return responses.dropDuplicates(["response_id"])


def read_response_stream(
    spark: SparkSession, source: Source, options: StreamOptions
) -> DataFrame:
    """Stream decoded weather responses without deduplicating them."""
    return decode_responses(
        read_document_stream(spark, source, "weather_payloads", options)
    )


def read_weather_reading_stream(
    spark: SparkSession, source: Source, model: DemandModel, options: StreamOptions
) -> DataFrame:
    """Stream valid, deduplicated readings that have a city, with their total ``marks``."""
    responses = read_response_stream(spark, source, options)
    readings = weather.drop_missing_city(weather.get_valid_readings(responses))
    scored_df = weather.with_weather_marks(deduplicate_responses(readings), model)
    return scored_df.select(*readings.columns, weather.comfort_score().alias("marks"))


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for state store settings that the session has not set."""
    defaults = {
        _STATE_STORE_PREFIX + key: value for key, value in _STATE_STORE_DEFAULTS.items()
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    update_fn: Callable[[DataFrame, Batch], None],
    options: StreamOptions,
) -> None:
    """Call ``update_fn(batch_df, batch)`` for each non-empty micro-batch, cached for reuse.

    The checkpoint is stored alongside the output tables. After a failure, the last batch is
    replayed with the same id, which ``VersionedTable`` and ``BatchLog`` handle idempotently.
    """
    checkpoint = outputs.path(f"_streams/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Consuming the full batch commits the state store even if every table skips the batch.
            if batch_df.count():
                update_fn(
                    batch_df,
                    Batch(
                        outputs.files.read_json(f"{checkpoint}/metadata")["id"],
                        batch_id,
                    ),
                )
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if options.poll_interval:
        writer = writer.trigger(processingTime=options.poll_interval)
    else:
        writer = writer.trigger(availableNow=True)
    with _STREAM_START_LOCK, _apply_state_store_defaults(outputs.spark):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
