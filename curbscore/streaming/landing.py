"""Streaming ingestion of weather responses and feed deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import run_concurrently
from curbscore.functions.text import city_key
from curbscore.model.weather import (
    MEASUREMENT_COLUMNS,
    get_valid_readings,
    with_weather_marks,
)
from curbscore.operators.selection import last_per_key, union_by_name
from curbscore.sinks.batch_log import BatchLog
from curbscore.sinks.batches import Batch
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sinks.versioned import VersionedTable, partition_by_hash
from curbscore.sources import deliveries
from curbscore.sources.inputs import Source
from curbscore.sources.schemas import FEED_SCHEMAS, get_measure_columns
from curbscore.sources.weather_log import get_rejected_responses, drop_valid_payloads
from curbscore.streaming import runner
from curbscore.streaming.runner import DEFAULT_OPTIONS, StreamOptions


def stream_weather_ingest(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append each incoming response exactly once to ``accepted_responses`` or, with its raw
    payload, to ``rejected_responses``. Return the outcome of every response.
    """

    def get_accepted_responses(responses_df: DataFrame) -> DataFrame:
        return with_weather_marks(get_valid_readings(responses_df), model)

    outputs = Outputs.at(spark, output)
    responses_df = drop_valid_payloads(
        runner.read_response_stream(spark, source, options)
    )
    accepted_log = BatchLog(
        outputs,
        "accepted_responses",
        get_accepted_responses(responses_df).schema,
        "fetched_at",
    )
    rejected_log = BatchLog(
        outputs,
        "rejected_responses",
        get_rejected_responses(responses_df).schema,
        "fetched_at",
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            spark,
            lambda: accepted_log.append(get_accepted_responses(batch_df), batch),
            lambda: rejected_log.append(get_rejected_responses(batch_df), batch),
        )

    deduplicated_df = runner.deduplicate_responses(responses_df)
    runner.run_stream(deduplicated_df, outputs, "weather_ingest", append_batch, options)
    return union_by_name(
        [accepted_log.read(), rejected_log.read().withColumn("city", city_key())]
    ).select(
        "response_id",
        "city",
        col("reason").isNull().alias("accepted"),
        *MEASUREMENT_COLUMNS,
        "temp_marks",
        "rain_marks",
        "reason",
    )


def stream_feed_files(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Validate incoming deliveries and upsert each city's latest record into ``current_FEED``.

    Invalid lines are appended to the ``rejected_lines`` table. A late-arriving file never
    overwrites newer records.
    """
    outputs = Outputs.at(spark, output)
    files_df = runner.read_document_stream(spark, source, "feed_files", options)
    lines_df = deliveries.validate_lines(deliveries.mark_as_whole_files(files_df))
    by_city = partition_by_hash("city", options.buckets)
    feed_tables = {
        feed: VersionedTable(
            outputs,
            f"current_{feed}",
            deliveries.filter_valid_lines(lines_df, feed).schema,
            by_city,
        )
        for feed in FEED_SCHEMAS
    }
    rejected_log = BatchLog(
        outputs,
        "rejected_lines",
        deliveries.filter_invalid_lines(lines_df).schema,
        "exported_at",
    )
    get_latest_per_city = partial(
        last_per_key, keys=["city"], order_by=deliveries.RECENCY_ORDER
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        upserts = [
            partial(
                table.merge,
                deliveries.filter_valid_lines(batch_df, feed),
                ["city"],
                get_latest_per_city,
                batch,
            )
            for feed, table in feed_tables.items()
        ]
        run_concurrently(
            spark,
            *upserts,
            lambda: rejected_log.append(
                deliveries.filter_invalid_lines(batch_df), batch
            ),
        )

    runner.run_stream(lines_df, outputs, "feed_files", process_batch, options)
    return union_by_name(
        table.read().select(
            lit(feed).alias("feed"),
            "city",
            "file_id",
            "exported_at",
            array(*get_measure_columns(feed)).cast("array<double>").alias("measures"),
        )
        for feed, table in feed_tables.items()
    )
