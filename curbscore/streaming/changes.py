"""Detect changes in each city's comfort marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.model.weather import READING_ORDER_COLUMNS, latest_readings
from curbscore.operators.joins import KeyFilter
from curbscore.operators.selection import first_per_key, union_by_name
from curbscore.operators.timeline import change_points
from curbscore.sinks.batch_log import BatchLog
from curbscore.sinks.batches import Batch
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sinks.versioned import (
    VersionedTable,
    partition_by_day_and_hash,
    partition_by_hash,
    select_partitions_from_day,
)
from curbscore.sources.inputs import Source
from curbscore.streaming import runner
from curbscore.streaming.runner import DEFAULT_OPTIONS, StreamOptions

_MARKS_SCHEMA = "response_id long, city string, fetched_at timestamp_ntz, marks long"


def _get_marks_before_replay(
    stale_changes_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Return each city's marks at the start of a replay: the ``old_marks`` of its first change in
    ``stale_changes_df`` or, if it has no such change, its marks in ``latest_df``.
    """
    old_marks_df = stale_changes_df.select(
        "city", *READING_ORDER_COLUMNS, col("old_marks").alias("marks")
    )
    candidates_df = union_by_name([old_marks_df, latest_df.select("city", "marks")])
    candidates_df = candidates_df.withColumn("is_latest", col("fetched_at").isNull())
    earliest_df = first_per_key(
        candidates_df, ["city"], ["is_latest", *READING_ORDER_COLUMNS]
    )
    return earliest_df.select("city", "marks").dropna()


def stream_marks_changes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Record readings whose marks differ from the city's previous reading in ``marks_changes``.

    A late reading can introduce or invalidate a change, so all marks are logged by day and each
    batch replays the log for its cities, starting at its earliest day. Earlier partitions are not
    scanned, and the batch's own rows are not read back. The stored table also contains each
    city's first reading, with null ``old_marks``.
    """
    outputs = Outputs.at(spark, output)
    by_day_and_city = partition_by_day_and_hash("fetched_at", "city", options.buckets)
    by_city = partition_by_hash("city", options.buckets)
    marks_log = BatchLog(
        outputs, "marks_log", StructType.fromDDL(_MARKS_SCHEMA), "fetched_at"
    )
    changes_table = VersionedTable(
        outputs, "marks_changes", f"{_MARKS_SCHEMA}, old_marks long", by_day_and_city
    )
    latest_table = VersionedTable(outputs, "latest_marks", _MARKS_SCHEMA, by_city)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        marks_log.append(batch_df, batch)
        affected_partitions = changes_table.touched_by(batch_df)
        city_filter = KeyFilter(batch_df, "city")

        def recompute_changes(stale_changes_df: DataFrame) -> DataFrame:
            initial_df = _get_marks_before_replay(
                stale_changes_df,
                city_filter.inside(
                    latest_table.read(latest_table.touched_by(batch_df))
                ),
            )
            history_df = city_filter.inside(
                marks_log.read(
                    select_partitions_from_day(affected_partitions, marks_log.days),
                    before=batch,
                )
            )
            # Initial marks have a null timestamp, so they sort before the city's readings.
            # Keep history_df first: a union runs in the session of its first DataFrame, and the
            # micro-batch session has adaptive query execution disabled.
            timeline_df = union_by_name(
                [history_df, batch_df, initial_df]
                if changes_table.exists
                else [history_df, batch_df]
            )
            changes_df = change_points(
                timeline_df, "city", READING_ORDER_COLUMNS, ["marks"]
            )
            changes_df = changes_df.withColumn("old_marks", col("previous.marks"))
            return changes_df.dropna(subset="fetched_at")

        changes_table.revise(
            select_partitions_from_day(affected_partitions, changes_table.partitions),
            city_filter,
            recompute_changes,
            batch,
        )
        latest_table.merge(batch_df, ["city"], latest_readings, batch)

    readings_df = runner.read_weather_reading_stream(spark, source, model, options)
    marks_df = readings_df.select("response_id", "city", "fetched_at", "marks")
    runner.run_stream(marks_df, outputs, "marks_changes", process_batch, options)
    return (
        changes_table.read()
        .filter(col("old_marks").isNotNull())
        .select(
            "response_id",
            "city",
            "fetched_at",
            "old_marks",
            col("marks").alias("new_marks"),
        )
    )
