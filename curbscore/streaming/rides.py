"""Stream-stream join of ride counts with the weather readings for the same city and hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit
from pyspark.sql.types import StructType

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import materialize
from curbscore.functions.times import HOUR, floor_time, interval_literal
from curbscore.model.rides import usable_counts
from curbscore.operators.joins import KeyFilter
from curbscore.operators.selection import union_by_name
from curbscore.operators.timeline import with_period_aggregates
from curbscore.sinks.batch_log import BatchLog
from curbscore.sinks.batches import Batch
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sinks.versioned import VersionedTable, partition_by_day
from curbscore.sources.inputs import Source
from curbscore.streaming import runner
from curbscore.streaming.runner import DEFAULT_OPTIONS, StreamOptions

_LOG_SCHEMA = "city string, fetched_at timestamp_ntz, rainfall_mm double, marks long"
_JOINED_SCHEMA = (
    "count_id long, city string, hour_start timestamp_ntz, rides long, "
    "readings long, mean_marks double, max_rainfall_mm double"
)


def join_with_weather(counts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the reading count, mean marks and maximum rainfall for each ride count's hour."""
    aggregations = {
        "readings": (F.sum, lit(1)),
        "total_marks": (F.sum, col("marks")),
        "max_rainfall_mm": (F.max, col("rainfall_mm")),
    }
    hourly_df = with_period_aggregates(
        counts, readings, "city", "hour_start", "fetched_at", HOUR, aggregations
    )
    return hourly_df.select(
        *counts.columns,
        coalesce("readings", lit(0)).alias("readings"),
        (col("total_marks") / hourly_df["readings"]).alias("mean_marks"),
        "max_rainfall_mm",
    )


def stream_rides_with_weather(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally join valid ride counts with hourly weather into ``rides_with_weather``.

    Either side may arrive first or arbitrarily late, which a watermarked join does not support.
    Instead, readings are appended to a log, and each micro-batch recomputes the join only for the
    cities and hours it can affect. The current batch's readings are not read back from the log.
    """
    outputs = Outputs.at(spark, output)
    weather_log = BatchLog(
        outputs, "rides_weather_log", StructType.fromDDL(_LOG_SCHEMA), "fetched_at"
    )
    joined_table = VersionedTable(
        outputs, "rides_with_weather", _JOINED_SCHEMA, partition_by_day("hour_start")
    )
    counts = usable_counts(runner.read_stream(spark, source, "ride_counts", options))
    is_count = col("count_id").isNotNull()
    fetched_at = col("fetched_at")
    hour_start = col("hour_start")
    join_keys = ("city", floor_time(hour_start, HOUR))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_readings = batch_df.filter(~is_count)
        weather_log.append(new_readings, batch)
        affected_hours = explode(
            array(hour_start, fetched_at, fetched_at - interval_literal(HOUR))
        )
        affected_keys = batch_df.select(
            "city", affected_hours.alias("hour_start")
        ).dropna()
        days = joined_table.touched_by(affected_keys)
        next_days = {str(date.fromisoformat(day) + timedelta(days=1)) for day in days}

        def recompute_join(existing_df: DataFrame) -> DataFrame:
            affected_counts = materialize(
                union_by_name([existing_df, batch_df.filter(is_count)]).select(
                    counts.columns
                )
            )
            spanned_hours = explode(
                array(hour_start, hour_start + interval_literal(HOUR))
            ).alias("hour_start")
            key_filter = KeyFilter(
                affected_counts.select("city", spanned_hours), *join_keys
            )
            logged_readings = weather_log.read(days | next_days, before=batch)
            readings = union_by_name(
                [logged_readings, new_readings.select(logged_readings.columns)]
            )
            matching_readings = key_filter.inside(
                readings.withColumn("hour_start", fetched_at)
            )
            return join_with_weather(
                affected_counts, matching_readings.drop("hour_start")
            )

        joined_table.revise(
            days, KeyFilter(affected_keys, *join_keys), recompute_join, batch
        )

    input_stream = union_by_name(
        [counts, runner.read_weather_reading_stream(spark, source, model, options)]
    )
    runner.run_stream(
        input_stream, outputs, "rides_with_weather", upsert_batch, options
    )
    return joined_table.read()
