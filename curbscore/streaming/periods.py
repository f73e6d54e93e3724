"""Streaming weather aggregates per hour, sliding window and rain spell.

Each batch is merged into the stored aggregates for its cities and windows. Windows are never
finalized, so late-arriving responses still update them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.functions.arithmetic import percent
from curbscore.functions.times import HOUR, floor_time, interval_literal
from curbscore.model.weather import get_valid_readings, drop_missing_city
from curbscore.operators.joins import KeyFilter
from curbscore.operators.timeline import merge_intervals
from curbscore.sinks.batches import Batch
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sinks.versioned import (
    VersionedTable,
    partition_by_day,
    select_partitions_from_day,
)
from curbscore.sources.inputs import Source
from curbscore.streaming import runner
from curbscore.streaming.runner import DEFAULT_OPTIONS, StreamOptions


def _merge_hourly_aggregates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city", "hour_start").agg(
        F.sum("readings").alias("readings"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.max("max_rainfall_mm").alias("max_rainfall_mm"),
        F.sum("total_marks").alias("total_marks"),
    )


def stream_hourly_weather(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain each city's hourly weather extremes and mean comfort marks in ``hourly_weather``."""
    outputs = Outputs.at(spark, output)
    hourly_df = runner.read_weather_reading_stream(
        spark, source, model, options
    ).select(
        "city",
        floor_time(col("fetched_at"), HOUR).alias("hour_start"),
        lit(1).cast("long").alias("readings"),
        col("temperature").alias("min_temperature"),
        col("temperature").alias("max_temperature"),
        col("rainfall_mm").alias("max_rainfall_mm"),
        col("marks").alias("total_marks"),
    )
    table = VersionedTable(
        outputs, "hourly_weather", hourly_df.schema, partition_by_day("hour_start")
    )

    def merge_batch(rows: DataFrame, batch: Batch) -> None:
        table.merge(rows, ["city", "hour_start"], _merge_hourly_aggregates, batch)

    runner.run_stream(hourly_df, outputs, "hourly_weather", merge_batch, options)
    mean_marks = col("total_marks") / col("readings")
    return table.read().withColumn("mean_marks", mean_marks).drop("total_marks")


def _merge_period_aggregates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("period_start").agg(
        F.sum("responses").alias("responses"),
        F.sum("rejects").alias("rejects"),
        percent(F.sum("rejects"), F.sum("responses")).alias("reject_pct"),
    )


def stream_reject_rate(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    period: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Maintain the weather service's failure rate per sliding window in ``reject_rates``."""
    outputs = Outputs.at(spark, output)
    schema = (
        "period_start timestamp_ntz, responses long, rejects long, reject_pct double"
    )
    table = VersionedTable(
        outputs, "reject_rates", schema, partition_by_day("period_start")
    )
    outcomes_df = runner.read_response_stream(spark, source, options).select(
        "response_id", "fetched_at", col("temperature").isNull().alias("failed")
    )

    def merge_batch(rows: DataFrame, batch: Batch) -> None:
        counts_df = rows.groupBy(window("fetched_at", period, slide)).agg(
            count("*").alias("responses"), count_if("failed").alias("rejects")
        )
        periods_df = counts_df.withColumn("period_start", col("window.start"))
        table.merge(periods_df, ["period_start"], _merge_period_aggregates, batch)

    deduplicated_df = runner.deduplicate_responses(outcomes_df)
    runner.run_stream(deduplicated_df, outputs, "reject_rates", merge_batch, options)
    return table.read()


def stream_rain_spells(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    max_pause: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Sessionize each city's rainy readings into spells in the ``rain_spells`` table.

    Rainy readings at most ``max_pause`` apart form a spell. Each new reading starts as its own
    interval and is merged with the city's other spells, so a late reading can bridge two spells.
    Partitions of spells that ended too early to merge with the batch are pruned.
    """
    outputs = Outputs.at(spark, output)
    readings_df = drop_missing_city(
        get_valid_readings(runner.read_response_stream(spark, source, options))
    )
    spells_df = runner.deduplicate_responses(
        readings_df.filter(col("rainfall_mm") > 0)
    ).select(
        "city",
        col("fetched_at").alias("spell_start"),
        col("fetched_at").alias("spell_end"),
        lit(1).cast("long").alias("readings"),
        col("rainfall_mm").alias("max_rainfall_mm"),
    )
    table = VersionedTable(
        outputs, "rain_spells", spells_df.schema, partition_by_day("spell_end")
    )
    aggregations = {"readings": F.sum, "max_rainfall_mm": F.max}

    def merge_batch(rows: DataFrame, batch: Batch) -> None:
        def merge_spells(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(rows)
            return merge_intervals(
                combined_df, "city", "spell_start", "spell_end", max_pause, aggregations
            )

        min_spell_end = (col("spell_start") - interval_literal(max_pause)).alias(
            "spell_end"
        )
        affected_partitions = select_partitions_from_day(
            table.partitions_of(rows.select(min_spell_end)), table.partitions
        )
        table.revise(affected_partitions, KeyFilter(rows, "city"), merge_spells, batch)

    runner.run_stream(spells_df, outputs, "rain_spells", merge_batch, options)
    return table.read()
