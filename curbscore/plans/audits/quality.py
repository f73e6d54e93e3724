"""Data quality profiling of the inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.functions.arithmetic import finite
from curbscore.model.cities import normalize_city_key
from curbscore.model.signals import RAW_COLUMNS
from curbscore.operators.selection import union_by_name
from curbscore.plans.shortlist.scores import score_feeds
from curbscore.plans.weather.readings import weather_readings
from curbscore.sources.inputs import Source, read_inputs
from curbscore.sources.schemas import FEED_SCHEMAS, get_measure_columns

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def feed_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute null, zero, negative and distinct counts and the range of each feed measure."""
    value_dfs = [
        df.unpivot([], get_measure_columns(feed), "column_name", "raw").select(
            lit(feed).alias("feed"),
            "column_name",
            finite(col("raw").cast("double")).alias("value"),
            # Distinguishes large integers that are equal when cast to double.
            col("raw").try_cast("long").alias("integer"),
            lit(1).alias("rows"),
        )
        for feed, df in read_inputs(spark, source, FEED_SCHEMAS).items()
    ]
    measures_sql = ", ".join(
        repr((feed, m, 0)) for feed in FEED_SCHEMAS for m in get_measure_columns(feed)
    )
    placeholder_rows = spark.sql(
        f"VALUES {measures_sql} AS measures(feed, column_name, rows)"
    )
    frequencies = union_by_name([*value_dfs, placeholder_rows]).groupBy(
        "feed", "column_name", "value", "integer"
    )
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        frequencies.agg(F.sum("rows").alias("rows"))
        .groupBy("feed", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == 0).alias("zero_count"),
            count_rows_where(value < 0).alias("negative_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def repeated_city_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate cities in each feed; ``versions`` above 1 indicates conflicting values."""
    city_counts = union_by_name(
        normalize_city_key(df.withColumn("spelling", col("city")))
        .groupBy(lit(feed).alias("feed"), "city")
        .agg(
            count("*").alias("row_count"),
            count_distinct("spelling").alias("spellings"),
            count_distinct(struct(*get_measure_columns(feed))).alias("versions"),
        )
        for feed, df in read_inputs(spark, source, FEED_SCHEMAS).items()
    )
    return city_counts.filter(col("row_count") > 1)


def approx_signal_quantiles(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of each raw signal in one pass, to review bands and spot outliers."""
    signal_dfs = score_feeds(spark, source, model)
    signal_dfs["temperature"] = weather_readings(spark, source, model)
    raw_columns = {**RAW_COLUMNS, "temperature": "temperature"}
    values = union_by_name(
        df.select(
            lit(signal).alias("signal"),
            col(raw_columns[signal]).cast("double").alias("value"),
        )
        for signal, df in signal_dfs.items()
    )
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<long>"), "estimates"
    )
    return (
        values.groupBy("signal")
        .agg(count("value").alias("value_count"), estimates.alias("estimates"))
        .select(
            "signal",
            "value_count",
            explode(by_percentile).alias("percentile", "estimate"),
        )
        .select("signal", "percentile", "value_count", "estimate")
    )
