"""Applying delivered corrections to all feeds and recomputing demand."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from curbscore.config import DEFAULT_MODEL, Clock, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.functions.text import city_key
from curbscore.model import cities, demand, hours
from curbscore.model.weather import get_latest_weather
from curbscore.operators.joins import salted_join
from curbscore.operators.selection import last_per_key, union_by_name
from curbscore.plans.population.listing import population_rows, read_tourism
from curbscore.plans.shortlist.scores import score_feeds
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources import deliveries
from curbscore.sources.inputs import Source, read_inputs
from curbscore.sources.schemas import FEED_SCHEMAS
from curbscore.sources.weather_log import read_responses


def apply_corrections(feed_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into a feed, replacing all rows of a corrected city with its correction."""
    corrected_keys = corrections.select(
        col("city").alias("key"), lit(True).alias("corrected")
    )
    joined = salted_join(feed_df.withColumn("key", city_key()), corrected_keys, ["key"])
    unmatched = joined.filter(col("corrected").isNull())
    return unmatched.select(feed_df.columns).union(corrections.select(feed_df.columns))


def demand_corrections_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
) -> DataFrame:
    """Apply the deliveries to all five feeds and compare each city's old and new demand.

    The latest valid line per feed and city is used, so file order and duplicates do not matter. The
    corrected feeds are written to tables ``corrected_FEED``, which any job accepts as inputs, and
    the comparison to ``corrected_demand``. Pages and payloads are parsed once for both scoring runs.
    """
    outputs = Outputs.at(spark, output)
    time_score = hours.get_current_time_score(model, clock)
    feeds = read_inputs(spark, source, FEED_SCHEMAS)
    lines, population, weather = run_concurrently(
        spark,
        lambda: materialize(
            deliveries.validate_lines(deliveries.read_deliveries(spark, source))
        ),
        lambda: materialize(population_rows(spark, source)),
        lambda: materialize(get_latest_weather(read_responses(spark, source), model)),
    )
    corrections = {
        feed: last_per_key(
            deliveries.filter_valid_lines(lines, feed),
            ["city"],
            deliveries.RECENCY_ORDER,
        )
        for feed in feeds
    }

    def write_corrected_feed(feed: str) -> tuple[str, DataFrame]:
        corrected = apply_corrections(feeds[feed], corrections[feed])
        return feed, outputs.replace_table(f"corrected_{feed}", corrected)

    def rank_cities(feed_dfs: dict[str, DataFrame]) -> DataFrame:
        known_cities = cities.merge_city_sources(
            population, read_tourism(spark, feed_dfs)
        )
        shares = demand.get_max_feed_shares(score_feeds(spark, feed_dfs, model))
        static_signals = cities.build_full_dimension(known_cities, model).join(
            shares, "city", "left"
        )
        market = demand.build_market_matrix(static_signals, weather, model)
        return demand.with_demand_rank(market.select("city", "base_demand"))

    old_ranking, new_ranking = run_concurrently(
        spark,
        lambda: rank_cities(feeds).toDF("city", "old_demand", "old_rank"),
        lambda: rank_cities(
            dict(
                run_concurrently(
                    spark, *(partial(write_corrected_feed, feed) for feed in feeds)
                )
            )
        ),
    )
    counts = (
        union_by_name(df.select("city") for df in corrections.values())
        .groupBy("city")
        .count()
    )
    columns = demand.demand_columns(new_ranking, time_score, model)
    comparison = (
        new_ranking.withColumns(columns)
        .join(old_ranking, "city", "left")
        .join(counts, "city", "left")
    )
    result = comparison.select(
        "city",
        coalesce("count", lit(0)).alias("corrected_feeds"),
        "old_demand",
        "old_rank",
        "base_demand",
        *columns,
        "demand_rank",
    )
    return outputs.replace_table("corrected_demand", result)
