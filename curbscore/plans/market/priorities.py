"""Prioritizing cities for the shortlist and for weather polling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, lit, when

from curbscore.config import DEFAULT_MODEL, Clock, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.functions.times import seconds_between, timestamp_literal
from curbscore.model.cities import normalize_city_key
from curbscore.model.demand import with_demand_rank
from curbscore.operators.selection import top_k
from curbscore.plans.market.all_cities import score_market
from curbscore.plans.shortlist.ingest import compute_shortlist
from curbscore.sources.inputs import Source
from curbscore.sources.weather_log import read_responses


def shortlist_review(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Compare the shortlist, selected by visitors and population, with the top N cities by demand.

    N is the shortlist size. ``verdict`` is ``confirmed`` for a city in both sets, ``overrated``
    for one only on the shortlist, and ``overlooked`` for one only in the top N.
    """
    ranked, shortlist = run_concurrently(
        spark,
        lambda: with_demand_rank(
            score_market(spark, source, model).select("city", "base_demand")
        ),
        lambda: materialize(compute_shortlist(spark, source, model)),
    )
    is_top_n = col("demand_rank") <= model.shortlist_size
    is_shortlisted = col("slot").isNotNull()
    verdict = (
        when(~is_top_n, "overrated")
        .when(~is_shortlisted, "overlooked")
        .otherwise("confirmed")
    )
    comparison = ranked.join(shortlist, "city", "left").filter(
        is_top_n | is_shortlisted
    )
    return comparison.withColumn("verdict", verdict)


def weather_poll_plan(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
    requests: int = 1000,
    useless_after: timedelta = timedelta(days=1),
) -> DataFrame:
    """Select the highest-priority cities to poll for weather, within a budget of ``requests``.

    ``priority`` is base demand times ``staleness``, which grows from 0 to 1 over
    ``useless_after``, times ``success_rate``, the smoothed fraction of the city's past polls that
    returned a reading. Polls after the clock's ``as_of`` time are ignored.
    """
    as_of = timestamp_literal((clock or Clock.now()).as_of)
    past_responses = read_responses(
        spark, source, wanted=lambda log: log.filter(col("fetched_at") <= as_of)
    )
    responses = materialize(past_responses.drop("payload", "stored_at").distinct())
    reading_at = when(col("temperature").isNotNull(), col("fetched_at"))
    poll_stats = (
        normalize_city_key(responses)
        .groupBy("city")
        .agg(
            F.max(reading_at).alias("last_reading_at"),
            ((count(reading_at) + 1) / (count("*") + 1)).alias("success_rate"),
        )
    )
    age_seconds = seconds_between(col("last_reading_at"), as_of).cast("double")
    # A city with no readings has a null age; least() skips nulls, so its staleness is 1.
    staleness = greatest(
        least(age_seconds / useless_after.total_seconds(), lit(1.0)), lit(0.0)
    )
    cities = (
        score_market(spark, source, model, responses)
        .select("city", "base_demand")
        .join(poll_stats, "city", "left")
        .fillna({"success_rate": 1.0})
        .withColumn("staleness", staleness)
        .withColumn(
            "priority", col("base_demand") * col("staleness") * col("success_rate")
        )
    )
    return top_k(
        cities.filter("priority > 0"), [desc("priority"), "city"], requests, "turn"
    )
