"""Rollout order and per-state shortlists, based on the shortlist selection rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import materialize
from curbscore.model.cities import LIST_ORDER, tourism_rank_order
from curbscore.operators.ordered import with_row_number
from curbscore.operators.selection import priority_union, top_k
from curbscore.plans.population.listing import read_known_cities
from curbscore.sources.inputs import Source


def city_priority_order(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every known city by rollout priority.

    Tourism feed cities come first, by descending visitor count; the rest follow in list order.
    """
    in_tourism = col("in_tourism")
    candidates = read_known_cities(spark, source).select(
        "city",
        "in_tourism",
        "tourists_count_cr",
        *(when(~in_tourism, col(name)).alias(name) for name in LIST_ORDER),
    )
    sort_keys = [in_tourism.desc(), *LIST_ORDER, *tourism_rank_order()]
    return with_row_number(materialize(candidates), sort_keys, "slot").select(
        "city",
        "slot",
        when(in_tourism, "tourism").otherwise("population").alias("source"),
    )


def state_shortlists(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Build a shortlist per state: the most visited cities first, then the rest in list order."""
    listed_cities = materialize(
        read_known_cities(spark, source).filter(col("state").isNotNull())
    )
    tourism_cities = listed_cities.filter(col("tourists_count_cr").isNotNull())
    candidates_by_source = {
        "tourism": top_k(
            tourism_cities, tourism_rank_order(), model.tourism_picks, per=["state"]
        ),
        "population": top_k(
            listed_cities, LIST_ORDER, model.shortlist_size, per=["state"]
        ),
    }
    shortlists = priority_union(
        candidates_by_source, "city", model.shortlist_size, per=["state"]
    )
    return shortlists.select("state", "slot", "city", "source")
