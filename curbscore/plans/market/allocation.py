"""Demand coverage, fleet allocation and budget allocation for cities with positive demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.model.demand import demand_rank_order
from curbscore.operators.apportion import (
    capped_share,
    with_cumulative_shares,
    allocate_largest_remainder,
)
from curbscore.operators.shares import global_aggregate, share_of_total
from curbscore.plans.market.all_cities import score_market
from curbscore.sources.inputs import Source


def _cities_with_demand(
    spark: SparkSession, source: Source, model: DemandModel
) -> DataFrame:
    market = score_market(spark, source, model).select("city", "base_demand")
    return market.filter(col("base_demand") > 0)


def demand_coverage_curve(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    core_pct: float = 80.0,
) -> DataFrame:
    """Compute the cumulative share of demand by rank and flag the top cities needed to reach
    ``core_pct``.
    """
    cities = _cities_with_demand(spark, source, model)
    return with_cumulative_shares(cities, "base_demand", demand_rank_order()).select(
        "city",
        col("position").alias("demand_rank"),
        "cumulative_pct",
        (col("preceding_pct") < core_pct).alias("in_core"),
    )


def fleet_allocation(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    fleet_size: int = 1_000_000,
) -> DataFrame:
    """Allocate vehicles to cities in proportion to base demand, by the largest remainder method."""
    cities = _cities_with_demand(spark, source, model)
    allocated = allocate_largest_remainder(
        cities, "base_demand", fleet_size, "city", "vehicles"
    )
    return allocated.select("city", "quota", "vehicles")


def capped_contribution(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    max_equal_shares: float = 3.0,
) -> DataFrame:
    """Compute each city's percentage of demand, capped at ``max_equal_shares`` times an
    equal share. The excess is redistributed proportionally to the other cities.
    """
    cities = _cities_with_demand(spark, source, model)
    cap_pct = 100 * max_equal_shares / global_aggregate(cities, count("*"))
    return cities.select(
        "city",
        share_of_total(cities, "base_demand").alias("uncapped_pct"),
        capped_share(cities, "base_demand", cap_pct).alias("capped_pct"),
    )
