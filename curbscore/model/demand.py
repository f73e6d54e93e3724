"""Compute expected demand from signal scores.

Shortlist scores are rounded at each step, as published. Scores across all cities are not rounded,
because two decimal places would turn most shares into 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit

from curbscore.config import SIGNALS, DemandModel
from curbscore.execution import materialize
from curbscore.functions.arithmetic import percent, weighted_sum
from curbscore.model.cities import normalize_city_key, on_shortlist
from curbscore.model.signals import SIZE_COLUMNS, size_shares
from curbscore.model.weather import comfort_score
from curbscore.operators.ordered import with_row_number
from curbscore.operators.selection import union_by_name, top_k
from curbscore.operators.shares import exact_sums, global_aggregate, share_of_total

SCORE_COLUMNS = (
    "city_score",
    "revenue_score",
    "weather_score",
    "transport_score",
    "poi_score",
    "safety_score",
)


def get_max_scores_per_city(scores: DataFrame) -> DataFrame:
    """Aggregate unioned score tables by city, using one shuffle instead of a join per table."""
    max_exprs = [F.max(name).alias(name) for name in scores.columns if name != "city"]
    return scores.groupBy("city").agg(*max_exprs)


def build_shortlist_matrix(
    shortlist: DataFrame, scores_by_signal: Mapping[str, DataFrame], model: DemandModel
) -> DataFrame:
    """Return each shortlisted city's maximum score per signal. Missing scores are null."""
    unioned = union_by_name(
        df.select("city", f"{signal}_score") for signal, df in scores_by_signal.items()
    )
    scores = get_max_scores_per_city(on_shortlist(unioned, shortlist, model))
    return shortlist.select("city").join(scores, "city", "left")


def fill_missing_scores(matrix: DataFrame) -> DataFrame:
    """Fill null scores with 0. The other scores are not rescaled."""
    return matrix.fillna(0.0, subset=list(SCORE_COLUMNS))


def base_demand(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the six signal scores."""
    return weighted_sum({f"{signal}_score": weights[signal] for signal in SIGNALS})


def blend(time_score: Column, model: DemandModel) -> Column:
    """Return unrounded expected demand: base demand plus the weighted time score."""
    return base_demand(model.weights) + time_score * model.time_weight


def rank_shortlist(
    matrix: DataFrame, time_score: Column, model: DemandModel
) -> DataFrame:
    """Return ``(city, expected_demand, demand_rank)`` for the shortlisted cities."""
    demand = fill_missing_scores(matrix).select(
        "city",
        F.round(blend(time_score, model), model.decimals).alias("expected_demand"),
    )
    return top_k(
        demand, [desc("expected_demand"), "city"], model.shortlist_size, "demand_rank"
    )


def build_score_report(
    matrix: DataFrame, demand: DataFrame, time_score: Column
) -> DataFrame:
    """Join all scores with expected demand. Missing scores stay null to distinguish them from 0."""
    return matrix.join(demand, "city", "left").select(
        "city",
        *(f"{signal}_score" for signal in SIGNALS),
        time_score.alias("time_score"),
        "expected_demand",
    )


def demand_contribution(demand: DataFrame, model: DemandModel) -> DataFrame:
    """Return ``(city, contribution)``, each city's rounded percentage of total demand."""
    share = share_of_total(demand, "expected_demand")
    return demand.select("city", F.round(share, model.decimals).alias("contribution"))


def get_max_feed_shares(scored_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each city's maximum unrounded share per feed as that signal's score."""
    shares = union_by_name(
        df.select("city", col(f"{signal}_pct").alias(f"{signal}_score"))
        for signal, df in scored_feeds.items()
    )
    return get_max_scores_per_city(normalize_city_key(shares))


def build_market_matrix(
    cities: DataFrame, weather: DataFrame, model: DemandModel
) -> DataFrame:
    """Return each city's state, six unrounded scores and ``base_demand``, which excludes time.

    ``cities`` is a city dimension with feed shares, and ``weather`` holds the current marks. Their
    join is materialized and its totals are computed in one pass, so the result is cheap to reuse.
    """
    comfort_scores = weather.select("city", comfort_score().alias("marks"))
    signals = materialize(cities.join(comfort_scores, "city", "left"))
    (sums,) = signals.agg(exact_sums(signals, *SIZE_COLUMNS, "marks")).first()
    totals = {name: lit(total).cast("double") for name, total in sums.asDict().items()}
    unrounded_scores = {
        "city_score": size_shares(totals)["city_pct"],
        "weather_score": percent(col("marks"), totals["marks"]),
    }
    matrix = fill_missing_scores(
        signals.withColumns(unrounded_scores).select("city", "state", *SCORE_COLUMNS)
    )
    return matrix.withColumn("base_demand", base_demand(model.weights))


def demand_rank_order() -> list[Column]:
    """Return the sort order for the demand ranking."""
    return [desc("base_demand"), asc("city")]


def with_demand_rank(demand: DataFrame) -> DataFrame:
    """Add ``demand_rank``. Scales to any number of cities."""
    return with_row_number(demand, demand_rank_order(), "demand_rank")


def demand_columns(
    demand: DataFrame, time_score: Column, model: DemandModel
) -> dict[str, Column]:
    """Return unrounded ``expected_demand`` and ``contribution``, its share of the total in ``demand``.

    The time term is the same for every city, so the total is derived from the base total and the
    city count. ``time_score`` can therefore vary by row, to score many hours in one pass.
    """
    time_term = time_score * model.time_weight
    expected = col("base_demand") + time_term
    agg_expr = exact_sums(demand, "base_demand").withField(
        "cities", count("base_demand")
    )
    base_totals = global_aggregate(demand, agg_expr)
    total = base_totals["base_demand"] + base_totals["cities"] * time_term
    return {"expected_demand": expected, "contribution": percent(expected, total)}
