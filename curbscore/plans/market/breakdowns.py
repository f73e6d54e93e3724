"""Demand by hour, state, area and signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    grouping,
    inline,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from curbscore.config import DEFAULT_MODEL, SIGNALS, DemandModel
from curbscore.execution import materialize
from curbscore.functions.arithmetic import percent
from curbscore.model import demand, hours
from curbscore.model.weather import (
    READING_ORDER_COLUMNS,
    get_valid_readings,
    get_latest_geolocated_readings,
)
from curbscore.operators.joins import salted_join
from curbscore.operators.ordered import with_row_number
from curbscore.operators.selection import last_per_key
from curbscore.operators.shares import global_aggregate
from curbscore.operators.spatial import with_cluster
from curbscore.plans.market.all_cities import score_market
from curbscore.sources.inputs import Source
from curbscore.sources.weather_log import read_responses


def demand_by_hour_of_day(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Return each city's demand and contribution per hour of the day, using the latest weather."""
    market = score_market(spark, source, model)
    hourly_scores = global_aggregate(
        hours.build_time_scores(spark, model),
        collect_list(struct("hour", "time_score")),
    )
    columns = demand.demand_columns(market, col("time_score"), model)
    by_hour = market.withColumn("day", hourly_scores).select(
        "city", "base_demand", inline("day")
    )
    return by_hour.withColumns(columns).select("city", "hour", *columns)


def demand_by_state(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Roll up base demand by state with a grand total, including the top city of each group."""
    state_rollup = (
        score_market(spark, source, model)
        .rollup("state")
        .agg(
            (grouping("state") == 1).alias("is_total"),
            count("*").alias("cities"),
            F.sum("base_demand").alias("base_demand"),
            min_by("city", struct(-col("base_demand"), "city")).alias("top_city"),
        )
    )
    state_rollup = materialize(state_rollup.filter(col("cities") > 0))
    grand_total = global_aggregate(
        state_rollup.filter("is_total"), F.max("base_demand")
    )
    return state_rollup.select(
        "is_total",
        coalesce("state", lit("all")).alias("state"),
        "cities",
        "base_demand",
        percent(col("base_demand"), grand_total).alias("demand_pct"),
        "top_city",
    )


def service_areas(
    spark: SparkSession,
    source: Source,
    model: DemandModel = DEFAULT_MODEL,
    max_km: float = 3.0,
) -> DataFrame:
    """Cluster cities connected by hops of at most ``max_km`` into areas and sum their demand.

    A city's location comes from its latest reading with coordinates. Each area is named after its
    alphabetically first city.
    """
    responses = read_responses(spark, source, with_place=True)
    readings = get_valid_readings(responses, "lat", "lon")
    readings = readings.withColumn("no_site", col("lat").isNull())
    readings = materialize(
        last_per_key(readings, ["city", "no_site"], READING_ORDER_COLUMNS)
    )
    market = score_market(spark, source, model, readings).select("city", "base_demand")
    geolocated = market.join(
        get_latest_geolocated_readings(readings).select("city", "lat", "lon"), "city"
    )
    clustered = materialize(with_cluster(materialize(geolocated), max_km))
    areas = clustered.groupBy("cluster").agg(
        F.min("city").alias("area"),
        count("*").alias("area_cities"),
        F.sum("base_demand").alias("area_demand"),
    )
    return salted_join(clustered.select("city", "cluster"), areas, ["cluster"]).drop(
        "cluster"
    )


def demand_drivers(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Break down each city's base demand into weighted signal scores, ranked largest first."""
    weighted_scores = {s: col(f"{s}_score") * float(model.weights[s]) for s in SIGNALS}
    terms = [
        struct(
            (-value).alias("order"), lit(signal).alias("signal"), value.alias("points")
        )
        for signal, value in weighted_scores.items()
    ]
    ranked_terms = posexplode(sort_array(array(*terms))).alias("index", "term")
    return (
        score_market(spark, source, model)
        .select("city", "base_demand", ranked_terms)
        .select(
            "city",
            "term.signal",
            "term.points",
            percent(col("term.points"), col("base_demand")).alias("pct_of_demand"),
            (col("index") + 1).cast("long").alias("driver_rank"),
        )
    )


def signal_sensitivity(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute each city's rank gain when each signal's weight in turn is set to zero.

    The baseline and the six scenarios are ranked in a single sort. Each contains every city, so a
    rank is the position in that sort modulo the number of cities.
    """
    market = score_market(spark, source, model)
    scenario_weights = {None: model.weights} | {
        signal: {**model.weights, signal: 0} for signal in SIGNALS
    }
    scenarios = [
        struct(
            lit(dropped_signal).cast("string").alias("dropped_signal"),
            demand.base_demand(weights).alias("scenario_demand"),
        )
        for dropped_signal, weights in scenario_weights.items()
    ]
    order = ["dropped_signal", desc("scenario_demand"), "city"]
    ordered = with_row_number(
        market.select("city", inline(array(*scenarios))), order, "position"
    )
    rank = (col("position") - 1) % global_aggregate(market, count("*")) + 1
    baseline_rank = F.max(when(col("dropped_signal").isNull(), col("scenario_rank")))
    rank_gain = baseline_rank.over(Window.partitionBy("city")) - col("scenario_rank")
    return (
        ordered.select(
            "dropped_signal", "city", "scenario_demand", rank.alias("scenario_rank")
        )
        .withColumn("rank_gain", rank_gain)
        .filter(col("dropped_signal").isNotNull())
    )
