"""Audits of city coverage per input and reconciliation of signal shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, rint, struct, when

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.functions.arithmetic import sum_in_order
from curbscore.functions.text import city_key
from curbscore.model.cities import normalize_city_key, on_shortlist, filter_valid_rows
from curbscore.model.weather import get_valid_readings
from curbscore.operators.joins import broadcast_if_small
from curbscore.operators.selection import union_by_name
from curbscore.plans.population.listing import population_rows
from curbscore.plans.shortlist.ingest import compute_shortlist
from curbscore.plans.shortlist.scores import FEED_SIGNALS, score_feeds
from curbscore.sources.inputs import Source, read_inputs
from curbscore.sources.schemas import FEED_SCHEMAS
from curbscore.sources.weather_log import read_responses


def source_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Flag which of the seven inputs contain each city.

    A false flag means that a score silently becomes 0 or a size falls back to its default.
    """
    feeds = read_inputs(spark, source, FEED_SCHEMAS)
    inputs = {
        "in_population": filter_valid_rows(population_rows(spark, source)),
        "in_weather": get_valid_readings(read_responses(spark, source)),
        **{f"in_{feed.removesuffix('_cities')}": df for feed, df in feeds.items()},
    }
    city_flags = union_by_name(
        df.select("city", lit(flag).alias("flag")) for flag, df in inputs.items()
    )
    return (
        normalize_city_key(city_flags)
        .groupBy("city")
        .agg(*(bool_or(col("flag") == flag).alias(flag) for flag in inputs))
        .withColumn(
            "source_count", sum_in_order(col(flag).cast("long") for flag in inputs)
        )
    )


def _feed_shares(spark: SparkSession, source: Source, model: DemandModel) -> DataFrame:
    """Return each feed row's share and its score scaled by ``10**decimals`` to whole ``points``."""
    return union_by_name(
        scored.select(
            lit(signal).alias("signal"),
            city_key().alias("city"),
            col(f"{signal}_pct").alias("pct"),
            rint(col(f"{signal}_score") * 10**model.decimals).alias("points"),
        )
        for signal, scored in score_feeds(spark, source, model).items()
    )


def share_reconciliation(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Reconcile each feed signal's shares to 100 percent, grouped by row outcome (``fate``).

    A shortlisted city's highest-scoring row is ``used`` and its other rows are ``repeat``. The
    remaining rows are ``off_shortlist`` or ``no_city``.
    """
    shares, shortlist = run_concurrently(
        spark,
        lambda: materialize(_feed_shares(spark, source, model)),
        lambda: materialize(compute_shortlist(spark, source, model)),
    )
    value_columns = ("pct", "points")
    max_shares = on_shortlist(shares, shortlist, model).groupBy("signal", "city")
    max_shares = max_shares.agg(F.max(struct(*value_columns)).alias("best"))
    max_shares = broadcast_if_small(
        max_shares, at_most=len(FEED_SIGNALS) * model.shortlist_size
    )
    outcome = (
        when(col("city").isNull(), "no_city")
        .when(col("best").isNull(), "off_shortlist")
        .otherwise("repeat")
    )
    # Rows tied for a city's maximum are grouped separately, because only one of them is used.
    top_row_key = when(col("best") == struct(*value_columns), struct("city", "best"))
    groups = (
        shares.join(max_shares, ["signal", "city"], "left")
        .groupBy("signal", outcome.alias("fate"), top_row_key.alias("top"))
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(name).alias(name) for name in value_columns),
        )
    )

    def build_top_row_totals(outcome_label: str, count: Column) -> Column:
        sums = [(col("top.best")[name] * count).alias(name) for name in value_columns]
        return struct(
            lit(outcome_label).alias("fate"), count.cast("long").alias("rows"), *sums
        )

    split_totals = array(
        build_top_row_totals("used", lit(1)),
        build_top_row_totals("repeat", col("rows") - 1),
    )
    group_totals = array(struct("fate", "rows", *value_columns))
    return (
        groups.select(
            "signal",
            inline(when(col("top").isNull(), group_totals).otherwise(split_totals)),
        )
        .filter(col("rows") > 0)
        .fillna(0.0, subset=value_columns)
        .groupBy("signal", "fate")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("pct").alias("pct_sum"),
            (F.sum("points") / 10**model.decimals).alias("score_sum"),
        )
    )
