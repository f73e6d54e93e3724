"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997).

Only ids and word counts are shuffled. Running totals are computed over sorted ranges, so neither a
dominant source nor a large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from curbscore.execution import materialize
from curbscore.llm.corpus import (
    WORD_PATTERN,
    join_doc_results,
    deduplicate_by_id,
    workspace,
)
from curbscore.operators.joins import salted_join
from curbscore.operators.ordered import with_row_number, with_running_aggregates
from curbscore.operators.shares import global_aggregate


def _stratum_key() -> Column:
    """Return a non-null join key for each source, so that a null source joins like any other."""
    return coalesce(concat(lit("="), col("source")), lit("")).alias("stratum")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_row_number(sources, [asc_nulls_last("source")], "place")
    weights = array(*(lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


def _with_word_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing what a source cannot supply (water-filling).

    Sources are exhausted in order of size per unit weight. Each position in that order implies a
    level, in words per unit weight, for the remaining sources. The highest level is the one that
    uses the full budget.
    """
    size = col("source_size")
    weight = col("weight")
    active_sources = sources.filter(weight > 0)
    aggregates = {"dry_size": (F.sum, size), "dry_weight": (F.sum, weight)}
    cumulative = with_running_aggregates(
        active_sources, [size / weight, "stratum"], aggregates
    )
    remaining_words = (
        global_aggregate(sources, F.sum(size)) * budget
        - (col("dry_size") - size) * max_copies
    )
    remaining_weight = (
        global_aggregate(active_sources, F.sum(weight)) - col("dry_weight") + weight
    )
    levels = cumulative.select(
        (remaining_words / greatest(remaining_weight, weight)).alias("level")
    )
    allocation = coalesce(global_aggregate(levels, F.max("level")) * weight, lit(0.0))
    return sources.withColumn("target", least(allocation, size * float(max_copies)))


def _pareto_rank(inclusion_prob: Column, seed: int) -> Column:
    """Return the ratio of random odds to inclusion odds, or 0 if inclusion is certain."""
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    rank = try_divide(
        uniform * (1 - least(inclusion_prob, lit(1.0))), (1 - uniform) * inclusion_prob
    )
    return coalesce(rank, lit(float("inf")))


def _sample_remainder(ranked: DataFrame) -> DataFrame:
    """Flag documents as ``drawn`` in ascending rank order to fill each source's ``remainder``.

    The first pass stops before the first document that would exceed the remainder. A second pass
    fills the resulting gap in the same order, starting with the documents that fit in it.
    """
    size = col("size")
    running_total = col("upto")
    gap = col("gap")
    aggregates = {"upto": (F.sum, size)}
    first_pass = with_running_aggregates(
        ranked, ["rank", "doc_id"], aggregates, ["stratum"]
    )
    first_pass = materialize(
        first_pass.withColumn("drawn", running_total <= col("remainder")).drop("upto")
    )
    sampled_words = F.sum(when(col("drawn"), size).otherwise(0))
    gaps = first_pass.groupBy("stratum").agg(
        (F.max("remainder") - sampled_words).alias("gap")
    )
    unsampled = materialize(
        salted_join(first_pass.filter("NOT drawn"), gaps, ["stratum"])
    )
    sort_keys = [size > gap, "rank", "doc_id"]
    second_pass = with_running_aggregates(
        unsampled.filter(size < 2 * gap), sort_keys, aggregates, ["stratum"]
    )
    second_pass = second_pass.withColumn("drawn", running_total - size / 2 < gap).drop(
        "upto"
    )
    remaining = second_pass.unionByName(unsampled.filter(size >= 2 * gap)).drop("gap")
    return first_pass.filter("drawn").unionByName(remaining)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the copies of each document so that source word counts are proportional to weight.

    The mix contains ``budget`` times the corpus word count, and each source is capped at
    ``max_copies`` times its own. Every document gets as many full copies as its source's target
    allows. The remainder is a Pareto sample with a fixed size in words, in which a document's
    inclusion probability is proportional to ``preference`` (by default, the log of its length).
    Each source is within half a document of its target. The result is deterministic for a given
    ``seed`` on any cluster.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's target word
    count), ``taken`` (words across all copies), ``source`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. Multiple weights for a source are summed, and
    a source without a positive weight contributes nothing. A null source is treated like any other.
    Documents without words get no copies, and those without a positive preference are sampled last.
    Rows are deduplicated by id, and rows with a null id are excluded. Ties are broken by the lower
    id. Other columns are ignored, and empty input produces an empty plan.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("a mix needs a budget of 0 or more and at least one copy")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    size = col("size")
    valid_docs = deduplicate_by_id(docs).filter(col("doc_id").isNotNull())
    clamped_preference = (
        lit(None) if preference is None else greatest(preference, lit(0))
    )
    doc_stats = valid_docs.select(
        "doc_id",
        "source",
        _stratum_key(),
        word_count.alias("size"),
        clamped_preference.cast("double").alias("liking"),
    ).withColumn("liking", coalesce("liking", log1p(size)))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_stratum_key())
        .agg(F.sum("weight").alias("weight"))
    )

    with workspace(docs.sparkSession) as store:
        doc_stats = store(doc_stats)
        sources = doc_stats.groupBy("stratum").agg(
            F.sum(size).alias("source_size"),
            # Sum as decimals so that the total does not depend on row order.
            F.sum((col("liking") * size).cast("decimal(28,8)"))
            .cast("double")
            .alias("mass"),
        )
        sources = store(
            sources.join(source_weights, "stratum", "left").fillna(0, ["weight"])
        )
        targets = store(_with_word_targets(sources, budget, max_copies))
        full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remainder = col("target") - full_copies * col("source_size")
        rank = _pareto_rank(try_divide(remainder * col("liking"), "mass"), seed)
        ranked = salted_join(doc_stats, targets, ["stratum"])
        ranked = ranked.withColumns(
            {"whole": full_copies, "remainder": remainder, "rank": rank}
        )
        flagged_docs = _sample_remainder(store(ranked.drop("liking", "mass", "weight")))

    copies = when(size > 0, col("whole") + col("drawn").cast("int")).otherwise(0)
    return flagged_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * size).alias("taken"),
        "source",
        copies.cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, adding or replacing a one-based ``copy`` number.

    Rows are deduplicated by id, and rows that are not in the plan are dropped.
    """
    copy_numbers = sequence(lit(1), "copies").alias("copy")
    selected_docs = plan.filter("copies > 0").select("doc_id", copy_numbers)
    return join_doc_results(deduplicate_by_id(docs), selected_docs).withColumn(
        "copy", explode("copy")
    )
