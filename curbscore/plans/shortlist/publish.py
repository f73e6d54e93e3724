"""Publishing stages: ranked demand, the wide score report and each city's contribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from curbscore.config import DEFAULT_MODEL, Clock, DemandModel
from curbscore.execution import materialize
from curbscore.model import demand, hours
from curbscore.plans.shortlist import datasets
from curbscore.plans.shortlist.scores import compute_matrix
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source


def _read_time_score(outputs: Outputs, clock: Clock) -> Column:
    return hours.lookup_time_score(outputs.read(datasets.TIME_SCORES), clock.hour)


def publish_demand(outputs: Outputs, model: DemandModel, clock: Clock) -> DataFrame:
    """Blend the stored matrix with the clock's hour into ``final_expected_demand.csv``."""
    matrix = outputs.read(datasets.MATRIX_FILE)
    time_score = _read_time_score(outputs, clock)
    return outputs.write(
        datasets.DEMAND_FILE, demand.rank_shortlist(matrix, time_score, model)
    )


def publish_report(outputs: Outputs, model: DemandModel, clock: Clock) -> DataFrame:
    """Join the stored scores with the stored demand and write table ``silver_all_scores``."""
    matrix = outputs.read(datasets.MATRIX_WITH_NULLS)
    ranked = outputs.read(datasets.DEMAND_FILE)
    report = demand.build_score_report(matrix, ranked, _read_time_score(outputs, clock))
    return outputs.write(datasets.REPORT, report)


def publish_contribution(outputs: Outputs, model: DemandModel) -> DataFrame:
    """Write each city's percentage of the stored total demand to ``gold_contribution.csv``."""
    contributions = demand.demand_contribution(
        outputs.read(datasets.DEMAND_FILE), model
    )
    return outputs.write(datasets.CONTRIBUTION_FILE, contributions)


def republish(outputs: Outputs, model: DemandModel, clock: Clock) -> None:
    """Recompute demand, report and contribution from stored scores and overwrite them together."""
    matrix = outputs.read(datasets.MATRIX_WITH_NULLS)
    time_score = _read_time_score(outputs, clock)
    ranked = demand.rank_shortlist(matrix, time_score, model)
    outputs.write_together(
        {
            datasets.DEMAND_FILE: ranked,
            datasets.REPORT: demand.build_score_report(matrix, ranked, time_score),
            datasets.CONTRIBUTION_FILE: demand.demand_contribution(ranked, model),
        }
    )


def expected_demand_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
) -> DataFrame:
    """Rank the shortlisted cities by expected demand at ``clock.hour``.

    Writes ``final_expected_demand.csv`` sorted by rank. Fails if the hour has no time score.
    """
    time_score = hours.get_current_time_score(model, clock)
    ranked = demand.rank_shortlist(
        compute_matrix(spark, source, model), time_score, model
    )
    return Outputs.at(spark, output).write(datasets.DEMAND_FILE, ranked)


def score_report_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
) -> DataFrame:
    """Write each shortlisted city's scores and expected demand to table ``silver_all_scores``.

    Missing scores are null in the report, although the demand calculation treats them as 0.
    """
    time_score = hours.get_current_time_score(model, clock)
    matrix = materialize(compute_matrix(spark, source, model))
    ranked = demand.rank_shortlist(matrix, time_score, model)
    report = demand.build_score_report(matrix, ranked, time_score)
    return Outputs.at(spark, output).write(datasets.REPORT, report)


def demand_contribution_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
) -> DataFrame:
    """Publish each shortlisted city's percentage of total demand.

    Writes the expected demand, then derives ``gold_contribution.csv`` from that file only.
    """
    outputs = Outputs.at(spark, output)
    expected_demand_job(spark, source, outputs, model, clock)
    return publish_contribution(outputs, model)
