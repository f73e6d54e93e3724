"""The end-to-end demand pipeline, checkpointed per stage so an interrupted run can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbscore.config import DEFAULT_MODEL, Clock, DemandModel
from curbscore.execution import run_concurrently
from curbscore.plans.shortlist import datasets, ingest, publish, scores
from curbscore.sinks.outputs import Dataset, Output, Outputs
from curbscore.sources.inputs import Source, read_inputs
from curbscore.sources.schemas import FEED_SCHEMAS

log = logging.getLogger(__name__)

RAW_INPUTS = ("population_pages", "weather_payloads", *FEED_SCHEMAS)

STAGE_OUTPUTS: dict[str, Sequence[Dataset]] = {
    "cities": (
        datasets.POPULATION,
        datasets.TOURISM,
        datasets.SHORTLIST,
        datasets.CITIES,
        datasets.CITIES_FILE,
    ),
    "weather": (datasets.WEATHER_FILE, datasets.WEATHER_FAILURES),
    "transport": (datasets.TRANSPORT_VOLUMES, datasets.TRANSPORT),
    "poi": (datasets.POI,),
    "hours": (datasets.HOUR_PROFILE_FILE,),
    "scores": (
        *datasets.SCORES.values(),
        datasets.TIME_SCORES,
        datasets.MATRIX_WITH_NULLS,
        datasets.MATRIX_FILE,
    ),
    "demand": (datasets.DEMAND_FILE,),
    "report": (datasets.REPORT,),
    "contribution": (datasets.CONTRIBUTION_FILE,),
}


def _run_metadata_path(outputs: Outputs, name: str) -> str:
    return outputs.path(f"_run/{name}.json")


@dataclass(frozen=True)
class DemandRun:
    """A single run of the nine pipeline stages, writing to one output directory.

    The ``_run`` directory holds the run parameters and a checkpoint per stage with the ID of the
    run that completed it. A stage is skipped if this run completed it and all of its outputs are
    still complete.
    """

    outputs: Outputs
    inputs: Source
    model: DemandModel
    clock: Clock
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def start(
        cls, outputs: Outputs, source: Source, model: DemandModel, clock: Clock | None
    ) -> DemandRun:
        """Start a new run that recomputes every stage. Nothing is written if an input is invalid."""
        inputs = read_inputs(outputs.spark, source, RAW_INPUTS)
        run = cls(outputs, inputs, model, clock or Clock.now())
        run.record()
        return run

    @classmethod
    def resume(cls, outputs: Outputs, source: Source | None = None) -> DemandRun:
        """Restore the output directory's latest run, with its saved model and clock."""
        path = _run_metadata_path(outputs, "parameters")
        if not outputs.files.exists(path):
            raise FileNotFoundError(f"{outputs.root} holds no run to resume")
        parameters = outputs.files.read_json(path)
        return cls(
            outputs,
            {} if source is None else read_inputs(outputs.spark, source, RAW_INPUTS),
            DemandModel.from_dict(parameters["model"]),
            Clock(datetime.fromisoformat(parameters["as_of"]), parameters["zone"]),
            parameters["run_id"],
        )

    def record(self) -> None:
        """Save this run's parameters, marking it as the output directory's latest run."""
        parameters = {
            "run_id": self.run_id,
            "as_of": self.clock.as_of.isoformat(),
            "zone": self.clock.zone,
            "model": self.model.to_dict(),
        }
        self.outputs.files.write_json(
            _run_metadata_path(self.outputs, "parameters"), parameters
        )

    def score(self) -> DataFrame:
        """Run the ingestion and scoring stages, and return the stored score matrix."""
        outputs = self.outputs
        inputs = self.inputs
        model = self.model
        spark = self.outputs.spark

        def ingest_cities_and_weather() -> None:
            self._stage("cities", ingest.city_ingest_job, spark, inputs, outputs, model)
            self._stage("weather", ingest.ingest_weather, spark, inputs, outputs, model)

        def ingest_feeds_and_hours() -> None:
            self._stage(
                "transport", ingest.ingest_transport, spark, inputs, outputs, model
            )
            self._stage("poi", ingest.ingest_poi, spark, inputs, outputs)
            self._stage("hours", ingest.ingest_hours, outputs, model)

        run_concurrently(spark, ingest_cities_and_weather, ingest_feeds_and_hours)
        self._stage("scores", scores.store_scores, spark, inputs, outputs, model)
        return outputs.read(datasets.MATRIX_FILE)

    def finish(self) -> DataFrame:
        """Run all pending stages and return each city's slot, demand, rank and contribution."""
        outputs = self.outputs
        model = self.model
        clock = self.clock
        self.score()
        self._stage("demand", publish.publish_demand, outputs, model, clock)
        run_concurrently(
            outputs.spark,
            lambda: self._stage(
                "report", publish.publish_report, outputs, model, clock
            ),
            lambda: self._stage(
                "contribution", publish.publish_contribution, outputs, model
            ),
        )
        return (
            outputs.read(datasets.SHORTLIST)
            .join(outputs.read(datasets.DEMAND_FILE), "city")
            .join(outputs.read(datasets.CONTRIBUTION_FILE), "city")
        )

    def _stage(self, name: str, stage_fn: Callable[..., object], *args: object) -> None:
        files = self.outputs.files
        checkpoint_path = _run_metadata_path(self.outputs, name)
        checkpoint = {"finished_by": self.run_id}
        is_checkpointed = (
            files.exists(checkpoint_path)
            and files.read_json(checkpoint_path) == checkpoint
        )
        if is_checkpointed and all(map(self.outputs.is_complete, STAGE_OUTPUTS[name])):
            log.info("run %s reuses stage %s", self.run_id, name)
            for dataset in STAGE_OUTPUTS[name]:
                self.outputs.register(dataset)
        else:
            log.info("run %s starts stage %s", self.run_id, name)
            stage_fn(*args)
            files.write_json(checkpoint_path, checkpoint)


def score_matrix_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
) -> DataFrame:
    """Ingest the raw inputs and compute the six scores for each shortlisted city.

    Writes every ingested dataset, the seven score tables and ``silver_all_scores.csv``. Missing
    scores are filled with 0. ``resume_demand_run`` can continue from here, using ``clock.hour``.
    """
    return DemandRun.start(Outputs.at(spark, output), source, model, clock).score()


def demand_end_to_end(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
) -> DataFrame:
    """Run all nine stages, from the seven raw inputs to ranking, report and contribution."""
    return DemandRun.start(Outputs.at(spark, output), source, model, clock).finish()


def resume_demand_run(spark: SparkSession, source: Source, output: Output) -> DataFrame:
    """Resume an interrupted run with its original run hour, skipping completed stages."""
    run = DemandRun.resume(Outputs.at(spark, output), source)
    run_hour = lit(run.clock.hour).cast("long").alias("run_hour")
    return run.finish().select("city", run_hour, "expected_demand", "contribution")


def demand_run_restart(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    clock: Clock | None = None,
) -> DataFrame:
    """Run in two phases: stop after the score matrix, then resume from the checkpoints."""
    outputs = Outputs.at(spark, output)
    score_matrix_job(spark, source, outputs, model, clock)
    return resume_demand_run(spark, source, outputs)


def demand_rescore_job(
    spark: SparkSession, output: Output, clock: Clock | None = None
) -> DataFrame:
    """Recompute demand for a new hour from a previous run's scores, without reading raw inputs.

    Demand, report and contribution are overwritten together, using that run's saved model.
    Nothing is written if the scores or the hour's time score are missing.
    """
    outputs = Outputs.at(spark, output)
    run = replace(DemandRun.resume(outputs), clock=clock or Clock.now())
    publish.republish(outputs, run.model, run.clock)
    run.record()
    report = outputs.read(datasets.REPORT)
    run_hour = lit(run.clock.hour).cast("long").alias("run_hour")
    return (
        report.select("city", run_hour, *report.columns[1:])
        .join(outputs.read(datasets.DEMAND_FILE).drop("expected_demand"), "city")
        .join(outputs.read(datasets.CONTRIBUTION_FILE), "city")
    )
