"""Save and load model parameters as JSON files."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from curbscore.config import DemandModel
from curbscore.files import HadoopFileSystems


def save_model(
    spark: SparkSession, model: DemandModel, path: str | os.PathLike
) -> None:
    """Write all model parameters to a JSON file."""
    HadoopFileSystems(spark).write_json(os.fspath(path), model.to_dict())


def load_model(spark: SparkSession, path: str | os.PathLike) -> DemandModel:
    """Load a model from a JSON file, using defaults for omitted parameters."""
    return DemandModel.from_dict(HadoopFileSystems(spark).read_json(os.fspath(path)))
