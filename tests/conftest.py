"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbscore import Outputs, build_session
from tests.awkward_inputs import EDGE_CASE_INPUTS
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST, to catch results that depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # Query planning dominates runtime on tiny inputs; these two settings speed it up.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so operators hit partition boundaries as at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def outputs(spark: SparkSession, tmp_path: Path) -> Outputs:
    """Return an empty output location at ``tmp_path / "out"``."""
    return Outputs(spark, tmp_path / "out")


def generated_data() -> Path:
    """Return the root directory of the generated inputs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny() -> Path:
    """Return the path to generated inputs for about 200 cities."""
    return generated_data() / "sf0.001"


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the path to generated inputs for about 2,000 cities."""
    return generated_data() / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write the edge-case inputs and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), EDGE_CASE_INPUTS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write empty inputs and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
