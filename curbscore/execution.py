"""Spark execution helpers for checkpointing, partitioning and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="curbscore-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/curbscore-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan so that expensive per-row work uses every core.

    An input that already has enough partitions is returned without a shuffle. If the partition
    count is not cheap to get, as with a stream or join, pass the underlying scan as ``sized_like``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return df if num_partitions >= parallelism else df.repartition(parallelism)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    With ``withColumn``, Spark would inline the expression into every filter on the column.
    """
    return df.select("*", explode(array(value)).alias(name))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
