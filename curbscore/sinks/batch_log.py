"""Append-only tables for streaming jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from curbscore.sinks.batches import NO_BATCH, Batch
from curbscore.sinks.outputs import Outputs


class BatchLog:
    """A plain Parquet table partitioned by day and then by micro-batch.

    Appends are idempotent: a replayed batch overwrites its own partitions, so every row is stored
    exactly once. The log tracks its last batch and rejects older batches and other streams.

    Args:
        time_col: The timestamp column from which the ``day`` partition is derived.
    """

    def __init__(
        self, outputs: Outputs, name: str, schema: StructType, time_col: str
    ) -> None:
        self._outputs = outputs
        self._path = outputs.path(name)
        self._schema = schema
        self._time = time_col

    @property
    def days(self) -> set[str]:
        """The non-empty day partitions, as ``YYYY-MM-DD``."""
        return set(self._outputs.files.partition_values(self._path, "day"))

    def read(
        self, days: Collection[str] | None = None, before: Batch | None = None
    ) -> DataFrame:
        """Read all day partitions, or only ``days`` without listing the files of the others.

        If ``before`` is given, only the files of earlier batches are read.
        """
        selected_days = self.days if days is None else self.days.intersection(days)
        paths = [f"{self._path}/day={day}" for day in sorted(selected_days)]
        reader = self._outputs.spark.read.schema(self._schema)
        if before is None or not paths:
            return reader.parquet(*paths, recursiveFileLookup=True)
        log_df = reader.option("basePath", self._path).parquet(*paths)
        return log_df.filter(col("batch") < before.number).select(self._schema.names)

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the rows of one micro-batch."""
        files = self._outputs.files
        metadata_path = f"{self._path}/_last_batch.json"
        last_batch = (
            Batch(*files.read_json(metadata_path))
            if files.exists(metadata_path)
            else NO_BATCH
        )
        if not batch.replays(last_batch, self._path):
            files.write_json(metadata_path, batch)
        partition_cols = {
            "day": col(self._time).cast("date"),
            "batch": lit(batch.number),
        }
        output_df = (
            df.select(self._schema.names)
            .withColumns(partition_cols)
            .hint("rebalance", "day")
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_cols).parquet(self._path)
