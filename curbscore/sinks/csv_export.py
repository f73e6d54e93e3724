"""CSV exports that round-trip losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbscore.files import HadoopFileSystems

# Standard quoting, no trimming. Null is written as an empty field and an empty string as "".
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_folder(
    df: DataFrame, path: str, files: HadoopFileSystems | None = None
) -> None:
    """Overwrite a directory with one CSV per partition, with headers, named in partition order."""
    files = files or HadoopFileSystems(df.sparkSession)
    with files.staging(path) as staging_dir:
        df.write.options(**WRITE_OPTIONS).csv(f"{staging_dir}/parts")
        files.swap_folder(f"{staging_dir}/parts", path)


@contextmanager
def staged_csv_file(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> Iterator[None]:
    """Stage a single CSV file and publish it to ``path`` if the ``with`` block succeeds."""
    files = HadoopFileSystems(df.sparkSession)
    single_partition_df = df.repartition(1)
    with files.staging(path) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        sorted_df = (
            single_partition_df.sortWithinPartitions(*order_by)
            if order_by
            else single_partition_df
        )
        sorted_df.write.options(**WRITE_OPTIONS).csv(parts_dir)
        (part_file,) = (
            name for name in files.names(parts_dir) if name.startswith("part-")
        )
        yield
        files.publish(f"{parts_dir}/{part_file}", path)


def write_csv_file(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Overwrite a single CSV file without ever exposing a partial write.

    A single task writes the file, so this is intended for small results. Upstream stages still
    run in parallel.
    """
    with staged_csv_file(df, path, order_by):
        pass


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, preserving line breaks and distinguishing null from the empty string."""
    # Spark reads "" as null by default. A random nullValue sentinel disables that.
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        lineSep="\n",
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )
