"""Reader for CSV files with a header row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, ltrim

from curbscore.functions.csv_fields import split_fields

MULTI_LINE_PREFIX = "multiline:"


class InputError(ValueError):
    """Raised when an input is missing, is unreadable or lacks a required column."""


def _validate_quoting(spark: SparkSession, path: str) -> None:
    """Raise on malformed quoting, which Spark's CSV reader would silently parse into wrong rows."""
    line = ltrim(col("value"), lit("\ufeff"))
    malformed_df = spark.read.text(path).filter(
        line.contains('"') & split_fields(line).isNull()
    )
    for file_path, snippet in malformed_df.select(
        "_metadata.file_path", left(line, lit(80))
    ).head(1):
        raise InputError(
            f"{file_path} has a line with broken quoting: {snippet!r}. "
            f"If its fields hold line breaks, name the input as {MULTI_LINE_PREFIX}{path}"
        )


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using it for column names.

    An unquoted empty field is null and a quoted one is an empty string. Columns are strings unless
    ``infer_types`` is set, which costs an extra pass over the data. By default each line is one
    record, so files are splittable across tasks, and an unclosed quote on a line is an error. With
    ``multi_line``, quoted fields may contain line breaks, and each file is read by a single task.
    """
    if not multi_line:
        _validate_quoting(spark, path)
    return spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        inferSchema=infer_types,
        multiLine=multi_line,
        # Spark reads "" as null by default. A random nullValue sentinel disables that.
        nullValue=uuid.uuid4().hex,
    )
