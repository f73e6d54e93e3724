"""Locate raw inputs and cast them to their declared schemas.

Every job takes a ``source``, which is one of:

* a folder containing ``NAME.parquet`` or ``NAME.csv`` for each input, as a file or a folder;
* ``table:DATABASE``, a database with one table per input;
* a mapping from input name to a DataFrame, a Parquet path, a ``.csv`` path or ``table:NAME``.
  The optional ``"*"`` entry sets the default folder or database for unlisted inputs.
  Use ``multiline:PATH`` for CSV files with line breaks inside quoted fields.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from curbscore.execution import run_concurrently
from curbscore.files import HadoopFileSystems
from curbscore.functions.times import as_utc_time
from curbscore.sources.csv_scan import MULTI_LINE_PREFIX, InputError, read_csv
from curbscore.sources.schemas import INPUT_SCHEMAS

Source = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]
TABLE_PREFIX = "table:"
DEFAULT_INPUT_KEY = "*"


def has_explicit_input(source: Source, name: str) -> bool:
    """Return whether the source is a mapping with an explicit entry for this input."""
    return isinstance(source, Mapping) and name in source


def get_default_location(source: Source) -> str | None:
    """Return the default folder or database for inputs without an explicit entry."""
    location = source.get(DEFAULT_INPUT_KEY) if isinstance(source, Mapping) else source
    return None if location is None else os.fspath(location).rstrip("/")


def resolve_input_location(spark: SparkSession, source: Source, name: str) -> str:
    """Resolve the named input to a path or a ``table:NAME`` reference."""
    default_location = get_default_location(source)
    if has_explicit_input(source, name):
        candidates = [os.fspath(source[name]).rstrip("/")]
    elif default_location is None:
        candidates = []
    elif default_location.startswith(TABLE_PREFIX):
        candidates = [f"{default_location}.{name}"]
    else:
        candidates = [
            f"{default_location}/{name}.parquet",
            f"{default_location}/{name}.csv",
        ]
    for location in candidates:
        table = location.removeprefix(TABLE_PREFIX)
        path = location.removeprefix(MULTI_LINE_PREFIX)
        if (
            spark.catalog.tableExists(table)
            if table != location
            else HadoopFileSystems(spark).exists(path)
        ):
            return location
    raise InputError(
        f"input {name} not found at {' or '.join(candidates) or 'any given place'}"
    )


def read_input(
    spark: SparkSession, source: Source, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the named input and conform it to its declared schema, or to ``schema`` if given.

    Columns are matched by name, ignoring order, case and surrounding whitespace. Values that
    cannot be cast to the declared type become null.
    """
    if has_explicit_input(source, name) and isinstance(source[name], DataFrame):
        return conform_to_schema(source[name], name, schema)
    location = resolve_input_location(spark, source, name)
    if location.startswith(TABLE_PREFIX):
        raw_df = spark.table(location.removeprefix(TABLE_PREFIX))
    elif location.startswith(MULTI_LINE_PREFIX):
        raw_df = read_csv(
            spark, location.removeprefix(MULTI_LINE_PREFIX), multi_line=True
        )
    elif location.endswith(".csv"):
        raw_df = read_csv(spark, location)
    else:
        raw_df = spark.read.parquet(location)
    return conform_to_schema(raw_df, name, schema)


def read_inputs(
    spark: SparkSession, source: Source, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read several inputs into a dict keyed by name, listing their files concurrently."""
    read_tasks = [partial(read_input, spark, source, name) for name in names]
    return dict(zip(names, run_concurrently(spark, *read_tasks)))


def conform_to_schema(
    raw_df: DataFrame, name: str, schema: StructType | None = None
) -> DataFrame:
    """Select and cast the declared columns of the named input."""
    schema = schema or INPUT_SCHEMAS[name]
    fields_by_name = {
        field.name.strip().lower(): field for field in reversed(raw_df.schema.fields)
    }
    missing_columns = [
        column for column in schema.names if column not in fields_by_name
    ]
    if missing_columns:
        raise InputError(f"input {name} lacks the columns {', '.join(missing_columns)}")
    return raw_df.select(
        *(_cast_column(fields_by_name[f.name], f.name, f.dataType) for f in schema)
    )


def _cast_column(
    source_field: StructField, name: str, data_type: DataType
) -> Column | str:
    if (source_field.name, source_field.dataType) == (name, data_type):
        return name
    column = col(f"`{source_field.name}`")
    if isinstance(source_field.dataType, TimestampType):
        column = as_utc_time(column)
    return column.try_cast(data_type).alias(name)
