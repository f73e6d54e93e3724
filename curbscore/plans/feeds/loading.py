"""Schema inference, validation and loading of delivered files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    posexplode,
    trim,
    when,
)

from curbscore.execution import run_concurrently, materialize
from curbscore.functions.text import is_decimal, parse_long
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources import deliveries
from curbscore.sources.inputs import Source
from curbscore.sources.schemas import FEED_SCHEMAS

# Candidate column types, ordered from narrowest to widest.
_INFERRED_TYPES = ["long", "double", "string"]


def poi_load_job(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every ``poi.csv`` into typed rows, using each file's own header.

    Malformed lines do not fail the job: missing or unparseable values become null.
    """
    return deliveries.parse_typed_lines(
        deliveries.read_deliveries(spark, source), "poi"
    )


def csv_schema_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the name and type of each column of each delivered file, to detect schema drift.

    Lines whose field count differs from the header's are ignored. Empty columns default to string.
    """
    lines = deliveries.split_lines(deliveries.read_deliveries(spark, source))
    fields = lines.filter(array_size("fields") == col("width")).select(
        "file_id", "line_no", posexplode("fields").alias("index", "field")
    )
    text = trim("field")
    is_header = col("line_no") == 1
    type_index = (
        when(parse_long(text).isNotNull(), 0).when(is_decimal(text), 1).otherwise(2)
    )
    typed_fields = fields.select(
        "file_id",
        (col("index") + 1).cast("long").alias("column_pos"),
        when(is_header, lower(text)).alias("column_name"),
        when(~is_header & (text != ""), type_index).alias("width"),
    )
    return typed_fields.groupBy("file_id", "column_pos").agg(
        F.max("column_name").alias("column_name"),
        coalesce(get(lit(_INFERRED_TYPES), F.max("width")), lit("string")).alias(
            "inferred_type"
        ),
        count("width").alias("value_count"),
    )


def feed_lines_validate(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate every delivered line against its feed's schema and report each line's status.

    Valid lines overwrite the typed tables ``FEED_lines``; invalid lines, with their raw text,
    overwrite the table ``feed_quarantine``.
    """
    outputs = Outputs.at(spark, output)
    lines = materialize(
        deliveries.validate_lines(deliveries.read_deliveries(spark, source))
    )
    tables = {
        f"{feed}_lines": deliveries.filter_valid_lines(lines, feed)
        for feed in FEED_SCHEMAS
    }
    tables["feed_quarantine"] = deliveries.filter_invalid_lines(lines)
    run_concurrently(
        spark, *(partial(outputs.replace_table, *table) for table in tables.items())
    )
    is_valid = col("status") == "ok"
    return lines.select(
        "file_id",
        "line_no",
        "feed",
        "status",
        when(is_valid, col("city")).alias("city"),
        when(is_valid, col("measures")).alias("measures"),
    )
