"""Page-level and file-level audits for problems that row-level results cannot show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    lit,
    nullif,
    sha2,
    when,
)

from curbscore.execution import materialize
from curbscore.operators.joins import salted_join
from curbscore.plans.population.listing import population_rows
from curbscore.sources.deliveries import parse_feed_headers, read_deliveries
from curbscore.sources.inputs import Source, read_input


def population_page_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each stored population page to identify those that must be fetched again.

    ``verdict`` is the first match among ``blank``, ``no_list`` (no list rows), ``repeat`` (a
    duplicate of the earlier page ``copy_of``) and ``no_valid_rows``, otherwise ``ok``.
    """
    fingerprint = sha2(nullif(col("html"), lit("")), 256).alias("fingerprint")
    raw_pages = read_input(spark, source, "population_pages")
    pages = materialize(raw_pages.select("page_id", fingerprint))
    first_occurrences = pages.groupBy("fingerprint").agg(
        F.min("page_id").alias("original")
    )
    row_counts = (
        population_rows(spark, source)
        .groupBy("page_id")
        .agg(count("*").alias("list_rows"), count("population").alias("valid_rows"))
    )
    copy_of = nullif(col("original"), col("page_id"))
    verdict = (
        when(col("fingerprint").isNull(), "blank")
        .when(col("list_rows") == 0, "no_list")
        .when(copy_of.isNotNull(), "repeat")
        .when(col("valid_rows") == 0, "no_valid_rows")
        .otherwise("ok")
    )
    return (
        salted_join(pages, first_occurrences, ["fingerprint"])
        .join(row_counts, "page_id", "left")
        .fillna(0, subset=["list_rows", "valid_rows"])
        .select(*row_counts.columns, copy_of.alias("copy_of"), verdict.alias("verdict"))
    )


def feed_header_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List each feed's distinct headers with their export time range and missing or extra columns.

    ``header`` is null for files without a readable header. Column lists are comma-separated.
    """
    header = coalesce("header", array())
    return (
        parse_feed_headers(read_deliveries(spark, source).filter("skipped_lines = 0"))
        .groupBy("feed", "declared", "header")
        .agg(
            count("*").alias("files"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .withColumns(
            {
                "header": array_join("header", ","),
                "missing_columns": array_join(array_except("declared", header), ","),
                "extra_columns": array_join(array_except(header, "declared"), ","),
            }
        )
        .drop("declared")
    )
