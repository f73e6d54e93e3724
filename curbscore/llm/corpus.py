"""Helpers for reading a corpus, handling document IDs and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, max_by, struct, to_json, xxhash64

from curbscore.execution import get_shared_dir
from curbscore.files import HadoopFileSystems

Folder = str | PathLike[str]
Materializer = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STANDARD_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_SMALL_BYTES_PER_CORE = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: Folder, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores. Larger ones are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the longest text.

    Ties are broken by row hash, and all rows with a null ID are kept. If the IDs are already
    unique, only the ID column is scanned and no text is shuffled.
    """
    has_id = col("doc_id").isNotNull()
    if docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = struct("*")
    ranked = docs.filter(has_id).select(
        "doc_id",
        row.alias("row"),
        struct(length("text"), xxhash64(to_json(row))).alias("rank"),
    )
    deduplicated = ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row"))
    return deduplicated.select("row.*").union(docs.filter(~has_id))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` from rows with a non-null ID."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.select(col("doc_id").cast("long"), col("text").cast("string"))


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` (at most one row per ``doc_id``), replacing columns of the same name.

    A shuffle hash join avoids sorting the texts. Rows with a null ID bypass the join.
    """
    result_fields = [field for field in results.schema if field.name != "doc_id"]
    docs = docs.drop(*(field.name for field in result_fields))
    has_id = col("doc_id").isNotNull()
    joined = (
        docs.filter(has_id)
        .alias("docs")
        .join(results.hint("shuffle_hash"), "doc_id", "left")
    )
    null_cols = (lit(None).cast(field.dataType) for field in result_fields)
    return joined.select("docs.*", *(field.name for field in result_fields)).union(
        docs.filter(~has_id).select("*", *null_cols)
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *output_cols: str
) -> DataFrame:
    """Apply ``operator`` and return only the columns of ``docs`` plus ``output_cols``.

    Non-standard columns are temporarily renamed so that the operator cannot overwrite them.
    """
    docs = docs.drop(*output_cols)
    aliases = [
        name if name in _STANDARD_COLUMNS else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .select(*aliases, *output_cols)
        .toDF(*docs.columns, *output_cols)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to the shared directory and reads it back.

    Materialized tables survive executor loss, so their upstream shuffle files are cleaned up
    immediately. The tables are deleted on exit; checkpoint any result that is needed afterwards.
    """
    temp_dir = HadoopFileSystems(spark).new_folder(get_shared_dir(spark), "corpus-")
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{temp_dir.path}/{next(table_ids)}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        temp_dir.remove()
