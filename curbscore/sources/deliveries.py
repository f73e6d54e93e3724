"""Read and validate delivered CSV files, resolving columns from each file's own header."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    col,
    collect_list,
    concat_ws,
    expr,
    first,
    get,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from curbscore.execution import materialize, repartition_small_scan, with_column_once
from curbscore.files import HadoopFileSystems
from curbscore.functions.arithmetic import sum_in_order, lookup_literal
from curbscore.functions.csv_fields import split_fields
from curbscore.functions.text import city_key, normalize_key, parse_double, parse_long
from curbscore.functions.times import as_utc_time
from curbscore.sources.inputs import (
    TABLE_PREFIX,
    Source,
    get_default_location,
    has_explicit_input,
    read_input,
)
from curbscore.sources.schemas import FEED_SCHEMAS, get_measure_columns

# Ordering columns for deduplication: the line that sorts last is a city's latest record.
RECENCY_ORDER = ("exported_at", "file_id", "line_no")
RAW_FOLDER = "deliveries"
# Files up to this size are read as one row; larger files are chunked by PART_LINES lines.
WHOLE_FILE_BYTES = 4 << 20
PART_LINES = 10_000


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's ``deliveries`` folder, falling back to its ``feed_files`` input."""
    if has_explicit_input(source, RAW_FOLDER):
        return read_delivery_folder(spark, os.fspath(source[RAW_FOLDER]))
    default_location = (
        None
        if has_explicit_input(source, "feed_files")
        else get_default_location(source)
    )
    folder = f"{default_location}/{RAW_FOLDER}"
    if (
        default_location
        and not default_location.startswith(TABLE_PREFIX)
        and HadoopFileSystems(spark).exists(folder)
    ):
        return read_delivery_folder(spark, folder)
    return mark_as_whole_files(
        repartition_small_scan(read_input(spark, source, "feed_files"))
    )


def mark_as_whole_files(feed_files: DataFrame) -> DataFrame:
    """Mark each row as a complete file rather than a chunk from ``read_delivery_folder``."""
    return feed_files.withColumn("skipped_lines", lit(0))


def _file_metadata_columns() -> list[Column]:
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return [
        xxhash64(path, modified_at).alias("file_id"),
        col("_metadata.file_name"),
        as_utc_time(modified_at).alias("exported_at"),
    ]


def _chunk_large_files(lines_df: DataFrame) -> DataFrame:
    """Group lines into chunks.

    Only each chunk's line count and first line are shuffled to a single task per file.
    """
    numbered_df = lines_df.select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("split"),
        struct(monotonically_increasing_id().alias("order"), "value").alias("line"),
    ).withColumn("part", expr(f"line.order DIV {PART_LINES}"))
    chunk_keys = ["file_id", "split", "part"]
    sorted_lines = sort_array(collect_list("line"))["value"].alias("lines")
    chunks_df = materialize(
        numbered_df.groupBy(*chunk_keys, "file_name", "exported_at").agg(sorted_lines)
    )

    file_window = Window.partitionBy("file_id").orderBy("split", "part")
    line_offset = F.sum(size("lines")).over(file_window) - size("lines")
    first_line = first(get("lines", 0)).over(file_window)
    offsets_df = chunks_df.select(
        *chunk_keys, line_offset.alias("before"), first_line.alias("first_line")
    )
    header = when(col("before") > 0, col("first_line"))
    return chunks_df.join(offsets_df.hint("shuffle_hash"), chunk_keys).select(
        "file_id",
        "file_name",
        "exported_at",
        make_valid_utf8(concat_ws("\n", header, "lines", lit(""))).alias("content"),
        col("before").alias("skipped_lines"),
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in a folder into the ``feed_files`` columns.

    ``exported_at`` is the file's modification time. ``file_id`` is a hash of that time and the
    path, so it is stable across runs. Large files are read in parallel and produce one row per
    chunk, whose ``content`` is the header followed by the lines after offset ``skipped_lines``.
    """
    is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
    small_files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).filter(~is_large)
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    content = make_valid_utf8(col("content").cast("string"))
    return _chunk_large_files(lines_df).union(
        small_files_df.select(*_file_metadata_columns(), content, lit(0))
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    """Split files into ``lines`` and parse the first into trimmed, lowercase ``header`` fields."""
    content = col("content")
    text = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    first_line = get("lines", 0)
    header = when(first_line != "", transform(split_fields(first_line), normalize_key))
    lines_df = files_df.withColumn("lines", split(text, r"\r?\n")).drop("content")
    return lines_df.withColumn("header", header).withColumn(
        "width", array_size("header")
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    # Use posexplode_outer: with posexplode, Spark re-evaluates the split to filter out empty arrays.
    index = col("index")
    line_offset = col("skipped_lines")
    lines_df = (
        files_df.select("*", posexplode_outer("lines").alias("index", "line"))
        .filter((col("line") != "") & ((index > 0) | (line_offset == 0)))
        .withColumn("line_no", (index + greatest(line_offset, lit(1))).cast("long"))
        .drop("lines", "header", "index", "skipped_lines")
    )
    return with_column_once(lines_df, "fields", split_fields(col("line")))


def split_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line, including the header, with a 1-based ``line_no``.

    ``fields`` holds the line's unquoted fields and ``width`` is the header's field count. Each
    is null if the corresponding line has malformed quoting.
    """
    return _explode_lines(_with_header(files_df))


def parse_feed_headers(
    files_df: DataFrame, feeds: Sequence[str] = tuple(FEED_SCHEMAS)
) -> DataFrame:
    """Filter to files named ``FEED.csv`` and add ``feed``, its ``declared`` columns and ``header``."""
    columns_by_feed = lookup_literal(
        {f: FEED_SCHEMAS[f].names for f in feeds}, "map<string, array<string>>"
    )
    feed = substring_index("file_name", ".", 1)
    feed_files_df = files_df.filter(
        col("file_name").isin([f"{name}.csv" for name in feeds])
    )
    return _with_header(feed_files_df).withColumns(
        {"feed": feed, "declared": columns_by_feed[feed]}
    )


def _extract_data_lines(files_df: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return the data lines of the files named ``FEED.csv``, tagged with their ``feed``.

    ``places`` holds the 1-based header position of each declared column, or 0 if the column is
    missing. It is computed once per file.
    """
    positions = transform("declared", lambda name: array_position("header", name))
    lines_df = _explode_lines(
        parse_feed_headers(files_df, feeds).withColumn("places", positions)
    )
    return lines_df.filter(col("line_no") > 1)


def _get_declared_field(index: int) -> Column:
    """Return the raw value of the feed schema's column at ``index``, where 0 is the city."""
    return get("fields", (get("places", index) - 1).cast("int"))


def _has_double_columns(feed: str) -> bool:
    return any(isinstance(field.dataType, DoubleType) for field in FEED_SCHEMAS[feed])


def parse_typed_lines(files_df: DataFrame, feed: str) -> DataFrame:
    """Parse every data line of a feed into a typed row. Unparseable values become null."""
    parse = parse_double if _has_double_columns(feed) else parse_long
    measures = enumerate(get_measure_columns(feed), start=1)
    return _extract_data_lines(files_df, [feed]).select(
        "file_id",
        "line_no",
        nullif(_get_declared_field(0), lit("")).alias("city"),
        *(
            parse(trim(_get_declared_field(index))).alias(name)
            for index, name in measures
        ),
    )


def validate_lines(
    files_df: DataFrame, feeds: Sequence[str] = tuple(FEED_SCHEMAS)
) -> DataFrame:
    """Validate every data line of the files named ``FEED.csv``, for all feeds in one pass.

    ``status`` is the first failed check among ``missing_column``, ``bad_shape``, ``bad_number``
    and ``no_city``, or ``ok`` if all pass. Each row also has the raw ``line``, its ``feed`` and
    city key, and its measures in schema order: doubles in ``measures``, exact longs in
    ``integers``.
    """
    max_measures = max(len(get_measure_columns(feed)) for feed in feeds)
    raw_values = [trim(_get_declared_field(index + 1)) for index in range(max_measures)]
    parsed_columns = {
        "city": city_key(_get_declared_field(0)),
        "integers": array(*map(parse_long, raw_values)),
        "filled": sum_in_order(
            (value != "").eqNullSafe(True).cast("int") for value in raw_values
        ),
    }
    is_double_feed = col("feed").isin(list(filter(_has_double_columns, feeds)))
    parsed_values = when(
        is_double_feed, array(*map(parse_double, raw_values))
    ).otherwise(col("integers"))
    parsed_count = sum_in_order(
        get("measures", i).isNotNull().cast("int") for i in range(max_measures)
    )
    status = (
        when(~(array_min("places") > 0).eqNullSafe(True), "missing_column")
        .when(~array_size("fields").eqNullSafe(col("width")), "bad_shape")
        .when(parsed_count < col("filled"), "bad_number")
        .when(col("city").isNull(), "no_city")
        .otherwise("ok")
    )
    return (
        _extract_data_lines(files_df, feeds)
        .withColumns(parsed_columns)
        .withColumn("measures", F.slice(parsed_values, 1, array_size("places") - 1))
        .transform(with_column_once, "status", status)
        .select(
            *RECENCY_ORDER, "feed", "status", "line", "city", "measures", "integers"
        )
    )


def filter_valid_lines(lines_df: DataFrame, feed: str) -> DataFrame:
    """Return one feed's lines with status ``ok``, projected to that feed's typed columns."""
    values = col("measures" if _has_double_columns(feed) else "integers")
    measures = [
        get(values, index).alias(name)
        for index, name in enumerate(get_measure_columns(feed))
    ]
    valid_df = lines_df.filter((col("feed") == feed) & (col("status") == "ok"))
    return valid_df.select("city", *measures, *RECENCY_ORDER)


def read_valid_lines(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    """Read the valid lines of one feed from all of the source's deliveries."""
    return filter_valid_lines(
        validate_lines(read_deliveries(spark, source), [feed]), feed
    )


def filter_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text."""
    return lines_df.filter(col("status") != "ok").select(
        *RECENCY_ORDER, "feed", "status", "line"
    )
