"""Tests for the supported formats of inputs and delivered files."""

import csv
from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from curbscore.functions.csv_fields import split_fields
from curbscore.plans.audits.documents import feed_header_drift
from curbscore.plans.feeds.loading import csv_schema_inference, poi_load_job
from curbscore.sources import deliveries
from curbscore.sources.csv_scan import read_csv
from curbscore.sources.inputs import InputError, read_input
from tests.awkward_inputs import FEED_FILES
from tests.support import assert_rows, collect_rows


def test_csv_columns_are_matched_by_header_and_cast_to_schema(spark, tmp_path):
    text = '\ufeffCrime_Rate,note, city ,safety_index\r\n 5 ,x,"A, ""B""",\r\nmany,x, b ,\r\n'
    (tmp_path / "safety.csv").write_text(text, encoding="utf-8", newline="")
    df = read_input(spark, tmp_path, "safety")
    assert df.dtypes == [
        ("city", "string"),
        ("safety_index", "bigint"),
        ("crime_rate", "bigint"),
    ]
    assert_rows(df, [('A, "B"', None, 5), (" b ", None, None)])


def test_csv_preserves_quotes_and_empty_strings_and_requires_multiline_prefix(
    spark, tmp_path
):
    path = tmp_path / "safety.csv"
    text = 'city,safety_index,crime_rate\n"",1,""\n,2,2\n"a ""b""",3,3\n5" gauge,4,4\n'
    rows = [("", 1, None), (None, 2, 2), ('a "b"', 3, 3), ('5" gauge', 4, 4)]
    path.write_text(text)
    assert_rows(read_input(spark, tmp_path, "safety"), rows)

    path.write_text(text + '"New\nTown",30,30\n')
    with pytest.raises(InputError, match="broken quoting.*multiline:"):
        read_input(spark, tmp_path, "safety")
    multiline_df = read_input(spark, {"safety": f"multiline:{path}"}, "safety")
    assert_rows(multiline_df, [*rows, ("New\nTown", 30, 30)])


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b\n1.5,x\n")
    df = read_csv(spark, str(tmp_path / "any.csv"), infer_types=True)
    assert df.dtypes == [("a", "double"), ("b", "string")]


def test_read_input_accepts_tables_and_dataframes(spark):
    df = spark.createDataFrame([(2, "a")], "tourists_count_cr int, city string")
    spark.sql("CREATE DATABASE landing")
    df.write.saveAsTable("landing.tourism_cities")
    source_mappings = [
        {"tourism_cities": location}
        for location in ("table:landing.tourism_cities", df)
    ]
    for source in ("table:landing", *source_mappings):
        assert_rows(read_input(spark, source, "tourism_cities"), [("a", 2.0)])


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    schema = "count_id long, city string, hour_start timestamp, rides long"
    counts_df = spark.createDataFrame(
        [(1, "a", datetime(2024, 1, 1, 9, tzinfo=UTC), 2)], schema
    )
    result = read_input(spark, {"ride_counts": counts_df}, "ride_counts")
    assert_rows(result, [(1, "a", datetime(2024, 1, 1, 9), 2)])


def test_error_names_the_missing_input_or_column(spark, tmp_path):
    (tmp_path / "safety.csv").write_text("city,safety_index\na,1\n")
    with pytest.raises(InputError, match="poi not found"):
        read_input(spark, tmp_path, "poi")
    with pytest.raises(InputError, match="lacks the columns crime_rate"):
        read_input(spark, tmp_path, "safety")


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    def split_with_csv_module(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," ', repeat=length)
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    actual = dict(collect_rows(df.withColumn("fields", split_fields(col("line")))))
    assert actual == {line: split_with_csv_module(line) for line in lines}


def test_split_fields_handles_very_long_quoted_line(spark):
    line = ",".join(['"' + 'x""' * 50_000 + '"'] + ['"y"'] * 50_000)
    fields_df = spark.createDataFrame([(line,)], "line string").select(
        split_fields(col("line"))
    )
    assert fields_df.first()[0] == ['x"' * 50_000] + ["y"] * 50_000


def test_loading_from_directory_matches_loading_from_table(spark, awkward, tmp_path):
    for file_id, name, _, content in FEED_FILES:
        delivery_dir = tmp_path / "deliveries" / str(file_id)
        delivery_dir.mkdir(parents=True)
        (delivery_dir / name).write_bytes((content or "").encode())
    expected = collect_rows(poi_load_job(spark, awkward).drop("file_id"))
    assert_rows(poi_load_job(spark, tmp_path).drop("file_id"), expected)


def test_large_file_is_parsed_across_multiple_partitions(
    spark, tmp_path, monkeypatch, many_partitions
):
    header = "\ufeffpg_count,city,office_count,col_uni_count,malls_count"
    lines = [header, *(f"{n},é{n},1,2,3" if n % 7 else "" for n in range(2, 3000))]
    (tmp_path / "deliveries").mkdir()
    (tmp_path / "deliveries" / "poi.csv").write_bytes("\r\n".join(lines).encode())
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(deliveries, "PART_LINES", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        loaded_df = poi_load_job(spark, tmp_path).drop("file_id")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(n, f"é{n}", 1, n, 2, 3) for n in range(2, 3000) if n % 7]
    assert_rows(loaded_df, expected)
    assert loaded_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows(feed_header_drift(spark, tmp_path).select("files"), [(1,)])
    assert_rows(
        csv_schema_inference(spark, tmp_path).select("value_count"),
        [(len(expected),)] * 5,
    )
