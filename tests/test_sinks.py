"""Tests for CSV exports, catalog tables and versioned tables."""

import csv
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from curbscore import Outputs
from curbscore.operators.joins import KeyFilter
from curbscore.sinks.batch_log import BatchLog
from curbscore.sinks.batches import Batch, UnexpectedBatchError
from curbscore.sinks.csv_export import read_csv_export, write_csv_file, write_csv_folder
from curbscore.sinks.outputs import Dataset
from curbscore.sinks.versioned import VersionedTable, partition_by_hash
from tests.support import (
    assert_rows,
    at,
    get_file_mtimes,
    find_temp_files,
    collect_rows,
)

COUNTS_SCHEMA = "key string, n long"
FIRST = Batch("a stream", 0)
SECOND = Batch("a stream", 1)
UNEXPECTED_BATCHES = [FIRST, *(Batch("another stream", number) for number in range(3))]


def add_counts(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def failing(rows):
    return rows.withColumn("n", raise_error("lost").cast("long"))


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    alphabet = ['"', ",", "\n", "\r", " ", "\t", "\\", "#", "é", "\ufeff"]
    texts = [
        "".join(chars) for size in range(4) for chars in product(alphabet, repeat=size)
    ]
    texts += [None, "null", "a\0b", "\0", "\x01", "\x85", "x" * 100_000]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number long, last string")
    path = tmp_path / "texts.csv"
    write_csv_file(df, str(path), ["number"])
    assert collect_rows(read_csv_export(spark, str(path), df.schema)) == rows
    with path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["last"] for row in csv.DictReader(csv_file)] == [
            text or "" for text in texts
        ]


def test_failed_export_preserves_existing_file(spark, tmp_path):
    path = tmp_path / "counts.csv"
    df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    write_csv_file(df, str(path))
    with pytest.raises(Exception, match="lost"):
        write_csv_file(failing(df), str(path))
    assert path.read_text() == "key,n\na,1\n"
    write_csv_file(df.limit(0), str(path))
    assert path.read_text() == "key,n\n"
    assert not find_temp_files(tmp_path)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_write_overwrites_table_data_and_schema(spark, tmp_path, table_format):
    name = f"replaced_{table_format}"
    spark.range(3).write.saveAsTable(name)
    outputs = Outputs(spark, tmp_path / "a folder", table_format=table_format)
    for key in "ab":
        outputs.write(
            Dataset(name, COUNTS_SCHEMA),
            spark.createDataFrame([(key, 1)], COUNTS_SCHEMA),
        )
    assert_rows(spark.table(name), [("b", 1)])
    assert_rows(outputs.read(Dataset(name, COUNTS_SCHEMA)), [("b", 1)])


def test_partially_written_table_is_not_published(spark, outputs, tmp_path):
    dataset = Dataset("broken_off", COUNTS_SCHEMA)
    df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    with pytest.raises(Exception, match="lost"):
        outputs.write(dataset, df.union(failing(df)))
    assert not spark.catalog.tableExists(dataset.name)
    assert not (tmp_path / "out" / dataset.name).exists()
    with pytest.raises(FileNotFoundError):
        outputs.read(dataset)


def test_failed_rerun_preserves_previous_output(spark, outputs, tmp_path):
    dataset = Dataset("written_before", COUNTS_SCHEMA)
    counts_df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    partition_cols = {"day": lit(at(0).date())}
    writers = [
        lambda df: outputs.write(dataset, df),
        lambda df: write_csv_folder(df, outputs.path("export")),
        lambda df: outputs.replace_days(
            "history", df.withColumns(partition_cols), None
        ),
        lambda df: outputs.replace_days(
            "history", df.withColumns(partition_cols), [at(0).date()]
        ),
    ]
    for write in writers:
        write(counts_df)
        mtimes_before = get_file_mtimes(tmp_path)
        with pytest.raises(Exception, match="lost"):
            write(counts_df.union(failing(counts_df)).coalesce(1))
        assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows(spark.table(dataset.name), [("a", 1)])
    assert_rows(outputs.read(dataset), [("a", 1)])


def test_failed_swap_restores_original_folder(spark, outputs):
    outputs.replace_table("swapped", spark.range(3))
    with pytest.raises(Exception, match="nowhere"):
        outputs.files.swap_folder(outputs.path("nowhere"), outputs.path("swapped"))
    assert spark.read.parquet(outputs.path("swapped")).count() == 3


def test_replace_table_deletes_only_data_from_current_run(spark, outputs, tmp_path):
    for row_count in (1, 2):
        outputs.replace_table("kept_aside", spark.range(row_count))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["kept_aside"]
    assert (
        Outputs(spark, outputs.root).replace_table("kept_aside", spark.range(3)).count()
        == 3
    )
    (superseded_path,) = tmp_path.glob("out/_superseded/*/kept_aside")
    assert spark.read.parquet(str(superseded_path)).count() == 2


def test_replace_table_preserves_temp_view_with_same_name(spark, outputs):
    spark.range(3).createOrReplaceTempView("namesake")
    assert outputs.replace_table("namesake", spark.range(1)).count() == 1
    assert spark.table("namesake").count() == 3


def test_batch_log_append_is_idempotent(spark, outputs):
    df = spark.createDataFrame([(at(1),), (at(25),)], "time timestamp_ntz")
    log = BatchLog(outputs, "log", df.schema, "time")
    assert log.read().count() == 0
    for batch in (FIRST, SECOND, SECOND):
        log.append(df, batch)
    for batch in UNEXPECTED_BATCHES:
        with pytest.raises(UnexpectedBatchError):
            log.append(df.limit(1), batch)
    assert_rows(log.read({"2024-01-02", "2024-01-03"}), [(at(25),)] * 2)
    assert spark.read.parquet(outputs.path("log")).count() == 4


class TestVersionedTable:
    @pytest.fixture(autouse=True)
    def table(self, spark, outputs):
        table = VersionedTable(
            outputs, "counts", COUNTS_SCHEMA, partition_by_hash("key", 4)
        )
        df = spark.createDataFrame([(key, 1) for key in "abcdefgh"], COUNTS_SCHEMA)
        table.merge(df, ["key"], add_counts, FIRST)
        return table

    @pytest.fixture
    def change(self, spark):
        return spark.createDataFrame([("a", 10)], COUNTS_SCHEMA)

    def test_merge_rewrites_only_affected_buckets(self, table, change):
        files_before = set(table.read().inputFiles())
        table.merge(change, ["key"], add_counts, SECOND)
        assert (
            len(files_before) > 1
            and len(files_before - set(table.read().inputFiles())) == 1
        )
        assert dict(collect_rows(table.read())) == dict.fromkeys("bcdefgh", 1) | {
            "a": 11
        }

    def test_batch_replay_is_idempotent(self, table, change, outputs):
        table.merge(change, ["key"], add_counts, SECOND)
        reopened = VersionedTable(outputs, "counts", COUNTS_SCHEMA)
        reopened.merge(change, ["key"], add_counts, SECOND)
        assert dict(collect_rows(reopened.read()))["a"] == 11

    def test_rejects_out_of_sequence_batch(self, table, change, outputs):
        table.merge(change, ["key"], add_counts, SECOND)
        for batch in UNEXPECTED_BATCHES:
            with pytest.raises(UnexpectedBatchError):
                VersionedTable(outputs, "counts").merge(
                    change, ["key"], add_counts, batch
                )

    def test_noop_merge_writes_no_files(self, table, change, tmp_path):
        mtimes_before = get_file_mtimes(tmp_path)
        table.merge(change.withColumn("n", lit(0)), ["key"], add_counts, SECOND)
        assert get_file_mtimes(tmp_path) == mtimes_before

    def test_keeps_bucketing_when_reopened_with_different_bucket_count(
        self, change, outputs
    ):
        reopened = VersionedTable(
            outputs, "counts", COUNTS_SCHEMA, partition_by_hash("key", 97)
        )
        reopened.merge(change, ["key"], add_counts)
        assert collect_rows(reopened.read().filter("key = 'a'")) == [("a", 11)]

    def test_failed_merge_leaves_table_unchanged(self, table, change, tmp_path):
        mtimes_before = get_file_mtimes(tmp_path)
        with pytest.raises(Exception, match="lost"):
            table.merge(change, ["key"], failing, SECOND)
        assert get_file_mtimes(tmp_path) == mtimes_before
        assert table.read().count() == 8

    def test_second_concurrent_commit_fails(self, table, change, outputs):
        concurrent_writer = VersionedTable(outputs, "counts", COUNTS_SCHEMA)
        table.merge(change, ["key"], add_counts)
        with pytest.raises(Exception, match="already exists"):
            concurrent_writer.overwrite(change)
        assert VersionedTable(outputs, "counts").read().count() == 8

    def test_deletes_only_superseded_data_from_current_run(
        self, change, outputs, tmp_path
    ):
        previous_run_mtimes = get_file_mtimes(tmp_path)
        reopened = VersionedTable(outputs, "counts", COUNTS_SCHEMA)
        for _ in range(4):
            reopened.overwrite(change)
        assert previous_run_mtimes.items() <= get_file_mtimes(tmp_path).items()
        assert (
            len(list(tmp_path.rglob("data-*")))
            == len(list(tmp_path.rglob("*.json")))
            == 3
        )

    def test_revise_rejects_writes_to_retained_partition(self, table, change):
        with pytest.raises(ValueError, match="to be kept"):
            table.revise((), KeyFilter(change, "key"), lambda _: change)
