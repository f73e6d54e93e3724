"""Check that streams match batch results regardless of batching, arrival order and restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbscore import Clock
from curbscore.execution import materialize
from curbscore.jobs import JOBS
from curbscore.sinks import versioned
from curbscore.sinks.batch_log import BatchLog
from curbscore.sinks.versioned import VersionedTable
from curbscore.sources.schemas import INPUT_SCHEMAS
from curbscore.streaming import changes
from curbscore.streaming.periods import stream_hourly_weather
from curbscore.streaming.runner import StreamOptions
from tests.support import (
    MORNING,
    assert_matches_sql,
    assert_rows,
    at,
    make_input_table,
    make_payload,
    make_response,
    collect_rows,
    write_inputs,
)

STREAM_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_INPUTS = ("weather_payloads", "feed_files", "ride_counts")
REDELIVERED_ROW_COUNTS = {"weather_payloads": 40}
CRASH_AFTER = {"stream_weather_ingest": (BatchLog, "append")}
ONE_FILE_AT_A_TIME = StreamOptions(max_files_per_batch=1, buckets=3)


def write_file_atomically(table, folder):
    """Write a Parquet file under a temporary name, then rename it once it is complete."""
    folder.mkdir(exist_ok=True)
    name = f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(table, folder / "_arriving")
    (folder / "_arriving").rename(folder / name)


def split_into_three_batches(table, num_redelivered):
    """Split a table into three shuffled batches, optionally with redelivered rows.

    The first two batches hold most of the rows and overlap by `num_redelivered`. The third holds
    a small sample from the table's second half, with up to `num_redelivered` rows duplicated.
    """
    rng = random.Random(0)
    indices = rng.sample(range(len(table)), len(table))
    held_out = [index for index in indices if index > len(indices) / 2][
        : len(indices) // 10
    ]
    indices = [index for index in indices if index not in held_out]
    midpoint = len(indices) // 2
    return [
        table.take(batch)
        for batch in (
            indices[:midpoint],
            indices[midpoint - num_redelivered :],
            held_out + held_out[:num_redelivered],
        )
    ]


def fail_after_second_write(write):
    """Wrap a sink write to raise after the second batch is written but before it is checkpointed."""

    def write_and_crash(*args):
        write(*args)
        if args[-1].number == 1:
            raise ConnectionError("crashed")

    return write_and_crash


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_handles_out_of_order_data_and_crash_recovery(
    spark, tiny, outputs, tmp_path, monkeypatch, name
):
    source = {table: tiny / f"{table}.parquet" for table in INPUT_SCHEMAS}
    batches = {
        table: split_into_three_batches(
            pq.read_table(source[table]), REDELIVERED_ROW_COUNTS.get(table, 0)
        )
        for table in STREAMED_INPUTS
    }
    source |= {table: tmp_path / table for table in STREAMED_INPUTS}
    for table in STREAMED_INPUTS:
        for batch in batches[table][:2]:
            write_file_atomically(batch, source[table])
    clock_kwargs = {"clock": MORNING} if name == "stream_live_demand" else {}
    job = partial(
        JOBS[name], spark, source, outputs, options=ONE_FILE_AT_A_TIME, **clock_kwargs
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        sink, method = CRASH_AFTER.get(name, (VersionedTable, "revise"))
        patch.setattr(sink, method, fail_after_second_write(getattr(sink, method)))
        job()

    for table in STREAMED_INPUTS:
        write_file_atomically(batches[table][2], source[table])
    assert_matches_sql(job(), name, tiny)


def test_counts_late_and_duplicate_responses_once_and_fails_on_lost_checkpoint(
    spark, outputs, tmp_path
):
    source = {"weather_payloads": tmp_path / "log"}
    for hours in ([90_000], [90_000, 1]):
        rows = [make_response(hour, "alder", hour, make_payload(25)) for hour in hours]
        write_file_atomically(
            make_input_table("weather_payloads", rows), source["weather_payloads"]
        )
        result = stream_hourly_weather(spark, source, outputs)
    assert sorted(collect_rows(result.select("hour_start", "readings"))) == [
        (at(1), 1),
        (at(90_000), 1),
    ]

    (tmp_path / "out" / "_streams").rename(tmp_path / "mislaid")
    with pytest.raises(
        StreamingQueryException, match="restore the stream's checkpoint"
    ):
        stream_hourly_weather(spark, source, outputs)


@pytest.mark.parametrize(
    "table",
    [
        "marks_changes",
        "rain_spells",
        "hourly_weather",
        "rides_with_weather",
        "latest_weather",
    ],
)
def test_late_reading_recomputes_few_rows_and_rewrites_one_partition(
    spark, outputs, tmp_path, monkeypatch, table
):
    source = {"weather_payloads": tmp_path / "log", "ride_counts": tmp_path / "counts"}
    city_hours = list(
        enumerate((f"city {n}", 24 * day + 5) for n in range(500) for day in range(4))
    )
    responses = [
        make_response(row_id, city, hour, make_payload(hour, 1))
        for row_id, (city, hour) in city_hours
    ]
    counts = [
        (row_id, city, at(hour), 3)
        for row_id, (city, hour) in [*city_hours, (-1, ("new", 29))]
    ]
    write_file_atomically(
        make_input_table("weather_payloads", responses), source["weather_payloads"]
    )
    write_file_atomically(
        make_input_table("ride_counts", counts), source["ride_counts"]
    )
    job = partial(
        JOBS[f"stream_{table}"], spark, source, outputs, options=ONE_FILE_AT_A_TIME
    )
    files_before = set(job().inputFiles())

    recomputed_dfs = []
    monkeypatch.setattr(
        versioned,
        "materialize",
        lambda df: recomputed_dfs.append(materialize(df)) or recomputed_dfs[-1],
    )
    late_batch = [make_response(-1, "new", 29.5, make_payload(25, 1))]
    write_file_atomically(
        make_input_table("weather_payloads", late_batch), source["weather_payloads"]
    )
    new_files = set(job().inputFiles()) - files_before
    assert 0 < sum(df.count() for df in recomputed_dfs) <= 2
    assert len({path.rpartition("/")[0] for path in new_files}) == 1


@pytest.mark.parametrize("name", ["stream_marks_changes", "stream_rides_with_weather"])
def test_small_partition_is_written_as_single_file(spark, tiny, outputs, name):
    files = JOBS[name](spark, tiny, outputs, options=ONE_FILE_AT_A_TIME).inputFiles()
    assert 0 < len(files) == len({path.rpartition("/")[0] for path in files})


@pytest.fixture
def rows_read_from_logs(monkeypatch):
    """Record the row count of each `BatchLog.read` call."""
    row_counts, original_read = [], BatchLog.read

    def read_and_count(*args, **kwargs):
        df = original_read(*args, **kwargs)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(BatchLog, "read", read_and_count)
    return row_counts


def test_marks_replay_does_not_reread_current_batch(
    spark, outputs, tmp_path, rows_read_from_logs
):
    # Synthetic responses, including duplicates, missing cities and a null payload.
    first_batch = [
        *[make_response(1, "Alder", 1, make_payload(25))] * 2,
        make_response(2, " alder", 30, make_payload(45, 20)),
        make_response(3, "birch", 2, make_payload(25)),
        make_response(4, None, 2, make_payload(45)),
        make_response(5, " ", 3, make_payload(25)),
        make_response(6, "birch", 3, None),
    ]
    late_batch = [
        first_batch[0],
        make_response(7, "alder", 29, make_payload(45, 20)),
        make_response(8, "birch", 26, make_payload(45, 20)),
    ]
    source = {"weather_payloads": tmp_path / "log"}
    delivered = []
    for rows, expected_ids in ((first_batch, [(2,)]), (late_batch, [(7,), (8,)])):
        write_file_atomically(
            make_input_table("weather_payloads", rows), source["weather_payloads"]
        )
        delivered += rows
        result = JOBS["stream_marks_changes"](spark, source, outputs)
        assert_rows(result.select("response_id"), expected_ids)
        folder = write_inputs(tmp_path / "in", {"weather_payloads": delivered})
        assert_matches_sql(result, "stream_marks_changes", folder)
    assert rows_read_from_logs == [0, 1]


def test_replay_scans_stored_changes_once_and_skips_scan_for_new_table(
    spark, outputs, tmp_path, monkeypatch
):
    plans, change_points = [], changes.change_points

    def capture_plan(timeline, *args):
        plans.append(timeline._jdf.queryExecution().optimizedPlan().toString())
        return change_points(timeline, *args)

    monkeypatch.setattr(changes, "change_points", capture_plan)
    # Synthetic responses: a duplicate, a missing city, then a reading older than the city's first.
    first_batch = [
        *[make_response(1, "alder", 5, make_payload(25))] * 2,
        make_response(2, None, 6, make_payload(45)),
    ]
    late_batch = [
        make_response(3, "alder", 1, make_payload(45, 20)),
        make_response(4, "", 2, make_payload(25)),
    ]
    source = {"weather_payloads": tmp_path / "log"}
    for rows, expected_ids in ((first_batch, []), (late_batch, [(1,)])):
        write_file_atomically(
            make_input_table("weather_payloads", rows), source["weather_payloads"]
        )
        result = changes.stream_marks_changes(spark, source, outputs)
        assert_rows(result.select("response_id"), expected_ids)
    assert [len(re.findall(r"Relation \[.*old_marks", plan)) for plan in plans] == [
        0,
        1,
    ]


def test_rides_weather_join_does_not_reread_current_batch(
    spark, outputs, tmp_path, rows_read_from_logs
):
    # Synthetic responses and counts, including duplicates, missing values and a non-hour-aligned start.
    first_batch = {
        "weather_payloads": [
            *[make_response(1, "Alder", 24.25, make_payload(25))] * 2,
            make_response(2, "birch", 2, make_payload(45, 20)),
            make_response(3, None, 2, make_payload(45)),
            make_response(4, "birch", 2.5, None),
        ],
        "ride_counts": [
            (1, " alder", at(23.5), 3),
            (2, None, at(2), 1),
            (3, "birch", at(2), None),
        ],
    }
    late_batch = {
        "weather_payloads": [
            first_batch["weather_payloads"][0],
            make_response(5, "alder", 24, make_payload(45, 2)),
        ],
        "ride_counts": [
            (4, "birch", at(2), 0),
            (5, "cedar", at(2), 7),
            (6, "", at(2), 7),
        ],
    }
    source = {name: tmp_path / name for name in first_batch}
    delivered = {name: [] for name in first_batch}
    for tables, expected_readings in (
        (first_batch, [(1, 1)]),
        (late_batch, [(1, 2), (4, 1), (5, 0)]),
    ):
        for name, rows in tables.items():
            write_file_atomically(make_input_table(name, rows), source[name])
            delivered[name] += rows
        result = JOBS["stream_rides_with_weather"](spark, source, outputs)
        assert_rows(result.select("count_id", "readings"), expected_readings)
        folder = write_inputs(tmp_path / "in", delivered)
        assert_matches_sql(result, "stream_rides_with_weather", folder)
    assert rows_read_from_logs == [0, 2]


def test_live_demand_is_published_for_current_hour_before_weather_arrives(
    spark, outputs, tmp_path, monkeypatch
):
    folder = write_inputs(tmp_path / "in", {"tourism_cities": [("Alder", 1.0)]})
    (tmp_path / "log").mkdir()
    monkeypatch.setattr(Clock, "now", lambda zone="UTC": Clock(at(8), zone))
    source = {"*": folder, "weather_payloads": tmp_path / "log"}
    result = JOBS["stream_live_demand"](spark, source, outputs, follow_clock=True)
    assert collect_rows(result) == [("alder", 0.0, 20.5, 100.0)]


def test_polling_stream_picks_up_new_files(spark, outputs, tmp_path):
    log_dir = tmp_path / "log"
    options = StreamOptions(poll_interval="1 second")
    log_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        source = {"weather_payloads": log_dir}
        future = pool.submit(
            JOBS["stream_latest_weather"], spark, source, outputs, options=options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            write_file_atomically(
                make_input_table(
                    "weather_payloads", [make_response(7, "Alder", 1, make_payload(25))]
                ),
                log_dir,
            )
            query.processAllAvailable()
            query.stop()
    assert collect_rows(future.result().select("city", "response_id")) == [("alder", 7)]
