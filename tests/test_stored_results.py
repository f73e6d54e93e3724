"""Tests for rerunning jobs against the same output location."""

from datetime import date

import pytest

from curbscore.jobs import JOBS
from curbscore.plans.feeds.loading import feed_lines_validate
from curbscore.plans.feeds.revenue import ranked_csv_export, revenue_upsert
from curbscore.plans.feeds.safety import safety_history
from curbscore.plans.market.all_cities import MATRIX, all_city_score_matrix
from curbscore.plans.market.breakdowns import demand_by_state
from curbscore.plans.shortlist.backfill import hourly_demand_backfill
from curbscore.plans.shortlist.ingest import tourism_table
from curbscore.plans.weather.history import daily_weather_scores
from curbscore.plans.weather.readings import weather_rejects
from tests.awkward_inputs import EDGE_CASE_INPUTS, FEED_FILES, WEATHER
from tests.support import (
    MORNING,
    assert_matches_sql,
    assert_rows,
    at,
    get_file_mtimes,
    find_temp_files,
    make_payload,
    make_response,
    collect_rows,
    run_reference_sql,
    write_inputs,
)


@pytest.mark.parametrize("job", [revenue_upsert, safety_history])
def test_handles_late_and_duplicate_deliveries(spark, awkward, outputs, tmp_path, job):
    for run_index, file_ids in enumerate([{9, 11, 12}, {10, 14}, {9, 13, 14}]):
        files = [row for row in FEED_FILES if row[0] in file_ids]
        source = write_inputs(
            tmp_path / str(run_index), EDGE_CASE_INPUTS | {"feed_files": files}
        )
        result = job(spark, source, outputs)
    assert_matches_sql(result, job.__name__, awkward)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    job(spark, source, outputs)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_tourism_table_can_be_rebuilt_from_its_own_output(spark, awkward, outputs):
    tourism_table(spark, awkward, outputs)
    rebuilt_df = tourism_table(
        spark, {"tourism_cities": "table:tourism_city"}, outputs.root
    )
    assert_matches_sql(rebuilt_df, "tourism_table", awkward)


def test_backfill_clears_day_with_no_input_rows(spark, outputs, tmp_path):
    responses = [
        make_response(1, "alder", 20, make_payload(25)),
        make_response(2, "birch", 30, make_payload(25)),
    ]
    daily_weather_scores(
        spark, write_inputs(tmp_path / "all", {"weather_payloads": responses}), outputs
    )
    empty_source = write_inputs(tmp_path / "withdrawn", {})
    backfilled_df = daily_weather_scores(
        spark, empty_source, outputs.root, days=[date(2024, 1, 2)]
    )
    assert_rows(backfilled_df, [(date(2024, 1, 1), "alder", 1, 100.0, 100.0)])


def test_corrected_demand_matches_manually_corrected_feeds(spark, outputs, tmp_path):
    tourism_header = "city,tourists_count_cr\n"
    safety_header = "city,safety_index,crime_rate\n"
    original_inputs = {
        "tourism_cities": [("Alder", 3.0), ("Birch", 1.0)],
        "safety": [
            ("Alder", 90, 0),
            (" ALDER", 80, 0),
            ("Birch", 10, 10),
            (None, 50, 50),
        ],
        "feed_files": [
            (
                1,
                "safety.csv",
                at(2),
                safety_header + "alder,30,30\nAlder,20,70\nBirch,x,1",
            ),
            (2, "safety.csv", at(1), safety_header + "alder,99,0"),
            (3, "tourism_cities.csv", at(1), tourism_header + "Alder,3\nCedar,9"),
        ],
    }
    corrected_inputs = {
        "tourism_cities": [("alder", 3.0), ("Birch", 1.0), ("cedar", 9.0)],
        "safety": [("alder", 20, 70), ("Birch", 10, 10), (None, 50, 50)],
    }
    folders = [
        write_inputs(tmp_path / str(n), tables)
        for n, tables in enumerate([original_inputs, corrected_inputs])
    ]
    old_df, new_df = (
        run_reference_sql("all_city_demand", folder) for folder in folders
    )
    result = JOBS["demand_corrections_job"](spark, folders[0], outputs, clock=MORNING)

    demand_cols = [
        "city",
        "base_demand",
        "expected_demand",
        "contribution",
        "demand_rank",
    ]
    assert_rows(result.select(demand_cols), collect_rows(new_df.select(demand_cols)))
    old_rows = collect_rows(old_df.select(["city", "base_demand", "demand_rank"]))
    assert_rows(
        result.select("city", "old_demand", "old_rank"),
        [*old_rows, ("cedar", None, None)],
    )
    counts = dict(collect_rows(result.select("city", "corrected_feeds")))
    assert counts == {"alder": 2, "birch": 0, "cedar": 1}
    for feed, rows in corrected_inputs.items():
        assert_rows(spark.table(f"corrected_{feed}"), rows)


def test_jobs_accept_decoded_log_as_input(spark, awkward, outputs, tmp_path):
    assert JOBS["decoded_weather"](spark, awkward, outputs).count() == len(WEATHER)
    source_without_log = write_inputs(
        tmp_path / "rest", EDGE_CASE_INPUTS | {"weather_payloads": []}
    )
    source = {
        "*": source_without_log,
        "decoded_weather": outputs.path("decoded_weather"),
    }
    for name in (
        "weather_readings",
        "weather_rejects",
        "weather_ingest_job",
        "city_alias_groups",
    ):
        assert_matches_sql(JOBS[name](spark, source), name, awkward)


def test_views_accept_stored_matrix_as_input(spark, tiny, outputs):
    all_city_score_matrix(spark, tiny, outputs)
    source = {MATRIX.name: outputs.path(MATRIX.name)}
    assert_matches_sql(demand_by_state(spark, source), "demand_by_state", tiny)


def test_validation_rerun_does_not_duplicate_lines(spark, awkward, outputs):
    for _ in range(2):
        status_df = feed_lines_validate(spark, awkward, outputs)
    quarantine_df = spark.table("feed_quarantine")
    assert quarantine_df.count() == status_df.filter("status <> 'ok'").count()
    assert_rows(quarantine_df.filter("file_id = 15").select("line"), [("Alder,1",)])
    revenue_df = (
        spark.table("third_parties_lines")
        .filter("city = 'oak'")
        .select("revenue_delivery_apps")
    )
    assert_rows(revenue_df, [(2**53 + 1,)])


def test_quarantine_preserves_raw_payloads(spark, awkward, outputs):
    weather_rejects(spark, awkward, outputs)
    quarantine_df = spark.table("weather_quarantine").filter("response_id = 4")
    assert_rows(quarantine_df.select("payload"), [('{"cod":429}',)])


@pytest.mark.parametrize("job", [daily_weather_scores, hourly_demand_backfill])
def test_backfill_overwrites_only_requested_day_partition(
    spark, outputs, tmp_path, job
):
    responses = [
        make_response(1, "alder", 20, make_payload(25)),
        make_response(2, "birch", 30, make_payload(25)),
    ]
    updated_responses = [
        *responses,
        make_response(3, "birch", 26, make_payload(40, 20)),
    ]
    initial_source, updated_source = (
        write_inputs(tmp_path / name, EDGE_CASE_INPUTS | {"weather_payloads": rows})
        for name, rows in (("before", responses), ("after", updated_responses))
    )
    job(spark, initial_source, outputs)
    (first_partition,) = tmp_path.rglob("day=2024-01-01")
    mtimes_before = get_file_mtimes(first_partition)
    assert_matches_sql(
        job(spark, updated_source, outputs, days=[date(2024, 1, 2)]),
        job.__name__,
        updated_source,
    )
    assert get_file_mtimes(first_partition) == mtimes_before


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("single_file", [False, True])
def test_ranked_csv_export_is_sorted(
    spark, sample, empty, outputs, tmp_path, single_file
):
    def read_exported_files():
        files = sorted(tmp_path.rglob("*.csv"))
        return [path.read_text("utf-8").split("\n")[:-1] for path in files]

    row_count = ranked_csv_export(spark, sample, outputs, single_file).count()
    assert (len(read_exported_files()) == 1) == single_file
    row_numbers = [
        int(line.split(",")[0]) for lines in read_exported_files() for line in lines[1:]
    ]
    assert row_numbers == list(range(1, row_count + 1))

    ranked_csv_export(spark, empty, outputs, single_file)
    assert read_exported_files() == [["row_no,city,city_revenue"]]
    assert not find_temp_files(tmp_path)
