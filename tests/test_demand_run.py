"""Test the demand run's results, output files and recovery on an example of four fictional cities."""

import csv
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from curbscore import Clock, DemandModel, Outputs
from curbscore.model import demand
from curbscore.plans.shortlist import datasets, publish, run
from curbscore.plans.shortlist.ingest import transport_ingest_job
from curbscore.plans.weather.readings import response_time_scores
from curbscore.sources.inputs import InputError
from curbscore.sources.schemas import FEED_SCHEMAS
from tests.support import (
    MORNING,
    assert_rows,
    get_file_mtimes,
    find_temp_files,
    make_population_page,
    make_payload,
    make_response,
    write_inputs,
)

MODEL = DemandModel(population_picks=4, tourism_picks=2, shortlist_size=4)
MIDNIGHT = Clock(datetime(2024, 1, 14, 18, 30), "Asia/Kolkata")
POPULATION_PAGE = make_population_page(
    ("Alder (Old Town)", "North", "1,23,45,678"),
    ("<a>Birch</a>", "North", "9.876.543"),
    ("Cedar", "North", "4,199,999"),
    ("Noted", "North", "3,000,000[2]"),
    ("Dogwood", "North", "2,500,000"),
    ("Elm", "North", "1,900,000"),
)
EXAMPLE_INPUTS = {
    "population_pages": [(1, POPULATION_PAGE)],
    "weather_payloads": [
        make_response(1, "elm", 0, make_payload(30, 2)),
        make_response(2, "cedar", 0, make_payload(19.9)),
        make_response(3, "alder", 0, make_payload(30.1, 10.5)),
        make_response(4, "birch", 0, '{"cod":"404"}'),
        make_response(5, "fir", 0, make_payload(25)),
        make_response(6, "fir", 1, '{"cod":"404"}'),
    ],
    "tourism_cities": [
        ("Elm", 9),
        ("Cedar", 6.5),
        ("Alder", 2),
        ("Fir", 2),
        ("Dogwood", 0.5),
    ],
    "third_parties": [
        ("Alder", 900, 1100),
        ("Birch", 400, 600),
        ("Cedar", 300, None),
        ("Elm", 150, 350),
        ("Fir", 200, 300),
    ],
    "movements": [
        ("Alder", 2, 9, 900, 310),
        ("Birch", 1, 5, 420, 180),
        ("Cedar", 1, 3, 60, 95),
    ],
    "poi": [
        ("Alder", 4100, 9000, 510, 150),
        (" BIRCH ", 2200, 6100, 330, 80),
        ("Cedar", 900, 2500, 120, 30),
        ("Elm", 400, 1800, 90, 10),
        ("elm", 100, 200, 10, 5),
    ],
    "safety": [
        ("Alder", 40, 70),
        ("Birch", 55, 35),
        ("Cedar", 71, 20),
        ("Elm", 80, 25),
    ],
}
EXPECTED_AT_NINE = [
    ("alder", 3, 34.23, 1, 37.49),
    ("birch", 4, 21.78, 2, 23.86),
    ("cedar", 2, 17.70, 3, 19.39),
    ("elm", 1, 17.59, 4, 19.27),
]
EXPECTED_AT_MIDNIGHT = [
    ("alder", 0, 33.40, 37.97),
    ("birch", 0, 20.95, 23.82),
    ("cedar", 0, 16.86, 19.17),
    ("elm", 0, 16.75, 19.04),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), EXAMPLE_INPUTS)


def with_csv_feeds(example_dir, csv_dir):
    source = {name: example_dir / f"{name}.parquet" for name in run.RAW_INPUTS}
    for feed, schema in FEED_SCHEMAS.items():
        source[feed] = csv_dir / f"{feed}.csv"
        with source[feed].open("w", newline="") as file:
            csv.writer(file).writerows([schema.names, *EXAMPLE_INPUTS[feed]])
    return source


def test_run_from_csv_feeds_publishes_all_outputs(spark, example, outputs, tmp_path):
    source = with_csv_feeds(example, tmp_path)
    assert_rows(
        run.demand_end_to_end(spark, source, outputs, MODEL, MORNING), EXPECTED_AT_NINE
    )

    def read_lines(name):
        return (tmp_path / "out" / name).read_text().splitlines()

    assert read_lines("cities.csv") == [
        "city,tourists_count_cr,population_L",
        "alder,2.0,123",
        "birch,1.0,98",
        "cedar,6.5,41",
        "elm,9.0,15",
    ]
    assert read_lines("silver_all_scores.csv")[1:] == [
        "alder,27.61,50.0,5.71,55.92,48.05,14.11",
        "birch,20.39,25.0,0.0,30.69,30.42,24.19",
        "cedar,24.97,0.0,42.86,13.39,12.4,30.44",
        "elm,27.03,12.5,51.43,0.0,8.03,31.25",
    ]
    assert [line[-1] for line in read_lines("final_expected_demand.csv")[1:]] == list(
        "1234"
    )
    assert_rows(
        spark.table("silver_all_scores").filter("city = 'birch'"),
        [("birch", 20.39, 30.69, 30.42, 25.0, None, 24.19, 8.33, 21.78)],
    )
    assert_rows(
        spark.table("weather_failures").select("city", "code"), [("birch", "404")]
    )
    assert all(
        outputs.is_complete(d) for stage in run.STAGE_OUTPUTS.values() for d in stage
    )
    assert not find_temp_files(tmp_path)


def test_failed_rerun_resumes_with_its_saved_clock(
    spark, example, outputs, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    run.demand_end_to_end(spark, example, outputs, replace(MODEL, shortlist_size=3))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(publish, "publish_contribution", raise_connection_error)
        run.demand_end_to_end(spark, example, outputs, MODEL, MIDNIGHT)
    assert_rows(run.resume_demand_run(spark, example, outputs), EXPECTED_AT_MIDNIGHT)


def test_resume_recomputes_only_incomplete_outputs(spark, example, outputs, tmp_path):
    run.score_matrix_job(spark, example, outputs, MODEL, MIDNIGHT)
    (tmp_path / "out" / datasets.POI.name / "_SUCCESS").unlink()
    mtimes_before = get_file_mtimes(tmp_path / "out")

    assert_rows(run.resume_demand_run(spark, example, outputs), EXPECTED_AT_MIDNIGHT)
    mtimes_after = get_file_mtimes(tmp_path / "out")
    rewritten = {
        path.split("/")[0] for path, _ in mtimes_before.items() - mtimes_after.items()
    }
    assert rewritten == {datasets.POI.name, "_run"}

    spark.sql("CREATE DATABASE after_restart")
    restarted_outputs = Outputs(spark, outputs.root, database="after_restart")
    assert_rows(
        run.resume_demand_run(spark, example, restarted_outputs), EXPECTED_AT_MIDNIGHT
    )
    assert get_file_mtimes(tmp_path / "out") == mtimes_after
    assert spark.table("after_restart.cities").count() == 4
    assert spark.table("after_restart.transport").count() == 3


def test_rescore_for_new_hour_uses_only_stored_scores(
    spark, outputs, tmp_path, monkeypatch
):
    raw_dir = write_inputs(tmp_path / "raw", EXAMPLE_INPUTS)
    model_without_5am = replace(
        MODEL, hour_values=(0,) * 5 + (None,) + MODEL.hour_values[6:]
    )
    run.demand_end_to_end(spark, raw_dir, outputs, model_without_5am, MORNING)
    raw_dir.rename(tmp_path / "archived")
    mtimes_before = get_file_mtimes(tmp_path / "out")

    with pytest.raises(ValueError, match="hour 5 has no time score"):
        run.demand_rescore_job(spark, outputs, Clock(datetime(2024, 1, 15, 5)))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        failing_cols = {"contribution": raise_error("lost").cast("double")}
        patch.setattr(
            demand,
            "demand_contribution",
            lambda ranked_df, _: ranked_df.withColumns(failing_cols),
        )
        run.demand_rescore_job(spark, outputs, MIDNIGHT)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before

    monkeypatch.setattr(Clock, "now", lambda: MIDNIGHT)
    result_df = run.demand_rescore_job(spark, outputs)
    assert_rows(
        result_df.select("city", "run_hour", "expected_demand", "contribution"),
        EXPECTED_AT_MIDNIGHT,
    )
    assert_rows(
        result_df.filter("city = 'birch'"),
        [("birch", 0, 20.39, 30.69, 30.42, 25.0, None, 24.19, 0.0, 20.95, 2, 23.82)],
    )
    changed_files = mtimes_before.items() - get_file_mtimes(tmp_path / "out").items()
    published = (datasets.DEMAND_FILE, datasets.REPORT, datasets.CONTRIBUTION_FILE)
    rewritten = {
        path.split("/")[0] for path, _ in changed_files if not path.startswith(".")
    }
    assert rewritten == {"_run", *(dataset.name for dataset in published)}


def test_missing_column_fails_before_writing_output(spark, example, outputs, tmp_path):
    source = with_csv_feeds(example, tmp_path)
    source["safety"].write_text("city,safety_index\nAlder,40\n")
    with pytest.raises(InputError, match="crime_rate"):
        run.demand_end_to_end(spark, source, outputs)
    assert not (tmp_path / "out").exists()


def test_resume_without_previous_run_raises(spark, example, outputs):
    with pytest.raises(FileNotFoundError, match="no run to resume"):
        run.resume_demand_run(spark, example, outputs)


@pytest.mark.parametrize(
    "job", [publish.expected_demand_job, run.demand_end_to_end, response_time_scores]
)
def test_hour_without_time_score_raises(spark, example, job):
    evening_only_model = replace(MODEL, hour_values=(None,) * 18 + (1,) * 6)
    clock_kwargs = {} if job is response_time_scores else {"clock": MORNING}
    with pytest.raises(Exception, match="has no time score"):
        job(spark, example, model=evening_only_model, **clock_kwargs).collect()


def test_transport_ingest_supports_single_file_output(
    spark, example, outputs, tmp_path
):
    transport_ingest_job(spark, example, outputs, single_file=True)
    assert (
        "Cedar,1,3,60,95,12000,142500"
        in (tmp_path / "out" / "transport.csv").read_text()
    )
    assert not find_temp_files(tmp_path)
