"""Test the command-line interface."""

import inspect
import json

import pyarrow.parquet as pq
import pytest

from curbscore.cli import build_parser, main
from curbscore.jobs import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        help_text = capsys.readouterr().out
        assert "--save" in help_text
        assert ("--source" in help_text) == (
            "source" in inspect.signature(job).parameters
        )


def test_passes_model_clock_and_output_options_to_job(tiny, tmp_path):
    (tmp_path / "model.json").write_text(json.dumps({"time_weight": 1.0}))
    flags = {
        "--source": tiny,
        "--output": tmp_path / "out",
        "--model": tmp_path / "model.json",
        "--as-of": "2024-01-15T12:30",
        "--zone": "Asia/Kolkata",
    }
    main(["all_city_demand", *(str(arg) for flag in flags.items() for arg in flag)])
    row = pq.read_table(tmp_path / "out" / "all_city_demand").to_pylist()[0]
    assert row["expected_demand"] - row["base_demand"] == pytest.approx(6.67)


def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="input weather_payloads not found"):
        main(["weather_readings", "--source", str(tmp_path)])


def test_job_parameters_are_exposed_as_flags(tiny, tmp_path):
    input_args = ["--input", "weather_payloads", str(tiny / "weather_payloads.parquet")]
    main(
        [
            "weather_gaps",
            *input_args,
            "--max-age",
            "48",
            "--save",
            str(tmp_path / "gaps"),
        ]
    )
    gaps = pq.read_table(tmp_path / "gaps").to_pylist()
    assert gaps and all((gap["gap_end"] - gap["gap_start"]).days >= 2 for gap in gaps)
