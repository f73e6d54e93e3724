"""Command-line interface with one subcommand per job and one flag per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from typing import Any
from zoneinfo import ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession

from curbscore.config import Clock
from curbscore.jobs import JOBS
from curbscore.session import build_session
from curbscore.sinks.model_files import load_model
from curbscore.sinks.outputs import Outputs
from curbscore.sources.inputs import DEFAULT_INPUT_KEY, InputError
from curbscore.streaming.runner import StreamOptions

_SHARED_PARAMETERS = ("spark", "source", "output", "model", "clock", "options")


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _add_inferred_flag(
    parser: argparse.ArgumentParser, name: str, default: Any
) -> None:
    """Add a flag for a parameter, inferring its type from its name or default value."""
    if name == "days":
        kwargs = {"type": date.fromisoformat, "nargs": "+", "metavar": "YYYY-MM-DD"}
    elif isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, timedelta):
        kwargs = {"type": _parse_hours, "metavar": "HOURS"}
    elif name == "train_before":
        kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _add_job_parser(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        parser.add_argument(
            "--source", help="the folder of the inputs, or table:DATABASE"
        )
        parser.add_argument(
            "--input",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PLACE"),
            help="an input that lies elsewhere; repeatable",
        )
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    if "output" in parameters:
        parser.add_argument(
            "--output", required=True, help="the folder for what the job stores"
        )
        parser.add_argument("--database", help="the database for the job's tables")
    if "model" in parameters:
        parser.add_argument("--model", help="a JSON file of model parameters")
    if "clock" in parameters:
        parser.add_argument(
            "--as-of", type=datetime.fromisoformat, help="UTC; default: now"
        )
        _add_inferred_flag(parser, "zone", "UTC")
    if "options" in parameters:
        for option in fields(StreamOptions):
            _add_inferred_flag(parser, option.name, option.default)
    for name, parameter in parameters.items():
        if name not in _SHARED_PARAMETERS:
            _add_inferred_flag(parser, name, parameter.default)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for every job."""
    parser = argparse.ArgumentParser(
        "curbscore", description="Score city demand on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_parser(subparser, job)
    return parser


def _build_job_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, Any]:
    parameters = inspect.signature(JOBS[args.job]).parameters
    kwargs = {
        name: getattr(args, name)
        for name in parameters
        if name not in _SHARED_PARAMETERS
    }
    if "source" in parameters:
        kwargs["source"] = {DEFAULT_INPUT_KEY: args.source, **dict(args.input)}
    if "output" in parameters:
        kwargs["output"] = Outputs(spark, args.output, args.database)
    if "model" in parameters and args.model:
        kwargs["model"] = load_model(spark, args.model)
    if "clock" in parameters:
        kwargs["clock"] = (
            Clock(args.as_of, args.zone) if args.as_of else Clock.now(args.zone)
        )
    if "options" in parameters:
        kwargs["options"] = StreamOptions(
            *(getattr(args, f.name) for f in fields(StreamOptions))
        )
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbscore").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = JOBS[args.job](spark, **_build_job_arguments(spark, args))
    except (InputError, FileNotFoundError, ZoneInfoNotFoundError) as error:
        raise SystemExit(f"curbscore: {error}") from error
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
