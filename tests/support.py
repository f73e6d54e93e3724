"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from curbscore import Clock
from curbscore.sources.schemas import INPUT_SCHEMAS
from curbscore.sql_checks import build_check_sql

START = datetime(2024, 1, 1)
# As-of times used by the reference SQL. The generated inputs end at MORNING.
MORNING = Clock(datetime(2024, 1, 15, 9))
EVENING = Clock(datetime(2024, 1, 15, 18))


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the start of 2024."""
    return START + timedelta(hours=hours)


def make_payload(temp: object, rain: object = None, **fields: object) -> str:
    """Build the JSON body of a weather response."""
    rain_field = {} if rain is None else {"rain": {"1h": rain}}
    return json.dumps({"main": {"temp": temp}, **rain_field, **fields})


def make_response(
    response_id: int, city: str | None, hours: float, body: str | None
) -> tuple:
    """Build a weather log row whose arrival time is one second after its fetch time."""
    return response_id, city, at(hours), at(hours) + timedelta(seconds=1), body


def make_population_page(*rows: tuple[str, str, str]) -> str:
    """Build an HTML population page from ``(city, state, population)`` rows."""
    rows_html = "".join(
        f"<tr><td>1<td>{city}<td>{state}<td>{population}<td>0"
        for city, state, population in rows
    )
    return f'<table class="wikitable"><tr><th>City</th></tr>{rows_html}</table>'


def make_input_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the schema of the named raw input."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> Path:
    """Write every raw input as Parquet, using an empty table for any not in ``tables``."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return input_dir


def run_reference_sql(name: str, input_dir: Path) -> pa.Table:
    """Run the named reference query in DuckDB over a directory of raw inputs."""
    with duckdb.connect() as conn:
        for path in input_dir.glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(build_check_sql(name)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-13)
    return type(a) is type(b) and a == b


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual = _sort_rows(collect_rows(result))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, name: str, input_dir: Path
) -> None:
    """Assert that the column names and rows match those of the named DuckDB reference query."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(name, input_dir)
    assert table.column_names == expected.column_names
    assert_rows(table, collect_rows(expected))


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by relative path."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def find_temp_files(directory: Path) -> list[Path]:
    """Return all staging and temporary paths under a directory."""
    return [*directory.rglob("*staging*"), *directory.rglob("_temporary")]
