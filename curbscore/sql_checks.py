"""Load the DuckDB reference queries stored alongside the jobs to verify their output independently.

The queries favour readability over performance. A file may start with ``-- uses: a, b`` to
reference other files' results as tables; ``a as b`` substitutes file ``a`` for the input ``b``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses: "


@cache
def _load_statements() -> dict[str, str]:
    sql_files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def _get_statement(step: str) -> str:
    return _load_statements()[step.split()[0]]


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _get_statement(name).partition("\n")[0]
    deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(", ")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        *dict.fromkeys(step for dep in deps for step in _resolve_dependencies(dep)),
        name,
    ]


def list_checked_jobs() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_statements())


def build_check_sql(name: str) -> str:
    """Build a self-contained query over views named after the raw inputs, with dependencies as CTEs."""
    ctes = [
        f"{step.split()[-1]} AS MATERIALIZED (\n{_get_statement(step)})"
        for step in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
