"""Reference SQL definitions for jobs with exact results.

The statements live in the ``sql`` directory next to their job and target DuckDB, with the input tables registered
as views. They share no code with the jobs, so the tests use them as an independent check; no job runs them.
A first line such as ``-- uses: a, b as c`` declares a statement's dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def has_definition(name: str) -> bool:
    return name in _read_sql_statements()


def build_definition_sql(name: str) -> str:
    """Build a single query for the named statement, including all of its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement and its dependencies in topological order, or an empty dict for an input table."""
    if not has_definition(name):
        return {}
    sql, ctes = _read_sql_statements()[name], {}
    uses_match = re.match(r"-- uses: (.*)", sql)
    for entry in uses_match[1].split(", ") if uses_match else ():
        dependency, _, alias = entry.partition(" as ")
        ctes |= _resolve_dependencies(dependency) | (
            {alias: f"SELECT * FROM {dependency}\n"} if alias else {}
        )
    return ctes | {name: sql}
