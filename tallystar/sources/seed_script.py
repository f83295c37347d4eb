"""Parse option lists from a SQL seed script that creates and populates dimension tables."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tallystar.sources.files import Folder

_QUOTED = r"'(?:[^']|'')*+'"
_TABLE = r'"([^"]+)"'
_COMMENT = re.compile(rf'({_QUOTED}|"[^"]*")|--[^\n]*|/\*.*?\*/', re.DOTALL)
_COLUMNS = r"id\s+SERIAL\s+PRIMARY\s+KEY\s*,\s*name\s+TEXT\s+(?:UNIQUE\s+NOT\s+NULL|NOT\s+NULL\s+UNIQUE)"
_ROW = rf"\(\s*{_QUOTED}\s*\)\s*"
_CREATE = re.compile(
    rf"CREATE\s+TABLE\s*{_TABLE}\s*\(\s*{_COLUMNS}\s*\)\s*;\s*", re.IGNORECASE
)
_INSERT = re.compile(
    rf"INSERT\s+INTO\s*{_TABLE}\s*\(\s*name\s*\)\s*VALUES\s*({_ROW}(?:,\s*{_ROW})*+);\s*",
    re.I,
)


class InvalidScriptError(ValueError):
    """Raised when a seed script contains invalid SQL, a constraint violation or an unsupported statement."""


def parse_seed_script(script: str) -> dict[str, list[str]]:
    """Return each table's option names in serial ID order, ignoring comments and whitespace."""
    script = _COMMENT.sub(
        lambda match: match[1] or " ", script.removeprefix("\ufeff")
    ).strip()
    tables: dict[str, list[str]] = {}
    pos = 0
    while pos < len(script):
        if (statement := _CREATE.match(script, pos)) and statement[1] not in tables:
            tables[statement[1]] = []
        elif (statement := _INSERT.match(script, pos)) and statement[1] in tables:
            tables[statement[1]] += (
                name[1:-1].replace("''", "'")
                for name in re.findall(_QUOTED, statement[2])
            )
        else:
            raise InvalidScriptError(
                f"expected a new table, or quoted names for an earlier one: {script[pos : pos + 80]!r}"
            )
        pos = statement.end()
    for table, names in tables.items():
        if len(set(names)) < len(names):
            raise InvalidScriptError(f"a name is repeated in {table}")
    return tables


def read_seed_script(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Read and parse a UTF-8 seed script from any file system accessible to the Spark session."""
    return parse_seed_script(Folder(spark, path).read_text("."))
