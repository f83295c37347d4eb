"""Normalize missing answers and parse multi-select values.

These functions are applied to dozens of columns at a time, so each takes a column name and builds its
expression in a single call to Spark.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.questionnaire import ITEM_SEPARATOR, MISSING


def _is_answered_sql(expr: str) -> str:
    return f"{expr} NOT IN ('', '{MISSING}')"


def is_answered(column: str) -> Column:
    """Check that the value is not null, empty or the missing marker. Never returns null."""
    return F.expr(f"coalesce({_is_answered_sql(f'`{column}`')}, false)")


def answer(column: str) -> Column:
    """Normalize all missing values to null, preserving the column name."""
    return F.expr(
        f"if({_is_answered_sql(f'`{column}`')}, `{column}`, NULL) AS `{column}`"
    )


def label(column: str) -> Column:
    """Normalize all missing values to the missing marker, preserving the column name."""
    return F.expr(f"coalesce(nullif(`{column}`, ''), '{MISSING}') AS `{column}`")


def labels(columns: Iterable[str]) -> Column:
    """Combine the columns into one array, normalizing missing values as in :func:`label`."""
    return F.transform(
        F.array(*columns), lambda value: F.when(value != "", value).otherwise(MISSING)
    )


def items(column: str) -> Column:
    """Split a multi-select value into trimmed items, dropping missing ones and preserving order and duplicates."""
    split_sql = f"split(coalesce(`{column}`, ''), '{ITEM_SEPARATOR}')"
    return F.expr(
        f"array_remove(array_remove(transform({split_sql}, piece -> trim(piece)), ''), '{MISSING}')"
    )


def item_count(column: str) -> Column:
    """Count the items in a multi-select value, returning 0 if it is missing."""
    return F.size(items(column))
