"""Query planning helpers that control how an expression is evaluated without changing its result."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array that Catalyst folds into one literal; ``F.lit`` would send one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so downstream filters reuse its result. Catalyst would otherwise inline it in each predicate."""
    return F.explode(F.array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]
