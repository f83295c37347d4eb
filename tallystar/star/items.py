"""Explode multi-select answers into one row per item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallystar.operators.joins import broadcast_if_small
from tallystar.questionnaire import (
    ITEM_SEPARATOR,
    LIST_QUESTIONS,
    MISSING,
    ListQuestion,
)


def explode_items(
    responses: DataFrame,
    *id_cols: str,
    questions: Sequence[ListQuestion] = LIST_QUESTIONS,
) -> DataFrame:
    """Explode all questions into ``(id_cols..., bridge, dimension, item)`` rows in one pass, keeping duplicates."""
    stack_args = ", ".join(
        f"'{question.bridge}', '{question.dimension}', {question.column}"
        for question in questions
    )
    return (
        responses.selectExpr(
            *id_cols,
            f"stack({len(questions)}, {stack_args}) AS (bridge, dimension, cell)",
        )
        .selectExpr(
            *id_cols,
            "bridge",
            "dimension",
            f"explode(split(cell, '{ITEM_SEPARATOR}')) AS piece",
        )
        .selectExpr(*id_cols, "bridge", "dimension", "trim(piece) AS item")
        .filter(f"item NOT IN ('', '{MISSING}')")
    )


def find_unmatched_items(
    responses: DataFrame, options: DataFrame, *id_cols: str
) -> DataFrame:
    """Return the rows from :func:`explode_items` that match no option in their dimension."""
    option_names = broadcast_if_small(
        options.selectExpr("dimension", "option_name AS item")
    )
    return explode_items(responses, *id_cols).join(
        option_names, ["dimension", "item"], "anti"
    )
