"""Respondent counts and sums, aggregated per option and per multi-select question."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.star.catalog import Catalog


def aggregate_by_option(
    catalog: Catalog, df: DataFrame, group_cols: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Count ``respondents`` and sum each column in ``sums`` per group and selected option.

    ``df`` must have one row per respondent and a ``choices`` column.
    """
    return catalog.describe(
        catalog.members(df).groupBy(*group_cols, "slot").agg(*_aggregate_exprs(sums))
    )


def aggregate_by_bridge(
    catalog: Catalog, df: DataFrame, group_cols: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Compute the metrics of :func:`aggregate_by_option` per group and ``bridge``, prefixed with ``bridge_``.

    Only respondents who selected at least one option in the bridge are included.
    """
    answered_bridges = (
        F.when(catalog.count(question.bridge) > 0, question.bridge)
        for question in catalog.questions
    )
    return (
        df.withColumn("bridge", F.explode(F.array(*answered_bridges)))
        .filter("bridge IS NOT NULL")
        .groupBy(*group_cols, "bridge")
        .agg(*_aggregate_exprs(sums, prefix="bridge_"))
    )


def _aggregate_exprs(sums: Sequence[str], prefix: str = "") -> list[Column]:
    return [
        F.count("*").alias(f"{prefix}respondents"),
        *(F.sum(name).alias(prefix + name) for name in sums),
    ]
