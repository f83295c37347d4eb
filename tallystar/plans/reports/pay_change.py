"""Decompose pay changes between waves into a respondent mix effect and a within-group pay effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import label
from tallystar.operators.frames import stack_columns
from tallystar.operators.joins import lookup
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.star.stored import get_paid_respondents

FACTORS = (
    "age",
    "country",
    "dev_type",
    "ed_level",
    "employment",
    "org_size",
    "remote_work",
)


def decompose_pay_change(
    fact: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the Kitagawa (1955) decomposition of the year-over-year change in mean log pay for each factor.

    A factor value missing from one of the two waves gets a share of 0 in that wave and the other wave's mean.
    """
    paid = get_paid_respondents(fact, "survey_year", *map(label, factors))
    segments = stack_columns(paid, ["survey_year", "pay"], factors, "factor", "value")
    segments = segments.groupBy("survey_year", "factor", "value")
    segments = materialize(
        segments.agg(F.count("*").alias("people"), F.avg(F.log("pay")).alias("mean"))
    )
    wave_totals = materialize(
        segments.groupBy("survey_year", "factor").agg(F.sum("people").alias("everyone"))
    )
    period_stats = lookup(
        segments, wave_totals, ["survey_year", "factor"], salt_by="value"
    ).selectExpr(
        "stack(2, survey_year + 1L, 0, bigint(survey_year), 1) AS (wave, side)",
        "*",
        "people / everyone AS share",
    )
    agg_exprs = (
        F.expr(sql_expr)
        for side in (0, 1)
        for sql_expr in (
            f"sum(if(side = {side}, share, 0)) AS s{side}",
            f"coalesce(max(if(side = {side}, mean, NULL)), max(mean)) AS m{side}",
        )
    )
    return (
        period_stats.groupBy("wave", "factor", "value")
        .agg(*agg_exprs)
        .groupBy("wave", "factor")
        .agg(
            F.expr("sum(s0) > 0 AND sum(s1) > 0 AS comparable"),
            F.expr("sum(s1 * m1) - sum(s0 * m0) AS total_change"),
            F.expr("sum((s1 - s0) * (m0 + m1) / 2) AS mix_effect"),
            F.expr("sum((m1 - m0) * (s0 + s1) / 2) AS pay_effect"),
        )
        .filter("comparable")
        .selectExpr(
            "int(wave) AS survey_year",
            "factor",
            "total_change",
            "mix_effect",
            "pay_effect",
        )
    )


def pay_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each wave's pay change, split into a respondent mix effect and a within-group pay effect."""
    return decompose_pay_change(Tables(spark, data_dir).stored_respondents)
