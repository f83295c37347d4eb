"""Distributions, correlations and associations for single-choice and numeric answers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import answer, label
from tallystar.functions.planning import prevent_inlining, constant_array
from tallystar.operators.frames import literal_frame, stack_columns
from tallystar.questionnaire import COUNT_COLUMNS
from tallystar.sources.tables import Tables
from tallystar.star.stored import get_current_respondents, get_paid_respondents

HEADLINE_QUESTIONS = (
    "age",
    "employment",
    "remote_work",
    "ed_level",
    "org_size",
    "ic_or_pm",
    "industry",
    "ai_select",
    "ai_sent",
    "ai_acc",
    "ai_complex",
    "ai_threat",
)
RELATED_QUESTIONS = (
    "age",
    "ai_select",
    "ai_sent",
    "country",
    "dev_type",
    "ed_level",
    "industry",
    "org_size",
    "remote_work",
)
NUMERIC_ANSWERS = ("years_code", "work_exp", *COUNT_COLUMNS)


def compute_shares_by_role(
    fact: DataFrame, questions: Sequence[str] = HEADLINE_QUESTIONS
) -> DataFrame:
    """Compute each answer's share of non-missing answers, and the response rate, per survey year, role and question."""
    respondents = get_current_respondents(
        fact, "survey_year", label("dev_type"), *map(answer, questions)
    )
    group_keys = ["survey_year", "dev_type", "question"]
    counts = (
        stack_columns(respondents, group_keys[:2], questions, "question", "answer")
        .groupBy(*group_keys, "answer")
        .agg(F.count("*").alias("respondents"))
    )
    totals = counts.groupBy(*group_keys).agg(
        F.expr("sum(respondents) AS everyone"),
        F.expr("sum(if(answer IS NULL, 0, respondents)) AS answered"),
    )
    return (
        counts.filter("answer IS NOT NULL")
        .join(totals, group_keys)
        .selectExpr(
            *counts.columns,
            "respondents / answered AS share",
            "answered / everyone AS response_rate",
        )
    )


def answer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the answer distribution of each headline single-choice question by survey year and role."""
    return compute_shares_by_role(Tables(spark, data_dir).stored_respondents)


def _explode_column_pairs(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return non-null ``(pair, a, b)`` rows for every column pair, and a lookup from ``pair`` to column names."""
    columns = sorted(columns)
    index_pairs = list(combinations(range(len(columns)), 2))
    pair_values = (
        df.select(prevent_inlining(F.array(*columns)).alias("cells"))
        .select(
            "cells",
            F.posexplode(constant_array(index_pairs, "array<int>")).alias(
                "pair", "places"
            ),
        )
        .selectExpr("pair", "cells[places[0]] AS a", "cells[places[1]] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    pair_names = (
        (pair_id, columns[a], columns[b]) for pair_id, (a, b) in enumerate(index_pairs)
    )
    return pair_values, literal_frame(
        df.sparkSession, pair_names, "pair int, name_a string, name_b string"
    )


def compute_correlations(
    fact: DataFrame, numeric_columns: Sequence[str] = NUMERIC_ANSWERS
) -> DataFrame:
    """Compute Pearson correlations among log pay and ``numeric_columns``, using pairwise complete observations."""
    paid_respondents = get_paid_respondents(fact, *numeric_columns).withColumn(
        "log_pay", F.log("pay")
    )
    pair_values, pair_names = _explode_column_pairs(
        paid_respondents, ["log_pay", *numeric_columns]
    )
    # Detect constant columns by their range, since rounding error can give them a tiny nonzero variance.
    correlation_expr = """if(min(a) < max(a) AND min(b) < max(b),
                        try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL)"""
    correlations = pair_values.groupBy("pair").agg(
        F.count("*").alias("n"), F.expr(correlation_expr).alias("correlation")
    )
    return pair_names.join(correlations, "pair", "left").selectExpr(
        "name_a AS variable_a",
        "name_b AS variable_b",
        "coalesce(n, 0) AS respondents",
        "correlation",
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation matrix of log pay, experience and item counts."""
    return compute_correlations(Tables(spark, data_dir).stored_respondents)


def compute_associations(
    fact: DataFrame, questions: Sequence[str] = RELATED_QUESTIONS
) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of questions, over respondents who answered both.

    Chi-square equals the sum of ``observed * (observed / expected - 1)`` over the full contingency table.
    Empty cells contribute zero to that sum, so only non-empty cells are computed.
    """
    pair_values, pair_names = _explode_column_pairs(
        get_current_respondents(fact, *map(answer, questions)), questions
    )
    observed_counts = pair_values.groupBy("pair", "a", "b").agg(
        F.count("*").alias("observed")
    )
    row_totals, column_totals = (
        observed_counts.groupBy("pair", side).agg(
            F.sum("observed").alias(f"with_{side}")
        )
        for side in "ab"
    )
    pair_stats = (
        row_totals.groupBy("pair")
        .agg(F.sum("with_a").alias("respondents"), F.count("*").alias("height"))
        .join(column_totals.groupBy("pair").agg(F.count("*").alias("width")), "pair")
        .join(pair_names, "pair")
        .selectExpr(
            "pair",
            "name_a",
            "name_b",
            "respondents",
            "least(height, width) - 1 AS freedom",
        )
    )
    chi_square_term = (
        "observed * (double(observed) * respondents / (double(with_a) * with_b) - 1)"
    )
    return (
        observed_counts.join(row_totals, ["pair", "a"])
        .join(column_totals, ["pair", "b"])
        .join(F.broadcast(pair_stats), "pair")
        .groupBy("name_a", "name_b", "respondents", "freedom")
        .agg(F.expr(f"greatest(sum({chi_square_term}), 0D) AS chi_square"))
        .selectExpr(
            "name_a AS question_a",
            "name_b AS question_b",
            "respondents",
            "chi_square",
            "sqrt(try_divide(chi_square, double(respondents) * freedom)) AS cramers_v",
        )
    )


def answer_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise association between single-choice questions to find related or redundant ones."""
    return compute_associations(Tables(spark, data_dir).stored_respondents)
