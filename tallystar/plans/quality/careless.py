"""Detect careless survey responses, whether or not they passed the attention check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import item_count, items
from tallystar.functions.numbers import parse_years
from tallystar.operators.frames import repartition_small_scan, stack_columns
from tallystar.questionnaire import LIST_COLUMNS
from tallystar.sources.tables import Tables
from tallystar.star.catalog import Catalog, open_catalog
from tallystar.star.cleaning import get_latest_responses, is_eligible

FINDINGS = ("ticks_everything", "conflicting_stances", "impossible_experience")


def flag_careless_responses(
    responses: DataFrame, catalog: Catalog, max_share: float = 0.5
) -> DataFrame:
    """Return one row per ``finding`` in each response's latest record, with its eligibility as ``passes_gates``.

    A response is flagged if it selects more than ``max_share`` of all options, both accepts and rejects AI for the
    same task, or reports more years of professional coding than of coding overall.
    """
    accepted_ai_tasks = F.concat(items("ai_tool_using"), items("ai_tool_interested"))
    latest_responses = get_latest_responses(
        responses,
        is_eligible().alias("passes_gates"),
        F.arrays_overlap(accepted_ai_tasks, items("ai_tool_not_interested")).alias(
            "conflicting_stances"
        ),
        (parse_years("years_code_pro") > parse_years("years_code")).alias(
            "impossible_experience"
        ),
    )
    max_options = max_share * catalog.table.count()
    over_limit_candidates = responses.filter(
        sum(map(item_count, LIST_COLUMNS)) > max_options
    )
    return (
        catalog.attach_choices(latest_responses, over_limit_candidates)
        .withColumn("ticks_everything", catalog.count() > max_options)
        .transform(
            stack_columns,
            ["response_id", "passes_gates"],
            FINDINGS,
            "finding",
            "applies",
        )
        .filter("applies")
        .selectExpr("response_id", "finding", "passes_gates IS TRUE AS passes_gates")
    )


def careless_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses with excessive selections or contradictory answers, which the attention check does not catch."""
    tables = Tables(spark, data_dir)
    return flag_careless_responses(
        repartition_small_scan(tables.responses), open_catalog(tables.options)
    )
