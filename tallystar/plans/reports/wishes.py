"""Retention and switching reports that compare the technologies developers use with those they want to use."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import repartition_small_scan
from tallystar.operators.graphs import page_rank
from tallystar.questionnaire import LANGUAGES, QUESTIONS
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.star.catalog import OPTION_KEY, Catalog, open_catalog
from tallystar.star.cleaning import get_latest_responses

# Each topic has the columns <topic>_worked and <topic>_wanted, which share a dimension.
TOPICS = ("language", "database", "platform")


def _get_worked_and_wanted_sets(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the ``worked`` and ``wanted`` sets from each response's latest row. Only these sets are shuffled."""
    wanted_questions = [
        replace(question, column=question.column.replace("_worked", "_wanted"))
        for question in catalog.questions
    ]
    with_sets = catalog.with_row_choices(
        catalog.with_row_choices(responses, "worked"), "wanted", wanted_questions
    )
    return get_latest_responses(with_sets, "worked", "wanted").select(
        "worked", "wanted"
    )


def compute_retention(
    responses: DataFrame, options: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Count current users, users who want to stay and prospective adopters for each topic and option.

    A response counts toward a topic only if it has at least one used option and one wanted option.
    """
    catalog = open_catalog(options, [QUESTIONS[f"{topic}_worked"] for topic in topics])
    bridges = [question.bridge for question in catalog.questions]
    eligible_bridges = (
        F.when(
            F.least(catalog.count(bridge, "worked"), catalog.count(bridge, "wanted"))
            > 0,
            bridge,
        )
        for bridge in bridges
    )
    transitions = (
        _get_worked_and_wanted_sets(responses, catalog)
        .withColumn("takes_part", F.array(*eligible_bridges))
        .withColumn("dropped", catalog.difference("worked", "wanted"))
        .withColumn("gained", catalog.difference("wanted", "worked"))
        .withColumn("kept", catalog.difference("worked", "dropped"))
        .selectExpr(
            "takes_part",
            "stack(3, 'kept', kept, 'dropped', dropped, 'gained', gained) AS (move, choices)",
        )
    )
    return (
        catalog.unpack(transitions)
        .filter("array_contains(takes_part, bridge)")
        .groupBy(*OPTION_KEY)
        .agg(
            F.expr("count_if(move <> 'gained') AS users"),
            F.expr("count_if(move = 'kept') AS staying"),
            F.expr("count_if(move = 'gained') AS newcomers"),
        )
        .join(catalog.table, OPTION_KEY)
        .replace(bridges, list(topics), "bridge")
        .selectExpr(
            "bridge AS topic",
            "option_id",
            "option_name",
            "users",
            "staying",
            "newcomers",
        )
        .withColumn("retention", F.try_divide("staying", "users"))
    )


def used_versus_wanted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intended retention and prospective adopters for each language, database and cloud platform."""
    tables = Tables(spark, data_dir)
    return compute_retention(repartition_small_scan(tables.responses), tables.options)


def compute_switch_flows(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute flows from options respondents would drop to options they would adopt, for a single-topic ``catalog``.

    Each response splits a weight of 1 evenly across its transitions. Responses with identical transitions are
    aggregated before exploding, and the fan-out per response is bounded by the catalog size.
    """
    transitions = (
        _get_worked_and_wanted_sets(responses, catalog)
        .groupBy(
            catalog.difference("worked", "wanted").alias("choices"),
            catalog.difference("wanted", "worked").alias("gained"),
        )
        .count()
        .withColumn(
            "share",
            F.try_divide("count", catalog.count() * catalog.count(choices="gained")),
        )
        .filter("share IS NOT NULL")
    )
    outflows = catalog.unpack(transitions).selectExpr(
        "option_id AS from_option_id", "gained AS choices", "count", "share"
    )
    return (
        catalog.unpack(outflows)
        .groupBy("from_option_id", F.col("option_id").alias("to_option_id"))
        .agg(F.sum("count").alias("responses"), F.sum("share").alias("weight"))
    )


def language_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intended switching flows between programming languages."""
    tables = Tables(spark, data_dir)
    return compute_switch_flows(
        repartition_small_scan(tables.responses),
        open_catalog(tables.options, [LANGUAGES]),
    )


def compute_option_pagerank(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the PageRank of a single topic's options on the graph from :func:`compute_switch_flows`."""
    edges = compute_switch_flows(responses, catalog).selectExpr(
        "from_option_id AS node", "to_option_id AS target", "weight"
    )
    options = materialize(catalog.table.select("option_id", "option_name"))
    scores = page_rank(options.selectExpr("option_id AS node"), edges).toDF(
        "option_id", "score"
    )
    return options.join(scores, "option_id")


def language_attraction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score languages by PageRank: their long-run share of developers if current switching preferences persisted."""
    tables = Tables(spark, data_dir)
    return compute_option_pagerank(
        repartition_small_scan(tables.responses),
        open_catalog(tables.options, [LANGUAGES]),
    )
