"""Items that exact matching loses: new, misspelt and renamed ones."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import repartition_small_scan
from tallystar.operators.graphs import resolve_chains
from tallystar.operators.joins import broadcast_if_small
from tallystar.questionnaire import LINK_COLUMNS
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.star.cleaning import Rates, filter_accepted
from tallystar.star.items import explode_items, find_unmatched_items


def summarize_unmatched_items(accepted: DataFrame, options: DataFrame) -> DataFrame:
    """Per bridge and unmatched item: the responses that named it and the delivery that first did."""
    return (
        find_unmatched_items(accepted, options, "response_id", "delivery_id")
        .groupBy("bridge", "item")
        .agg(
            F.count_distinct("response_id").alias("responses"),
            F.min("delivery_id").alias("first_delivery_id"),
        )
    )


def unmatched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items that the bridges lose, so that a drifting vocabulary is noticed."""
    tables = Tables(spark, data_dir)
    return summarize_unmatched_items(
        filter_accepted(repartition_small_scan(tables.responses), Rates(tables.rates)),
        tables.options,
    )


def find_nearest_options(
    responses: DataFrame, options: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Per dimension and unmatched item: the nearest option within ``max_distance`` edits, ignoring ASCII case.

    Each distinct item is compared once, and only with the options whose length could be that near.
    """
    unknown = (
        find_unmatched_items(responses, options, "response_id")
        .groupBy("dimension", "item")
        .agg(F.count_distinct("response_id").alias("responses"))
        .withColumns({"length": F.length("item"), "folded_item": _fold_case("item")})
    )
    near_lengths = F.sequence(
        F.length("option_name") - max_distance, F.length("option_name") + max_distance
    )
    by_length = options.select(
        "*",
        _fold_case("option_name").alias("folded"),
        F.explode(near_lengths).alias("length"),
    )
    return (
        unknown.join(broadcast_if_small(by_length), ["dimension", "length"])
        .withColumn("distance", F.levenshtein("folded_item", "folded", max_distance))
        .filter(F.col("distance") >= 0)
        .groupBy("dimension", "item", "responses")
        .agg(F.min(F.struct("distance", "option_id", "option_name")).alias("best"))
        .select(
            "dimension",
            "item",
            "best.option_id",
            "best.option_name",
            "best.distance",
            "responses",
        )
    )


def _fold_case(column: str) -> Column:
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def misspelled_item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the option that each misspelt or wrongly cased item was meant to be."""
    tables = Tables(spark, data_dir)
    return find_nearest_options(
        repartition_small_scan(tables.responses), tables.options
    )


def resolve_rename_chains(renames: DataFrame, options: DataFrame) -> DataFrame:
    """Rows ``(dimension, item, option_id, hops)``: the old names whose chain of renames ends at an option.

    Of several new names for one old name the first in order holds, and a name in use is never renamed.
    """
    names = options.selectExpr("dimension", "option_name AS target", "option_id")
    steps = (
        renames.dropna(subset=["dimension", "old_name", "new_name"])
        .groupBy("dimension", F.col("old_name").alias("source"))
        .agg(F.min("new_name").alias("target"))
        .join(
            names.withColumnRenamed("target", "source"), ["dimension", "source"], "anti"
        )
        .join(names, ["dimension", "target"], "left")
        .withColumn("arrived", F.col("option_id").isNotNull())
    )
    chains = resolve_chains(steps, scope=["dimension"])
    return chains.join(names, ["dimension", "target"]).selectExpr(
        "dimension", "source AS item", "option_id", "hops"
    )


def recover_renamed_links(
    accepted: DataFrame, options: DataFrame, renames: DataFrame
) -> DataFrame:
    """The links that responses name only by a former name, with the fewest renames that lead to each."""
    former = resolve_rename_chains(renames, options)
    # A present name counts as zero renames, which rules out the links that the load has made anyway.
    present = options.join(former, ["dimension", "option_id"], "semi").selectExpr(
        "dimension", "option_name AS item", "option_id", "0 AS hops"
    )
    return (
        explode_items(accepted, "response_id")
        .join(
            broadcast_if_small(materialize(former.unionByName(present))),
            ["dimension", "item"],
        )
        .groupBy(*LINK_COLUMNS)
        .agg(F.min("hops").alias("hops"))
        .filter("hops > 0")
    )


def renamed_item_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the links that were lost because an item's wording has changed."""
    tables = Tables(spark, data_dir)
    return recover_renamed_links(
        filter_accepted(repartition_small_scan(tables.responses), Rates(tables.rates)),
        tables.options,
        tables.renames,
    )
