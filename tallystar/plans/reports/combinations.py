"""Option co-occurrence and frequent itemset reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import repartition_and_materialize
from tallystar.operators.itemsets import find_frequent_itemsets, count_pairs
from tallystar.operators.joins import lookup
from tallystar.questionnaire import QUESTIONS
from tallystar.runtime import materialize
from tallystar.star.catalog import open_numbered_catalog
from tallystar.star.stored import StarSchema

STACK_COLUMNS = (
    "language_worked",
    "database_worked",
    "platform_worked",
    "webframe_worked",
)


def compute_cooccurrence_stats(star: StarSchema) -> DataFrame:
    """Compute the count, lift and Jaccard index of each co-occurring option pair, within or across bridges."""
    catalog = open_numbered_catalog(star.options)
    baskets = repartition_and_materialize(
        star.with_choices(catalog).withColumn("choices", catalog.slot_array()),
        "response_id",
    )
    pair_counts = materialize(count_pairs(baskets, "choices"))
    option_counts = pair_counts.filter("a = b").selectExpr(
        "a AS slot", "double(together) AS users"
    )
    option_counts = materialize(option_counts.join(catalog.table, "slot"))

    def build_option_lookup(side: str) -> DataFrame:
        column_names = (side, f"bridge_{side}", f"option_{side}", f"users_{side}")
        return option_counts.select("slot", "bridge", "option_id", "users").toDF(
            *column_names
        )

    return (
        pair_counts.filter("a < b")
        .transform(lookup, build_option_lookup("a"), ["a"], salt_by="b")
        .transform(lookup, build_option_lookup("b"), ["b"], salt_by="a")
        .selectExpr(
            "bridge_a",
            "option_a",
            "bridge_b",
            "option_b",
            "together",
            f"together * {baskets.count()}D / (users_a * users_b) AS lift",
            "together / (users_a + users_b - together) AS jaccard",
        )
    )


def option_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each pair of options is used together, both as a count and relative to chance."""
    return compute_cooccurrence_stats(StarSchema.read(spark, data_dir))


def find_frequent_stacks(
    star: StarSchema,
    min_respondents: int = 5,
    support_denominator: int = 200,
    max_size: int = 5,
) -> DataFrame:
    """Find frequent itemsets of languages, databases, cloud platforms and web frameworks.

    An itemset is frequent if it has at least ``min_respondents`` respondents and a support of at least
    ``1 / support_denominator`` among respondents who use any technology in these categories.
    """
    catalog = open_numbered_catalog(
        star.options, [QUESTIONS[column] for column in STACK_COLUMNS]
    )
    baskets = materialize(
        star.with_choices(catalog).select(catalog.slot_array().alias("choices"))
    )
    basket_count = baskets.count()
    min_count = max(
        min_respondents, (basket_count + support_denominator - 1) // support_denominator
    )
    itemsets = find_frequent_itemsets(baskets, "choices", min_count, max_size)
    itemset_options = catalog.describe(itemsets.withColumn("slot", F.explode("slots")))
    itemset_label = F.expr(
        "listagg(bridge || ':' || option_id, ';') WITHIN GROUP (ORDER BY bridge, option_id) AS option_set"
    )
    labeled_itemsets = itemset_options.groupBy("slots", "count").agg(itemset_label)
    return labeled_itemsets.selectExpr(
        "option_set",
        "size(slots) AS set_size",
        "count AS respondents",
        f"try_divide(count, {basket_count}) AS support",
    )


def frequent_option_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common technology stacks of two to five options."""
    return find_frequent_stacks(StarSchema.read(spark, data_dir))
