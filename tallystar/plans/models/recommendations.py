"""Recommend options using item-based collaborative filtering.

Each option's neighbours are the options that co-occur with it most often, computed from sparse pair counts
(Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms", 2004). Each of a respondent's choices adds to
its neighbours' scores, weighted by inverse user frequency so that rare choices count for more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.operators.frames import repartition_and_materialize
from tallystar.operators.joins import lookup
from tallystar.operators.ordering import with_row_number
from tallystar.plans.models.encoding import NUM_FOLDS, is_test
from tallystar.questionnaire import LANGUAGES
from tallystar.runtime import materialize
from tallystar.star.catalog import open_numbered_catalog
from tallystar.star.stored import StarSchema


def hold_out_one(respondents: DataFrame) -> DataFrame:
    """Hold out one of the ``targets`` of each test respondent who has at least two, to evaluate recommendations."""
    index = F.pmod(F.expr(f"response_id DIV {NUM_FOLDS}"), F.size("targets"))
    held_out = F.when(
        is_test() & (F.size("targets") > 1), F.col("targets")[index]
    ).otherwise(-1)
    return respondents.withColumns(
        {name: F.array_remove(name, held_out) for name in ("slots", "targets")}
    )


def _compute_item_scores(
    respondents: DataFrame, num_neighbours: int, prior_weight: int
) -> DataFrame:
    """Score each slot's top co-occurring targets, shrinking rates towards zero with pseudocount ``prior_weight``."""
    choices = respondents.select(F.explode("slots").alias("slot"), "targets")
    user_counts = materialize(choices.groupBy("slot").agg(F.count("*").alias("users")))
    cooccurrences = (
        choices.select("slot", F.explode("targets").alias("target"))
        .groupBy("slot", "target")
        .count()
    )
    position = F.row_number().over(
        Window.partitionBy("slot").orderBy(F.desc("count"), "target")
    )
    neighbours = (
        cooccurrences.withColumn("place", position)
        .filter(F.col("place") <= num_neighbours)
        .join(user_counts, "slot")
    )
    score = F.expr(
        f"count / (users + {prior_weight}) * ln(1 + {respondents.count()} / users) AS vote"
    )
    return materialize(neighbours.select("slot", "target", score))


def recommend(
    respondents: DataFrame,
    candidates: DataFrame,
    top_n: int = 5,
    num_neighbours: int = 30,
    prior_weight: int = 20,
) -> DataFrame:
    """Return ``(response_id, place, option_id)`` for the ``top_n`` candidates each respondent has not chosen.

    ``candidates`` has columns ``(slot, option_id)``. ``respondents`` holds each respondent's chosen ``slots`` and
    ``targets``, the subset that are candidates. If too few options are scored, the most popular fill the remainder.
    """
    respondents = repartition_and_materialize(
        respondents.select("response_id", "slots", "targets"), "response_id"
    )
    popularity = (
        respondents.select(F.explode("targets").alias("slot"))
        .groupBy("slot")
        .agg((-F.count("*")).alias("rarity"))
    )
    ranked = with_row_number(
        candidates.join(popularity, "slot", "left").fillna(0),
        [],
        ["rarity", "slot"],
        "rank",
    )
    ranked = materialize(
        ranked.selectExpr("slot AS target", "option_id", "int(rank) AS rank")
    )
    item_scores = materialize(
        lookup(
            _compute_item_scores(respondents, num_neighbours, prior_weight),
            ranked,
            ["target"],
            "slot",
        ).drop("option_id", "target")
    )

    def explode_as(name: str, array_expr: str) -> DataFrame:
        return respondents.selectExpr("response_id", f"explode({array_expr}) AS {name}")

    contributions = lookup(
        explode_as("slot", "slots"), item_scores, ["slot"], "response_id"
    ).select("response_id", "rank", "vote")
    fallback = explode_as("rank", f"sequence(1, size(targets) + {top_n})").withColumn(
        "vote", F.lit(0.0)
    )
    already_chosen = lookup(
        explode_as("target", "targets"), ranked, ["target"], "response_id"
    )
    exclusions = already_chosen.select("response_id", "rank", F.lit(float("-inf")))
    scores = (
        contributions.union(fallback)
        .union(exclusions)
        .groupBy("response_id", "rank")
        .agg(F.sum("vote").alias("score"))
    )
    position = F.row_number().over(
        Window.partitionBy("response_id").orderBy(F.round("score", 9).desc(), "rank")
    )
    top_options = (
        scores.filter("score >= 0")
        .withColumn("place", position)
        .filter(F.col("place") <= top_n)
    )
    return lookup(top_options, ranked, ["rank"], "response_id").select(
        "response_id", "place", "option_id"
    )


def option_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five languages to every respondent, holding out one language per test respondent."""
    star = StarSchema.read(spark, data_dir)
    catalog = open_numbered_catalog(star.options)
    languages = materialize(
        catalog.table.filter(F.col("bridge") == LANGUAGES.bridge).select(
            "slot", "option_id"
        )
    )
    min_slot, max_slot = languages.selectExpr("min(slot)", "max(slot)").first()
    respondents = star.with_choices(catalog).withColumn("slots", catalog.slot_array())
    respondents = respondents.withColumn(
        "targets", F.filter("slots", lambda slot: slot.between(min_slot, max_slot))
    )
    return recommend(hold_out_one(respondents), languages)
