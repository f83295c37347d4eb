"""Role classification, segmentation and nearest-neighbour search based on the tools respondents use."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.cells import answer, is_answered
from tallystar.operators.batches import with_sparse_vectors
from tallystar.operators.frames import literal_frame, repartition_and_materialize
from tallystar.operators.joins import lookup
from tallystar.operators.neighbours import nearest_in_group
from tallystar.plans.models.encoding import is_test
from tallystar.runtime import materialize
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import OPTION_KEY, open_numbered_catalog
from tallystar.star.stored import StarSchema, get_current_respondents
from tallystar.star.tallies import aggregate_by_option

SEGMENT_TABLE = "Segment"
SEGMENT_OPTION_TABLE = "SegmentOption"

_PRIOR_WEIGHT = 100


def predict_roles(star: StarSchema, roles_per_option: int = 2) -> DataFrame:
    """Predict the role of each test or unlabelled respondent from their choices using naive Bayes.

    The model is two count tables, so it scales to any number of roles and options. A respondent's candidate roles
    are the most common role plus, for each chosen option, the ``roles_per_option`` roles most associated with it.
    Option likelihoods are smoothed towards their overall share with a prior weight of 100 choices.
    """
    catalog = open_numbered_catalog(star.options)
    respondents = materialize(
        star.with_choices(
            catalog,
            get_current_respondents(star.fact, answer("dev_type")),
            keep_all=True,
        )
    )
    is_train = F.col("dev_type").isNotNull() & ~is_test()
    train_df = respondents.filter(is_train).withColumnRenamed("dev_type", "role")
    inference_df = respondents.filter(~is_train)
    role_stats = materialize(
        train_df.groupBy("role").agg(
            F.count("*").alias("size"), F.sum(catalog.count()).alias("links")
        )
    )
    most_common_role, total_choices = role_stats.selectExpr(
        "min(struct(-size, role)).role", "sum(links)"
    ).first()
    if most_common_role is None:
        return literal_frame(
            respondents.sparkSession,
            [],
            "response_id bigint, dev_type string, predicted_dev_type string",
        )

    counts = materialize(catalog.members(train_df).groupBy("slot", "role").count())
    shares = counts.groupBy("slot").agg(
        (F.sum("count") / max(total_choices, 1)).alias("share")
    )
    counts = lookup(
        lookup(counts, materialize(shares), ["slot"], "role"),
        role_stats,
        ["role"],
        "slot",
    )
    association = F.expr("count * ln(count / (links * share))")
    rank = F.row_number().over(
        Window.partitionBy("slot").orderBy(association.desc(), "role")
    )
    top_roles = counts.select("slot", "role", rank.alias("place")).filter(
        F.col("place") <= roles_per_option
    )
    weights = materialize(
        counts.selectExpr(
            "slot", "role", f"ln(1 + count / ({_PRIOR_WEIGHT} * share)) AS weight"
        )
    )

    candidates = (
        lookup(
            catalog.members(inference_df),
            materialize(top_roles),
            ["slot"],
            "response_id",
        )
        .groupBy("response_id")
        .agg(
            F.array_union(
                F.collect_set("role"), F.array(F.lit(most_common_role))
            ).alias("roles")
        )
        .join(inference_df, "response_id")
        .select("response_id", F.explode("roles").alias("role"), "choices")
    )
    scored = (
        catalog.members(repartition_and_materialize(candidates, "response_id"))
        .transform(lookup, weights, ["slot", "role"], "response_id", "left")
        .groupBy("response_id", "role")
        .agg(
            F.zeroifnull(F.sum("weight")).alias("weight"), F.count("*").alias("chosen")
        )
    )
    score = f"round(ln(size) + weight - chosen * ln(links + {_PRIOR_WEIGHT}), 9)"
    best_roles = lookup(scored, role_stats, ["role"], "response_id").groupBy(
        "response_id"
    )
    best_roles = best_roles.agg(F.expr(f"min(struct(-{score}, role)).role AS role"))
    prediction = F.coalesce("role", F.lit(most_common_role)).alias("predicted_dev_type")
    return inference_df.join(best_roles, "response_id", "left").select(
        "response_id", "dev_type", prediction
    )


def dev_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict developer roles from tool usage, imputing the role where it is missing."""
    return predict_roles(StarSchema.read(spark, data_dir))


def segment_respondents(
    star: StarSchema, warehouse: Warehouse, num_segments: int = 12, max_iter: int = 15
) -> DataFrame:
    """Cluster respondents by their choices with k-means, and store each segment's size and option shares.

    Centroids are initialized from random respondents. Spark's default (k-means||) favours distant points, which
    here are the few outliers who select nearly every option, so most clusters would be singletons.
    """
    catalog = open_numbered_catalog(star.options)
    respondents = repartition_and_materialize(star.with_choices(catalog), "response_id")
    if respondents.isEmpty():
        assignments = respondents.withColumn("segment", F.lit(0))
    else:
        with_slots = respondents.withColumn("slots", catalog.slot_array())
        examples = materialize(
            with_sparse_vectors(with_slots, "slots", catalog.width, "features").drop(
                "slots"
            )
        )
        kmeans = KMeans(
            k=num_segments,
            initMode="random",
            maxIter=max_iter,
            seed=0,
            solver="row",
            predictionCol="segment",
        )
        assignments = materialize(
            kmeans.fit(examples).transform(examples).drop("features")
        )

    sizes = assignments.groupBy("segment").agg(F.count("*").alias("respondents"))
    shares = (
        aggregate_by_option(catalog, assignments, ["segment"])
        .withColumnRenamed("respondents", "users")
        .join(sizes, "segment")
        .selectExpr(
            "segment",
            *OPTION_KEY,
            "option_name",
            "users",
            "users / respondents AS share",
        )
    )
    with warehouse.load() as txn:
        txn.write_all({SEGMENT_TABLE: sizes, SEGMENT_OPTION_TABLE: shares}, "overwrite")
    return assignments.select(
        "response_id", catalog.count().cast("long").alias("choices"), "segment"
    )


def respondent_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster respondents into twelve segments by the options they chose."""
    return segment_respondents(
        StarSchema.read(spark, data_dir), Warehouse(spark, output)
    )


def find_peers(star: StarSchema, num_peers: int = 5, min_choices: int = 5) -> DataFrame:
    """Return each respondent's nearest same-country neighbours by Jaccard similarity of choices, with their pay."""
    catalog = open_numbered_catalog(star.options)
    with_country = get_current_respondents(
        star.fact, "country", "comp_total_usd"
    ).filter(is_answered("country"))
    candidates = (
        star.with_choices(catalog, with_country)
        .filter(catalog.count() >= min_choices)
        .withColumn("slots", catalog.slot_array())
        .selectExpr(
            "country AS group",
            "response_id AS id",
            "slots",
            "comp_total_usd AS payload",
        )
    )
    neighbours = nearest_in_group(
        repartition_and_materialize(candidates, "id"), num_peers
    )
    return neighbours.toDF("response_id", "peer_id", "similarity", "peer_pay")


def similar_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five same-country peers with similar tools for each respondent, for pay comparison."""
    return find_peers(StarSchema.read(spark, data_dir))
