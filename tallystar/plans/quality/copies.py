"""Detect exact and near-duplicate submissions across response ids.

To avoid pairwise comparison, responses are fingerprinted before the first shuffle. Responses that share a
fingerprint are linked to the group's minimum id, so the cost stays linear even for very large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import labels
from tallystar.operators.frames import repartition_small_scan
from tallystar.operators.graphs import connected_components
from tallystar.operators.joins import lookup
from tallystar.questionnaire import LIST_COLUMNS, MISSING, REQUIRED_ANSWERS
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.star.cleaning import get_latest_responses


def _fingerprint_responses(
    responses: DataFrame, columns: Sequence[str], min_answers: int, fingerprint: Column
) -> DataFrame:
    """Fingerprint the latest version of each response, skipping those with fewer than ``min_answers`` answers.

    ``fingerprint`` is an expression over the array column ``cells``.
    """
    with_cells = responses.withColumn("cells", labels(columns))
    answer_count = F.size(F.array_remove("cells", MISSING))
    latest = get_latest_responses(
        with_cells, answer_count.alias("answered"), fingerprint.alias("fingerprint")
    )
    return materialize(
        latest.filter(F.col("answered") >= min_answers).select(
            "response_id", "fingerprint"
        )
    )


def _with_duplicate_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep responses with duplicate ``keys`` and add each group's ``first_response_id`` and ``group_size``."""
    duplicate_groups = (
        df.groupBy(*keys)
        .agg(
            F.min("response_id").alias("first_response_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return lookup(df, materialize(duplicate_groups), keys, salt_by="response_id")


def find_exact_duplicates(responses: DataFrame, min_answers: int = 20) -> DataFrame:
    """Return responses that match another response on all required answers.

    Responses with fewer than ``min_answers`` answers are excluded because they can match by chance.
    """
    # Include the array hash to distinguish responses with the same concatenated text but different cell boundaries.
    digest = F.expr("unhex(sha2(concat_ws('|', cells, xxhash64(cells)), 256))")
    fingerprints = _fingerprint_responses(
        responses, REQUIRED_ANSWERS, min_answers, digest
    )
    return _with_duplicate_group(fingerprints, ["fingerprint"]).select(
        "response_id", "first_response_id", "group_size"
    )


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical submissions with different response ids, which would count one person multiple times."""
    return find_exact_duplicates(
        repartition_small_scan(Tables(spark, data_dir).responses)
    )


def find_near_duplicate_clusters(
    responses: DataFrame, min_answers: int = 10
) -> DataFrame:
    """Return connected components of responses, linking those that differ in at most one multi-select answer.

    Two such responses match once the differing answer is excluded, so each response gets one 128-bit
    leave-one-out key per answer.
    """
    indices = range(len(LIST_COLUMNS))
    cell_hashes = F.expr(
        f"array({', '.join(f'xxhash64(cells[{i}])' for i in indices)})"
    )
    masked_hashes = ", ".join(
        f"if(left_out = {i}, 0L, fingerprint[{i}])" for i in indices
    )
    match_keys = (
        _fingerprint_responses(responses, LIST_COLUMNS, min_answers, cell_hashes)
        .withColumn("left_out", F.explode(F.sequence(F.lit(0), F.lit(indices[-1]))))
        .selectExpr(
            "response_id",
            f"xxhash64(left_out, {masked_hashes}) AS high",
            f"xxhash64(~left_out, {masked_hashes}) AS low",
        )
    )
    edges = (
        _with_duplicate_group(match_keys, ["high", "low"])
        .filter("response_id > first_response_id")
        .selectExpr("response_id AS node", "first_response_id AS parent")
    )
    components = connected_components(edges).toDF("response_id", "ring_id")
    return _with_duplicate_group(components, ["ring_id"]).selectExpr(
        "response_id", "ring_id", "group_size AS ring_size"
    )


def copied_response_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ballot stuffing by finding clusters of near-duplicate responses."""
    return find_near_duplicate_clusters(Tables(spark, data_dir).responses)
