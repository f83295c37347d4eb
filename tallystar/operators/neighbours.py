"""Approximate nearest neighbour search over sets by Jaccard similarity, within groups of any size.

Each group is sorted by MinHash signature to bring similar sets together, then split into blocks of bounded size.
Similarities within a block are computed by matrix multiplication, and the task emits only each member's top k.
The search runs with several independent hashes in parallel and keeps each member's top k across all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.batches import flatten_lists, multi_hot_encode
from tallystar.operators.joins import lookup
from tallystar.operators.ordering import with_row_number
from tallystar.runtime import materialize, get_shuffle_partitions

_SIGNATURE_HASHES = 4
_SLOTS_PER_PRODUCT = 2048
_SCHEMA = "id bigint, neighbour bigint, similarity double, payload double"


def _nearest_in_block(block: pa.Table, neighbours: int) -> pa.Table:
    """Find each member's nearest neighbours in a block, ranking in float32 and then recomputing exact similarities."""
    row_indices, items = flatten_lists(block["slots"])
    sizes, (items, item_counts) = np.bincount(row_indices).astype(
        np.float32
    ), np.unique(items, return_counts=True)
    items = items[item_counts > 1]
    intersections = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, len(items), _SLOTS_PER_PRODUCT):
        multi_hot = multi_hot_encode(
            block["slots"], items[start : start + _SLOTS_PER_PRODUCT]
        ).astype(np.float32)
        intersections += multi_hot @ multi_hot.T
    scores = intersections / (sizes[:, None] + sizes - intersections)
    rows = np.arange(len(sizes))
    top_indices = [rows]
    for _ in range(min(neighbours, len(rows) - 1)):
        scores[rows, top_indices[-1]] = -1
        top_indices.append(scores.argmax(axis=1))
    rows, match_rows = (
        np.tile(rows, len(top_indices) - 1),
        np.concatenate(top_indices)[len(rows) :],
    )
    overlap = intersections[rows, match_rows].astype(np.float64)
    similarity = overlap / (sizes[rows] + sizes[match_rows] - overlap)
    columns = [
        block["id"].take(rows),
        block["id"].take(match_rows),
        similarity,
        block["payload"].take(match_rows),
    ]
    return pa.table(columns, ["id", "neighbour", "similarity", "payload"])


def nearest_in_group(
    members: DataFrame, neighbours: int, num_hashes: int = 6, block_size: int = 1024
) -> DataFrame:
    """Find each member's approximate nearest neighbours within its group.

    ``members`` must be materialized, with columns ``(group, id, slots, payload)`` and no empty ``slots``.
    Returns ``(id, neighbour, similarity, payload)`` with the neighbour's payload, a double. Similarities are exact.
    Recall and cost both grow with ``num_hashes * block_size``, the maximum number of comparisons per member.
    A group that fits in one block is searched only once, since every hash would produce the same block.
    """
    group_sizes = materialize(members.groupBy("group").agg(F.count("*").alias("size")))
    signature_sql = f"slice(sort_array(transform(slots, slot -> hash(slot, order))), 1, {_SIGNATURE_HASHES})"
    hashed = (
        lookup(members, group_sizes, ["group"], salt_by="id")
        .withColumn(
            "order",
            F.expr(f"explode(sequence(1, if(size > {block_size}, {num_hashes}, 1)))"),
        )
        .withColumn("signature", F.expr(signature_sql))
    )
    numbered = with_row_number(hashed, ["group", "order"], ["signature", "id"], "place")
    block_id = F.expr(f"floor((place - 1) / size * ceil(size / {block_size})) AS block")

    def search_block(block: pa.Table) -> pa.Table:
        return _nearest_in_block(block.sort_by("id"), neighbours)

    block_keys = ("group", "order", "block")
    blocks = numbered.select("group", "order", block_id, "id", "slots", "payload")
    blocks = blocks.repartition(
        get_shuffle_partitions(members.sparkSession), *block_keys
    )
    candidates = (
        blocks.groupBy(*block_keys)
        .applyInArrow(search_block, _SCHEMA)
        .repartition("id")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= neighbours)
        .drop("place")
    )
