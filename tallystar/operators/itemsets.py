"""Co-occurrence counts and frequent itemset mining over ascending arrays of item indices (``slots``)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.batches import matrix_to_list_array, multi_hot_encode
from tallystar.operators.frames import union_all
from tallystar.runtime import materialize, get_shuffle_partitions

# Task sizing: the approximate maximum number of candidates per task, and the row count that justifies a task.
CANDIDATES_PER_TASK = 2_000_000
ROWS_PER_TASK = 5_000
_CANDIDATES_PER_STEP = 1024


def count_pairs(transactions: DataFrame, items_col: str) -> DataFrame:
    """Return pair counts ``(a, b, together)`` with ``a <= b``. Rows where ``a == b`` hold single-item counts.

    Only pairs that occur in the data are generated, and they are partially aggregated before the shuffle.
    """
    exploded = transactions.select(
        items_col, F.posexplode(items_col).alias("place", "a")
    )
    pairs = exploded.selectExpr(
        "a", f"explode(slice({items_col}, place + 1, size({items_col}))) AS b"
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def find_frequent_itemsets(
    transactions: DataFrame, items_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Return ``(slots, count)`` for sorted itemsets of size 2 to ``max_size`` found in at least ``min_count`` rows.

    Uses Apriori with each level's candidates in a DataFrame. Unlike FP-growth, it stops at ``max_size`` and
    avoids skew on popular items. ``transactions`` must be materialized: it is read once per level, and rows
    are assigned to tasks by position so that identical transactions are also spread out.
    """
    pairs = count_pairs(transactions, items_col).filter(
        f"a < b AND together >= {min_count}"
    )
    levels = [
        materialize(pairs.selectExpr("array(a, b) AS slots", "together AS count"))
    ]
    num_buckets = min(
        math.ceil(transactions.count() / ROWS_PER_TASK),
        get_shuffle_partitions(transactions.sparkSession),
    )
    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(levels[-1], size))
        if candidates.isEmpty():
            break
        eligible_transactions = transactions.select(
            F.col(items_col).alias("held")
        ).filter(F.size("held") >= size)
        support_counts = _count_candidates(
            eligible_transactions, candidates, size, num_buckets
        )
        levels.append(materialize(support_counts.filter(f"count >= {min_count}")))
    return union_all(levels)


def _generate_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of ``size`` items whose prefix and suffix of length ``size - 1`` are both frequent."""
    prefixes = frequent_itemsets.selectExpr(
        "slots[0] AS head", f"slice(slots, 2, {size - 2}) AS middle"
    )
    suffixes = frequent_itemsets.selectExpr(
        f"slice(slots, 1, {size - 2}) AS middle", "slots AS tail"
    )
    return prefixes.join(suffixes, "middle").selectExpr(
        "concat(array(head), tail) AS slots"
    )


def _count_candidates(
    transactions: DataFrame, candidates: DataFrame, size: int, num_buckets: int
) -> DataFrame:
    """Count candidate support using one task per combination of candidate shard and transaction bucket."""
    num_candidates = candidates.count()
    num_shards = math.ceil(num_candidates / CANDIDATES_PER_TASK)
    num_chunks = num_shards * math.ceil(
        num_candidates / num_shards / _CANDIDATES_PER_STEP
    )
    num_tasks = num_shards * num_buckets
    task_candidates = (
        candidates.groupBy(F.expr(f"pmod(hash(slots), {num_chunks}) AS pack"))
        .agg(F.flatten(F.collect_list("slots")).alias("asked"))
        .selectExpr(
            "asked",
            f"explode(sequence(pack % {num_shards}, {num_tasks - 1}, {num_shards})) AS task",
        )
    )
    bucketed = transactions.withColumn(
        "first",
        F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(num_buckets))
        * num_shards,
    )
    task_transactions = bucketed.selectExpr(
        "held", f"explode(sequence(first, first + {num_shards - 1})) AS task"
    )
    return (
        task_candidates.unionByName(task_transactions, allowMissingColumns=True)
        .repartitionById(num_tasks, F.col("task").cast("int"))
        .sortWithinPartitions(F.col("asked").isNull())
        .mapInArrow(
            partial(_count_partition_candidates, size=size),
            "slots array<int>, count bigint",
        )
        .groupBy("slots")
        .agg(F.sum("count").alias("count"))
    )


def _count_partition_candidates(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a partition's candidates, which must come first, then stream its transactions to count support."""
    chunks, counts = [], None
    for batch in batches:
        chunks.append(batch["asked"].flatten().to_numpy().copy())
        transactions = batch["held"].drop_null()
        if not len(transactions):
            continue
        if counts is None:
            items, candidates = np.unique(
                np.concatenate(chunks).reshape(-1, size), return_inverse=True
            )
            counts = np.zeros(len(candidates), np.int64)
        counts += np.concatenate(
            [[], *_count_support(multi_hot_encode(transactions, items), candidates)]
        ).astype(np.int64)
    if counts is not None:
        yield pa.record_batch(
            {
                "slots": matrix_to_list_array(items[candidates[counts > 0]]),
                "count": counts[counts > 0],
            }
        )


def _count_support(
    multi_hot: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield support counts by intersecting the row bitmaps (64 rows per word) of each candidate's items."""
    padded = np.pad(multi_hot, ((0, -len(multi_hot) % 64), (0, 0)))
    bitmaps = np.ascontiguousarray(np.packbits(padded, axis=0).T).view(np.uint64)
    for start in range(0, len(candidates), _CANDIDATES_PER_STEP):
        intersection = np.bitwise_and.reduce(
            bitmaps[candidates[start : start + _CANDIDATES_PER_STEP].T]
        )
        yield np.bitwise_count(intersection).sum(axis=1)
