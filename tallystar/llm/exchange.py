"""Exchange clustering: greedily reassign items to classes to maximize the likelihood of a class bigram model.

Uses the objective of Brown et al. (1992) and the search algorithm of Martin et al. (1998), distributed as in
Uszkoreit and Brants (2008). Each task holds the bigrams for a shard of items and reassigns those items sequentially,
keeping all other assignments fixed. Only class assignments and class bigram counts are transferred between rounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.llm.arrays import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    unpack_binary_array,
)
from tallystar.operators.batches import sum_arrays
from tallystar.runtime import get_core_count, materialize

# Number of bigrams a task holds in memory at once.
BLOCK_BIGRAMS = 1 << 21
_MIN_SHARDS = 8


def _sum_by_code(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    starts = np.flatnonzero(run_start_mask(codes[order]))
    return codes[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def count_bigrams(
    df: DataFrame,
    extract_bigrams: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    num_items: int,
    expected_count: int,
) -> DataFrame:
    """Count bigrams encoded as ``first * num_items + second``, returning one row of packed counts per item shard.

    Each shard holds its items' outgoing (``ahead``) and incoming (``behind``) bigrams as ``item * num_items + other``.
    """
    if num_items > 1 << 16:
        raise ValueError("a bigram of two items must fit 32 bits")
    num_shards = min(
        max(math.ceil(expected_count / BLOCK_BIGRAMS), _MIN_SHARDS), num_items
    )

    def pack_by_shard(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        shard_ids = (codes // num_items % num_shards).astype(np.uint16)
        order = np.argsort(shard_ids, kind="stable")
        sizes = np.bincount(shard_ids)
        nonempty = np.flatnonzero(sizes)
        packed = [
            to_binary_array(column[order], lengths_to_offsets(sizes[nonempty]))
            for column in (codes, counts)
        ]
        return pa.record_batch(
            [nonempty.astype(np.int32), *packed], ["shard", "codes", "counts"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for bigrams in (
            bigrams for batch in batches for bigrams in extract_bigrams(batch)
        ):
            buffer.append(bigrams.astype(np.uint32))
            if sum(map(len, buffer)) >= 2 * BLOCK_BIGRAMS:
                yield pack_by_shard(
                    *np.unique(np.concatenate(buffer), return_counts=True)
                )
                buffer = []
        if buffer:
            yield pack_by_shard(*np.unique(np.concatenate(buffer), return_counts=True))

    def reverse_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(batch.num_rows)
        ):
            first, second = np.divmod(
                unpack_binary_array(shard["codes"], np.uint32), np.uint32(num_items)
            )
            yield pack_by_shard(
                second * num_items + first,
                unpack_binary_array(shard["counts"], np.int64),
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.empty(0, np.uint32)
        counts = np.empty(0, np.int64)
        for batch in batches:
            codes = np.concatenate(
                [codes, unpack_binary_array(batch["codes"], np.uint32)]
            )
            counts = np.concatenate(
                [counts, unpack_binary_array(batch["counts"], np.int64)]
            )
            codes, counts = _sum_by_code(codes, counts)
        yield pack_by_shard(codes, counts)

    schema = "shard int, codes binary, counts binary"
    num_partitions = min(
        num_shards, max(get_core_count(df.sparkSession), num_shards // 4)
    )

    def merge_by_shard(partial_counts: DataFrame) -> DataFrame:
        return (
            partial_counts.repartitionById(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(merge_counts, schema)
        )

    outgoing = materialize(merge_by_shard(df.mapInArrow(count_partition, schema)))
    incoming = merge_by_shard(outgoing.mapInArrow(reverse_bigrams, schema)).toDF(
        "shard", "behind", "behind_counts"
    )
    sides = [
        side.repartitionById(num_partitions, "shard")
        for side in (outgoing.toDF("shard", "ahead", "ahead_counts"), incoming)
    ]
    return materialize(sides[0].join(sides[1], "shard", "full"))


def _count_neighbour_classes(
    shard: pa.RecordBatch, side: str, classes: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return a shard's item IDs, their neighbour counts per class on ``side``, and their self-transition counts."""
    items, neighbours = np.divmod(
        unpack_binary_array(shard[side], np.uint32), np.uint32(len(classes))
    )
    counts = unpack_binary_array(shard[f"{side}_counts"], np.int64).astype(float)
    is_run_start = run_start_mask(items)
    rows = np.cumsum(is_run_start) - 1
    item_ids = items[is_run_start]
    is_self_loop = items == neighbours
    class_counts = np.bincount(
        rows * size + classes[neighbours], counts, len(item_ids) * size
    ).reshape(-1, size)
    return (
        item_ids,
        class_counts,
        np.bincount(rows[is_self_loop], counts[is_self_loop], len(item_ids)),
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the corpus log-likelihood from class bigram counts, up to a constant independent of the clustering."""
    return (
        _x_log_x(transitions).sum()
        - _x_log_x(transitions.sum(0)).sum()
        - _x_log_x(transitions.sum(1)).sum()
    )


def reassign_item(
    transitions: np.ndarray,
    old_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> int:
    """Move an item from ``old_class`` to its best class, update ``transitions`` in place, and return that class.

    ``outgoing`` and ``incoming`` count its successors and predecessors by class; ``self_loops`` counts its
    self-transitions.
    """
    outgoing[old_class] -= self_loops
    incoming[old_class] -= self_loops

    def update_transitions(class_id: int, sign: int) -> None:
        transitions[class_id] += sign * outgoing
        transitions[:, class_id] += sign * incoming
        transitions[class_id, class_id] += sign * self_loops

    def gain(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
        return _x_log_x(counts + delta) - _x_log_x(counts)

    update_transitions(old_class, -1)
    next_ids = np.flatnonzero(outgoing)
    prev_ids = np.flatnonzero(incoming)
    diagonal = transitions.diagonal()
    gains = gain(transitions[:, next_ids], outgoing[next_ids]).sum(1) + gain(
        transitions[prev_ids].T, incoming[prev_ids]
    ).sum(1)
    gains += (
        gain(diagonal, outgoing + incoming + self_loops)
        - gain(diagonal, outgoing)
        - gain(diagonal, incoming)
    )
    gains -= gain(transitions.sum(1) + incoming, outgoing.sum() + self_loops)
    gains -= gain(transitions.sum(0) + outgoing, incoming.sum() + self_loops)
    best_class = int(gains.argmax())
    update_transitions(best_class, 1)
    return best_class


def cluster_items(
    bigrams: DataFrame, num_items: int, size: int, rounds: int
) -> np.ndarray:
    """Assign each item from :func:`count_bigrams` to one of ``size`` classes.

    Items must be ordered by descending frequency, and each must have equal outgoing and incoming bigram counts.
    Initially, the most frequent items get their own classes and the rest share the last class. Each round reassigns
    half of the items, since updating all at once can make neighbours oscillate. Returns the best clustering found.
    """

    def count_transitions(classes: np.ndarray) -> np.ndarray:
        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            transitions = np.zeros((size, size))
            for row in range(batch.num_rows):
                item_ids, outgoing, _ = _count_neighbour_classes(
                    batch[row : row + 1], "ahead", classes, size
                )
                np.add.at(transitions, classes[item_ids], outgoing)
            return transitions

        return sum_arrays(
            bigrams.select("ahead", "ahead_counts"), count_batch, (size, size)
        )

    def run_exchange_round(
        classes: np.ndarray, transitions: np.ndarray, active_mask: np.ndarray
    ) -> np.ndarray:
        def reassign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                batch[row : row + 1]
                for batch in batches
                for row in range(batch.num_rows)
            ):
                item_ids, outgoing, self_loops = _count_neighbour_classes(
                    shard, "ahead", classes, size
                )
                incoming, local_counts = (
                    _count_neighbour_classes(shard, "behind", classes, size)[1],
                    transitions.copy(),
                )
                active = np.flatnonzero(active_mask[item_ids])
                targets = [
                    reassign_item(
                        local_counts,
                        classes[item_ids[i]],
                        outgoing[i],
                        incoming[i],
                        self_loops[i],
                    )
                    for i in active
                ]
                yield pa.record_batch(
                    {
                        "item": item_ids[active].astype(np.int32),
                        "target": np.array(targets, np.int32),
                    }
                )

        assignments = bigrams.mapInArrow(
            reassign_partition, "item int, target int"
        ).toArrow()
        new_classes = classes.copy()
        new_classes[assignments["item"].to_numpy()] = assignments["target"].to_numpy()
        return new_classes

    classes = np.minimum(np.arange(num_items), size - 1)
    update_groups = np.random.default_rng(0).integers(2, size=num_items)
    transitions = count_transitions(classes)
    best = (log_likelihood(transitions), classes)
    for round_index in range(rounds):
        classes = run_exchange_round(
            classes, transitions, update_groups == round_index % 2
        )
        transitions = count_transitions(classes)
        best = max(
            best,
            (log_likelihood(transitions), classes),
            key=lambda candidate: candidate[0],
        )
    return best[1]
