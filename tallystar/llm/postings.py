"""Find hashed text fragments, such as shingles or spans, that occur in more than one document.

There is roughly one *posting* (key, document) per word, too many to store as individual rows. Postings are bucketed
by key and shuffled once as packed arrays, and only those with shared keys are expanded into rows. To avoid skew, hot
keys are salted by document, and their partial results are aggregated afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    to_binary_array,
    cell_sizes,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    unpack_binary_array,
    slice_by_size,
)
from tallystar.llm.columns import limit_arrow_batch_size
from tallystar.runtime import materialize, get_shuffle_partitions

# Target number of postings a task holds in memory, both when bucketing them and when sorting a bucket.
BUCKET_POSTINGS = 1 << 21
# A key is hot if it fills at least 1 / HOT_PARTS of a bucket, so there are at most HOT_PARTS hot keys per bucket.
HOT_PARTS = 16
# Hot keys and their totals are broadcast, so only the top MAX_HOT_KEYS are salted. The rest stay bucketed by key.
MAX_HOT_KEYS = 1 << 20
_SAMPLE_HITS = 8
_BATCH_ROWS = 1 << 15

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, expected_postings: int
) -> DataFrame:
    """Return one row ``(owner..., key, holders, first)`` per owner of each key that has multiple owners.

    ``texts`` has a ``text`` column; its other columns are non-null bigints that together identify the text's
    *owner*. Rows with the same owner must have the same text and are counted once. ``extract_keys`` returns
    ``(keys, offsets)`` for a batch of texts. ``holders`` is the key's distinct owner count, and ``first`` flags the
    smallest owner. The result is exact: ``expected_postings`` and hot key sampling only affect load balancing.
    """
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    owner_cols = [name for name in texts.columns if name != "text"]
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = num_partitions * max(
        math.ceil(expected_postings / num_partitions / BUCKET_POSTINGS), 1
    )
    hot_key_limit = min(num_buckets * HOT_PARTS, MAX_HOT_KEYS)
    hot_keys = spark.sparkContext.broadcast(
        _detect_hot_keys(texts, extract_keys, hot_key_limit, expected_postings)
    )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *owners in _iter_posting_blocks(batches, extract_keys, owner_cols):
            is_hot = _is_in(keys, hot_keys.value)
            bucket_ids = keys.copy()
            bucket_ids[is_hot] = mix64(
                keys[is_hot] + sum(column[is_hot] for column in owners)
            )
            bucket_ids = (bucket_ids.view(np.uint64) % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bucket_sizes = np.bincount(bucket_ids)
            nonempty_buckets = np.flatnonzero(bucket_sizes)
            packed = [
                to_binary_array(
                    column[order], lengths_to_offsets(bucket_sizes[nonempty_buckets])
                )
                for column in (keys, *owners)
            ]
            bucket_batch = pa.record_batch(
                [nonempty_buckets.astype(np.int32), *packed],
                ["bucket", "key", *owner_cols],
            )
            yield from (
                bucket_batch[rows] for rows in slice_by_size(cell_sizes(packed[0]))
            )

    def match_keys(bucket: pa.Table) -> pa.Table:
        keys = unpack_binary_array(bucket["key"], np.int64)
        sorted_keys = np.sort(keys)
        rows = np.flatnonzero(
            _is_in(
                keys,
                np.concatenate(
                    [sorted_keys[~run_start_mask(sorted_keys)], hot_keys.value]
                ),
            )
        )
        columns = [
            keys[rows],
            *(unpack_binary_array(bucket[name], np.int64)[rows] for name in owner_cols),
        ]
        order = np.lexsort(columns[::-1])
        order = order[run_start_mask(*(column[order] for column in columns))]
        keys, *owners = (column[order] for column in columns)
        is_first = run_start_mask(keys)
        group_sizes = np.diff(np.flatnonzero(is_first), append=len(keys))
        owner_counts = np.repeat(group_sizes, group_sizes)
        is_hot = _is_in(keys, hot_keys.value)
        candidates = pa.table(
            [*owners, keys, owner_counts, is_first, is_hot],
            [*owner_cols, "key", "holders", "first", "hot"],
        )
        return pa.Table.from_batches(
            candidates.filter(is_hot | (owner_counts > 1)).to_batches(_BATCH_ROWS),
            candidates.schema,
        )

    packed_schema = "bucket int, key binary, " + ", ".join(
        f"{name} binary" for name in owner_cols
    )
    schema = (
        "".join(f"{name} bigint, " for name in owner_cols)
        + "key bigint, holders bigint, first boolean, hot boolean"
    )
    bucketed = texts.mapInArrow(bucket_postings, packed_schema).repartitionById(
        num_partitions, "bucket"
    )
    matched = materialize(bucketed.groupBy("bucket").applyInArrow(match_keys, schema))
    return (
        _aggregate_hot_keys(matched, owner_cols)
        if len(hot_keys.value)
        else matched.drop("hot")
    )


def _aggregate_hot_keys(matched: DataFrame, owner_cols: list[str]) -> DataFrame:
    totals = (
        matched.filter("hot AND first")
        .groupBy("key")
        .agg(
            F.sum("holders").alias("all_holders"),
            F.min(F.struct(*owner_cols)).alias("least"),
        )
    )
    owner_count = F.coalesce("all_holders", "holders").alias("holders")
    is_first = F.coalesce(
        F.struct(*owner_cols) == F.col("least"), F.col("first")
    ).alias("first")
    return (
        matched.join(F.broadcast(totals), "key", "left")
        .select(*owner_cols, "key", owner_count, is_first)
        .filter("holders > 1")
    )


def _detect_hot_keys(
    texts: DataFrame, extract_keys: KeyExtractor, max_keys: int, expected_postings: int
) -> np.ndarray:
    """Return up to ``max_keys`` keys, each estimated from a sample to have at least ``1 / max_keys`` of all postings."""

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(cell_sizes(batch["text"])):
                yield pa.record_batch({"key": extract_keys(batch["text"][rows])[0]})

    sample = texts.select("text").sample(
        min(_SAMPLE_HITS * max_keys / max(expected_postings, 1), 1.0), seed=0
    )
    key_counts = sample.mapInArrow(emit_keys, "key bigint").groupBy("key").count()
    hot_keys = (
        key_counts.filter(F.col("count") >= _SAMPLE_HITS)
        .orderBy(F.desc("count"), "key")
        .limit(max_keys)
    )
    return hot_keys.toArrow()["key"].to_numpy()


def _iter_posting_blocks(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor, owner_cols: list[str]
) -> Iterator[list[np.ndarray]]:
    """Yield blocks of ``(key, owner...)`` columns, deduplicating input rows by owner within each task."""
    seen_owners, block, block_size = set(), [], 0
    for batch in batches:
        owner_ids = list(
            zip(*(batch[name].to_pylist() for name in owner_cols), strict=True)
        )
        for rows in slice_by_size(cell_sizes(batch["text"])):
            new_owner_rows = {
                owner_ids[row]: row
                for row in range(rows.start, rows.stop)
                if owner_ids[row] not in seen_owners
            }
            if not new_owner_rows:
                continue
            seen_owners.update(new_owner_rows)
            chunk = batch.take(list(new_owner_rows.values()))
            keys, offsets = extract_keys(chunk["text"])
            block.append(
                [
                    keys,
                    *(
                        np.repeat(chunk[name].to_numpy(), np.diff(offsets))
                        for name in owner_cols
                    ),
                ]
            )
            block_size += len(keys)
            if 2 * block_size >= BUCKET_POSTINGS:
                columns, block, block_size = (
                    [np.concatenate(column) for column in zip(*block, strict=True)],
                    [],
                    0,
                )
                yield columns
    if block_size:
        yield [np.concatenate(column) for column in zip(*block, strict=True)]


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)
