"""Approximate nearest neighbour search by cosine similarity, using one vantage-point tree per shard.

Rows are hash-partitioned into shards by id, so clustered or identical vectors cannot cause skew. Vectors that are
null, empty or zero, contain a null or non-finite component, or have no id are excluded. Only vectors of the same
dimension are compared. Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.columns import named
from tallystar.llm.vantage_tree import TreeSearch, VantagePointTree
from tallystar.operators.joins import broadcast_if_small
from tallystar.runtime import materialize, get_shuffle_partitions

MIN_SHARDS = 8
# Number of vector components per query block. Bounds the working memory of a search.
BLOCK_VALUES = 1 << 17


def filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return one ``(id, vector, width)`` row per id that has a finite, non-zero vector."""
    vectors = df.select(
        named(key).cast("bigint").alias("id"),
        named(vector).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return (
        valid.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("width", F.size("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_values: int = 1 << 21,
    leaf_rows: int = 64,
) -> DataFrame:
    """Index all valid vectors. Returns one ``(width, shard, rows, tree)`` row per shard, which can be saved as Parquet.

    Each shard holds at most about ``shard_values`` vector components, so the shard count grows with the table.
    """
    if leaf_rows < 2:
        raise ValueError("a leaf must have room for two rows")
    vectors = materialize(filter_valid_vectors(df, key, vector))
    num_shards = F.greatest(F.ceil(F.sum("width") / shard_values), F.lit(MIN_SHARDS))
    shard_counts = materialize(vectors.groupBy("width").agg(num_shards.alias("shards")))

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = VantagePointTree.build(
            shard["id"].to_numpy(), _to_matrix(shard["vector"]), leaf_rows
        )
        group_keys = {name: shard[name][:1] for name in ("width", "shard")}
        return pa.table(
            {**group_keys, "rows": [shard.num_rows], "tree": [tree.to_bytes()]}
        )

    sharded = vectors.join(broadcast_if_small(shard_counts), "width").selectExpr(
        "width", "pmod(xxhash64(id), shards) AS shard", "id", "vector"
    )
    schema = "width int, shard bigint, rows bigint, tree binary"
    return materialize(
        sharded.groupBy("width", "shard").applyInArrow(build_shard_tree, schema)
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in batch["width"].unique():
            same_width = batch.filter(pc.equal(batch["width"], width))
            block_rows = max(BLOCK_VALUES // width.as_py(), 1)
            for start in range(0, same_width.num_rows, block_rows):
                block = same_width[start : start + block_rows]
                ids = block["id"].to_numpy().tobytes()
                values = _to_matrix(block["vector"]).tobytes()
                yield pa.record_batch(
                    {"width": block["width"][:1], "ids": [ids], "block": [values]}
                )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    factor: float = 2.0,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
) -> DataFrame:
    """Return the ``k`` nearest neighbours found for each valid query as ``(query_id, rank, vec_id, score)``.

    A ``factor`` of 1 gives exact search. Larger values prune more, and the k-th result is at most ``factor`` times as
    far as the true k-th neighbour. Scores are exact cosine similarities, with ties broken by the smaller id.
    ``skip_own`` excludes the row with the query's own id. The result is empty if the index or the queries are empty.

    Queries are streamed to each shard in blocks, so a task holds one tree and one block at a time.
    """
    if factor < 1 or k < 1:
        raise ValueError("factor and k must be at least 1")
    shards = materialize(index.select("width", "shard"))
    blocks = filter_valid_vectors(queries, key, vector).mapInArrow(
        _pack_blocks, "width int, ids binary, block binary"
    )
    shard_queries = blocks.join(broadcast_if_small(shards), "width")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for serialized_tree, ids, block in zip(
                batch["tree"], batch["ids"], batch["block"], strict=True
            ):
                if serialized_tree.is_valid:
                    tree = VantagePointTree.from_bytes(serialized_tree.as_py())
                    continue
                query_ids = np.frombuffer(ids.as_py(), np.int64)
                query_vectors = np.frombuffer(block.as_py()).reshape(len(query_ids), -1)
                top_k = TreeSearch(tree, query_ids, query_vectors, k, factor, skip_own)
                rows, cols = np.nonzero(top_k.scores > -np.inf)
                yield pa.record_batch(
                    {
                        "query_id": query_ids[rows],
                        "vec_id": top_k.ids[rows, cols],
                        "score": top_k.scores[rows, cols],
                    }
                )

    candidates = (
        index.unionByName(shard_queries, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(index.sparkSession), "width", "shard")
        .sortWithinPartitions("width", "shard", F.col("tree").isNull())
        .mapInArrow(search_partition, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
