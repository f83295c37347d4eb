"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

1. Group exact duplicates by digest and compute each shingle's document frequency over the whole corpus.
2. Split each text's weighted MinHash signature into LSH bands. Texts with a matching band share a *bucket*.
3. Compare each text with the *pivot* of each of its buckets and find the connected components of the matches.
4. Compare each text outside its pivot's component with that pivot's other texts, except those pruned by a distance
   bound. No match within a bucket is lost, and the cost of a group of duplicates is linear in its size.

Every edge is verified against the full weighted shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.llm.arrays import SLICE_ROWS, cell_sizes, slice_by_size
from tallystar.llm.columns import named, row_hash, text_of, unique_column_name
from tallystar.llm.postings import find_shared_keys
from tallystar.llm.weighted_minhash import (
    band_hashes,
    consistent_samples,
    inverse_document_frequency,
    shingle_hashes,
    weighted_jaccard,
)
from tallystar.operators.graphs import connected_components
from tallystar.operators.joins import broadcast_if_small, lookup
from tallystar.runtime import materialize, get_shuffle_partitions

# Block sizes for comparing a group: PART_MEMBERS rows as long as that adds parallelism, and at most PART_BYTES bytes.
PART_MEMBERS = 128
PART_BYTES = 1 << 23

_BYTES_PER_WORD = 6
_ROUNDING_TOLERANCE = 1e-6
_SKETCH_SCHEMA = "node binary, shingles binary, weights binary, bands array<long>, total double, shared double, rarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    The default bands miss 1 in 1,500 pairs at the threshold. ``idf_floor`` is the weight of a shingle that occurs in
    every text, relative to 1 for a unique shingle. At 0 (standard IDF), the most heavily duplicated texts would go
    undetected, because their shared shingles would have negligible weight compared with a few edited words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 6
    idf_floor: float = 0.5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.idf_floor <= 1):
            raise ValueError("threshold must lie in (0, 1] and idf_floor in [0, 1]")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, class_id, class_size)`` for each row of ``docs``. A cluster's id is its smallest integer key.

    Null text is treated as empty. Texts without words are duplicates only if they are identical. Repeated rows count
    as ordinary duplicates, and a cluster whose keys are all null has a null id. Other columns are ignored.
    """
    members = _map_docs_to_nodes(docs, key, text)
    clusters = _build_clusters(docs, members, similarity, text)
    return lookup(members, clusters, ["node"], salt_by="id", how="left").select(
        F.col("id").alias(key),
        F.coalesce("keeper.id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest key is kept, with nulls last. Ties are broken by the text hash, then the row hash.
    """
    clusters = _build_clusters(
        docs, _map_docs_to_nodes(docs, key, text), similarity, text
    )
    row = F.struct(*map(named, docs.columns)).alias("row")
    keyed = docs.select(
        row, named(key).cast("bigint").alias("id"), _digest(text).alias("node")
    )
    joined = lookup(keyed, clusters, ["node"], salt_by="id", how="left")
    canonical = joined.where(
        "keeper IS NULL OR id <=> keeper.id AND node = keeper.node"
    )
    if clusters.where("keeper.repeats > 1").isEmpty():
        return canonical.select("row.*")
    ties = canonical.where("keeper.repeats > 1").select("row.*")
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy(_digest(text)).orderBy(row_hash(docs))
    deduplicated = (
        ties.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return (
        canonical.where("keeper IS NULL OR keeper.repeats = 1")
        .select("row.*")
        .union(deduplicated)
    )


def _digest(text: str) -> Column:
    return F.unhex(F.md5(text_of(text)))


def _map_docs_to_nodes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return each row's ``id``, graph ``node`` (the digest of its text) and text size in ``bytes``."""
    size = F.octet_length(text_of(text)).alias("bytes")
    return materialize(
        docs.select(
            named(key).cast("bigint").alias("id"), _digest(text).alias("node"), size
        )
    )


def _build_clusters(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig, text: str
) -> DataFrame:
    """Return ``(node, keeper, class_size)`` for each distinct text in a cluster with more than one row."""
    row_counts = members.groupBy("node", "bytes", "id").agg(
        F.count("*").alias("repeats")
    )
    canonical = F.expr(
        "min(struct(id IS NULL AS unnamed, id, node, repeats)) AS keeper"
    )
    nodes = materialize(
        row_counts.groupBy("node", "bytes").agg(
            canonical, F.sum("repeats").alias("copies")
        )
    )
    num_texts, size = nodes.selectExpr("count(*)", "coalesce(sum(bytes), 0)").first()
    sketches = _build_sketches(
        docs.select(text_of(text).alias("text")),
        num_texts,
        size // _BYTES_PER_WORD,
        similarity,
    )

    joined = nodes.join(
        _find_components(sketches, similarity.threshold - _ROUNDING_TOLERANCE),
        "node",
        "left",
    )
    clustered = joined.where("component IS NOT NULL OR copies > 1")
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = clustered.groupBy("component").agg(
        F.min("keeper").alias("keeper"), F.sum("copies").alias("class_size")
    )
    labelled = lookup(
        clustered.select("node", "component"),
        materialize(clusters),
        ["component"],
        salt_by="node",
    )
    return materialize(labelled.drop("component"))


def _build_sketches(
    texts: DataFrame, distinct_count: int, num_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the weighted shingles and LSH bands of each distinct text that could have a near duplicate.

    ``shared`` is the weight of the shingles that also occur in another text. ``shared / total`` is an upper bound on
    similarity, so texts where it falls below the threshold are skipped. ``rarity`` is the mean IDF.
    """
    hash_shingles = partial(shingle_hashes, width=similarity.shingle_words)
    keyed = texts.select(F.xxhash64("text").alias("owner"), "text")
    frequencies = (
        find_shared_keys(keyed, hash_shingles, num_words)
        .repartition(get_shuffle_partitions(texts.sparkSession), "owner")
        .groupBy("owner")
        .agg(F.collect_list(F.struct("key", "holders")).alias("common"))
    )
    schema = to_arrow_schema(StructType.fromDDL(_SKETCH_SCHEMA))

    def build_sketch(
        node: bytes, hashes: np.ndarray, shared_shingles: pa.StructArray
    ) -> dict | None:
        shingles, counts = np.unique(hashes, return_counts=True)
        keys, doc_freqs = (field.to_numpy() for field in shared_shingles.flatten())
        shared_idx = np.searchsorted(shingles[:-1], keys)
        weights = counts.astype(np.float32)
        weights[shared_idx] *= inverse_document_frequency(
            doc_freqs, distinct_count, similarity.idf_floor
        )
        total = weights.sum(dtype=float)
        shared = weights[shared_idx].sum(dtype=float)
        if shared < (similarity.threshold - _ROUNDING_TOLERANCE) * total:
            return None
        signature = consistent_samples(
            shingles, weights, similarity.bands * similarity.band_samples
        )
        bands = band_hashes(signature, similarity.bands)
        values = (
            node,
            shingles.tobytes(),
            weights.tobytes(),
            bands,
            total,
            shared,
            total / len(hashes),
        )
        return dict(zip(schema.names, values, strict=True))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows] for rows in slice_by_size(cell_sizes(batch["text"]))
            ):
                hashes, offsets = hash_shingles(chunk["text"])
                shared_shingles = (cell.values for cell in chunk["common"])
                rows = map(
                    build_sketch,
                    chunk["node"].to_pylist(),
                    np.split(hashes, offsets[1:-1]),
                    shared_shingles,
                )
                yield pa.RecordBatch.from_pylist(list(filter(None, rows)), schema)

    overlapping = keyed.dropDuplicates(["owner"]).join(frequencies, "owner")
    return materialize(
        overlapping.withColumn("node", _digest("text")).mapInArrow(
            sketch_batches, _SKETCH_SCHEMA
        )
    )


def _find_components(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, component)`` for each text with at least one edge in the similarity graph."""
    size = (F.length("shingles") + F.length("weights")).alias("bytes")
    banded = materialize(sketches.select("node", size, "rarity", "bands"))
    buckets = banded.select(
        "node", "bytes", "rarity", F.explode("bands").alias("bucket")
    )
    # Use the text with the most common shingles as the pivot: it is the likeliest original of a group of edited copies.
    pivots = buckets.groupBy("bucket").agg(
        F.expr("min(struct(rarity, node)).node AS pivot"), F.count("*").alias("size")
    )
    buckets = lookup(
        buckets, materialize(pivots.where("size > 1")), ["bucket"], salt_by="node"
    )
    groups = (
        buckets.select("pivot", "node", "bytes")
        .distinct()
        .withColumn("left", F.expr("node = pivot"))
    )

    schema = "pivot binary, node binary, bytes int, similarity double"
    scores = _compare_in_tiles(groups, sketches, _similarities_to_pivot, schema)
    components = materialize(
        connected_components(
            _to_canonical_edges(scores.where(F.col("similarity") >= threshold), "pivot")
        )
    )
    new_edges = _compare_in_tiles(
        _unresolved_members(scores, components, threshold),
        sketches,
        partial(_find_merging_edges, threshold=threshold),
        "node binary, other binary",
    )
    if new_edges.isEmpty():
        return components
    existing_edges = _to_canonical_edges(
        components.where("node <> component"), "component"
    )
    return connected_components(
        existing_edges.union(_to_canonical_edges(new_edges, "other"))
    )


def _to_canonical_edges(links: DataFrame, other: str) -> DataFrame:
    return links.select(
        F.greatest("node", other).alias("node"), F.least("node", other).alias("parent")
    )


def _unresolved_members(
    scores: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return each group's members outside the pivot's component (left side) and their candidate matches (right side).

    Weighted Jaccard distance is a metric, so by the triangle inequality two matching texts cannot differ by more than
    ``1 - threshold`` in their similarity to the pivot.
    """
    members = lookup(scores, components, ["node"], salt_by="pivot", how="left")
    members = lookup(
        members, components.toDF("pivot", "home"), ["pivot"], salt_by="node", how="left"
    )
    members = members.withColumn("component", F.coalesce("component", "node"))
    members = materialize(
        members.withColumn("outsider", F.expr("component <> coalesce(home, pivot)"))
    )
    stats = members.where("outsider").groupBy("pivot")
    stats = stats.agg(
        F.max("similarity").alias("closest"),
        F.expr("min(component) < max(component) AS mixed"),
    )
    candidates = lookup(members, materialize(stats), ["pivot"], salt_by="node")
    candidates = candidates.where(
        f"if(outsider, mixed, similarity <= closest + {1 - threshold})"
    )
    columns = ("pivot", "node", "bytes", "component")
    unmatched = members.where("outsider").selectExpr(*columns, "true AS left")
    return unmatched.union(candidates.selectExpr(*columns, "false AS left"))


def _similarities(left: list[dict], right: list[dict]) -> Iterator[np.ndarray]:
    left_sets, right_sets = (
        [
            (
                np.frombuffer(row["shingles"], np.int64),
                np.frombuffer(row["weights"], np.float32),
            )
            for row in side
        ]
        for side in (left, right)
    )
    return weighted_jaccard(left_sets, right_sets)


def _similarities_to_pivot(pivot: list[dict], members: list[dict]) -> Iterator[dict]:
    for row, similarity in zip(
        members, next(_similarities(pivot, members)), strict=True
    ):
        yield {
            "pivot": row["pivot"],
            "node": row["node"],
            "bytes": row["bytes"],
            "similarity": similarity,
        }


def _find_merging_edges(
    outsiders: list[dict], partners: list[dict], threshold: float
) -> Iterator[dict]:
    """Yield a minimal set of edges that merges all components connected by a similar pair in this tile."""
    encoded = pa.array(
        [row["component"] for row in outsiders + partners]
    ).dictionary_encode()
    component_ids = encoded.dictionary.to_pylist()
    labels = np.array(encoded.indices)
    for idx, similarities in enumerate(_similarities(outsiders, partners)):
        label = labels[idx]
        matched_labels = set(labels[len(outsiders) :][similarities >= threshold]) - {
            label
        }
        yield from (
            {"node": component_ids[label], "other": component_ids[other]}
            for other in matched_labels
        )
        labels[np.isin(labels, list(matched_labels))] = label


def _compare_in_tiles(
    members: DataFrame,
    sketches: DataFrame,
    compare: Callable[[list[dict], list[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` within each pivot's group, covering every pair of a ``left`` and a right member once.

    Both sides are split into blocks, and each pair of blocks forms a tile. This avoids materializing pairs as rows,
    shuffles each shingle set only once per tile, and distributes large groups across all tasks.
    """
    members, num_partitions = materialize(members), get_shuffle_partitions(
        members.sparkSession
    )

    def count_blocks(side: str) -> Column:
        parallelism = (
            f"least(ceil(count_if({side}) / {PART_MEMBERS}), {num_partitions})"
        )
        return F.expr(
            f"greatest(ceil(sum(if({side}, bytes, 0)) / {PART_BYTES}), {parallelism})"
        )

    grids = members.groupBy("pivot").agg(
        count_blocks("left").alias("left_parts"),
        count_blocks("NOT left").alias("right_parts"),
    )
    joined = lookup(
        members,
        materialize(grids.where("least(left_parts, right_parts) > 0")),
        ["pivot"],
        salt_by="node",
    )
    block_id = "pmod(xxhash64(node), if(left, left_parts, right_parts))"
    tiles = (
        sketches.select("node", "shingles", "weights")
        .join(broadcast_if_small(materialize(joined)), "node")
        .withColumn(
            "facing",
            F.expr("explode(sequence(0, if(left, right_parts, left_parts) - 1))"),
        )
        .withColumn(
            "tile",
            F.expr(
                f"if(left, {block_id} * right_parts + facing, facing * right_parts + {block_id})"
            ),
        )
        .select(*members.columns, "tile", "shingles", "weights")
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(cell_sizes(batch["shingles"]))
        )
        for _, tile in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            itemgetter("pivot", "tile"),
        ):
            right, left = (list(side) for _, side in groupby(tile, itemgetter("left")))
            yield from compare(left, right)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = compare_tiles(batches)
        while rows := list(islice(results, SLICE_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partition_id = F.pmod(F.hash("pivot") + F.col("tile"), F.lit(num_partitions)).cast(
        "int"
    )
    partitioned = tiles.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("pivot", "tile", "left")
    return materialize(partitioned.mapInArrow(process_partition, schema))
