import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallystar.llm import near_duplicates
from tallystar.llm.arrays import mix64
from tallystar.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallystar.llm.queries import duplicate_classes, read_table
from tallystar.llm.weighted_minhash import consistent_samples, weighted_jaccard
from tallystar.operators import joins
from tests.llm.corpus import make_documents, make_edge_case_rows, make_words


def _brute_force_clusters(rows):
    """Map each document ID to its cluster ID using all-pairs weighted Jaccard similarity over distinct texts."""
    shingle_counts = {}
    for _, text in rows:
        tokens = text.lower().split()
        shingle_counts[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 - 0.5 * math.log(n) / math.log(len(shingle_counts) + 1)
        for shingle, n in doc_freq.items()
    }
    total_weights = {
        text: sum(n * idf[shingle] for shingle, n in counts.items())
        for text, counts in shingle_counts.items()
    }
    shared = {
        text: {shingle for shingle in counts if doc_freq[shingle] > 1}
        for text, counts in shingle_counts.items()
    }
    clusters = {text: {text} for text in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle]) * idf[shingle]
            for shingle in shared[a] & shared[b]
        )
        if intersection and intersection >= 0.8 * (
            total_weights[a] + total_weights[b] - intersection
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    return {
        doc_id: min(min_id_by_text[member] for member in clusters[text])
        for doc_id, text in rows
    }


def _apply_random_edits(tokens, seed, num_edits):
    tokens = list(tokens)
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}"
    return tokens


def _make_near_duplicate_rows():
    """Build near-threshold duplicates, an edit chain with dissimilar endpoints, and about one third exact duplicates."""
    base = make_words("base", 300)
    chain = [make_words("chain", 200)]
    for step in range(12):
        chain.append(_apply_random_edits(chain[-1], step, 3))
    texts = (
        [_apply_random_edits(base, seed, 1 + seed % 8) for seed in range(150)]
        + chain
        + [make_words(n, 60) for n in range(40)]
    )
    texts += [make_words("copied", 50)] * 100 + [
        ["Short", "one"],
        ["short", "", "ONE"],
        ["short", "two"],
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = np.sort(mix64(np.arange(1500)))
    for sigma in (0.1, 0.5, 1.5):
        left = (shingles[:1400], rng.lognormal(0, 1, 1400).astype(np.float32))
        right = (
            shingles[50:1400],
            (left[1][50:] * rng.lognormal(0, sigma, 1350)).astype(np.float32),
        )
        collision_rate = np.mean(
            consistent_samples(*left, 4000) == consistent_samples(*right, 4000)
        )
        assert collision_rate == pytest.approx(
            next(weighted_jaccard([left], [right]))[0], abs=0.03
        )


def test_document_clusters_match_brute_force(spark, medium_dir):
    rows = list(
        map(
            tuple,
            read_table(spark, medium_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    actual = duplicate_classes(spark, medium_dir).collect()
    expected = _brute_force_clusters(rows)
    cluster_sizes = Counter(expected.values())
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in expected.items()
    )
    assert len(cluster_sizes) < len({text for _, text in rows})


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, -1], ids=["broadcast", "salted"]
)
def test_borderline_and_transitive_clusters_match_brute_force(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 8)
    rows = _make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(bands=40, band_samples=4)
    )
    assert {
        row.doc_id: row.class_id for row in clusters_df.collect()
    } == _brute_force_clusters(rows)


def test_finds_duplicate_pair_when_neither_text_matches_pivot(spark):
    base = make_words("base", 400)
    variants = [_apply_random_edits(base, seed, 11) for seed in range(30)]
    texts = [base, *variants, *([*tokens, "appended"] for tokens in variants)]
    rows = list(enumerate(map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(bands=2, band_samples=1)
    )
    assert {
        row.doc_id: row.class_id for row in clusters_df.collect()
    } == _brute_force_clusters(rows)


def test_handles_edge_case_rows(odd_docs):
    row_counts = Counter(map(tuple, cluster_near_duplicates(odd_docs).collect()))
    assert row_counts.total() == len(make_edge_case_rows())
    duplicate_counts = {row: count for row, count in row_counts.items() if row[2] > 1}
    assert duplicate_counts == {
        (1, 1, 3): 1,
        (2, 1, 3): 1,
        (None, 1, 3): 1,
        (7, 7, 2): 2,
    }
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {row[1] or "" for row in make_edge_case_rows()}
    )


def test_keeps_smallest_id_per_cluster(spark):
    text = " ".join(make_words("kept", 200))
    docs_df = make_documents(
        spark,
        [(None, text), (9, text), (4, text + " more"), (6, "Other words entirely")],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs_df).collect()) == [
        4,
        6,
    ]


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
