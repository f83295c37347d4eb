import numpy as np
import pytest

from tallystar.llm.nearest import build_index, search_index
from tallystar.llm.queries import nearest_embeddings, read_table
from tallystar.llm.vantage_tree import TreeSearch, VantagePointTree
from tallystar.operators.frames import literal_frame
from tests.llm.corpus import with_conflicting_columns


def _frame(spark, rows):
    return literal_frame(spark, rows, "vec_id bigint, embedding array<double>")


def _brute_force_knn(ids, vectors, query_indices, k=5):
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    results = []
    for query_idx in query_indices:
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        results += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return sorted(results)


def test_factor_one_search_is_exact_with_many_duplicate_vectors(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(3000, 4))
    vectors[::3] = vectors[0]
    embeddings_df = _frame(spark, enumerate(vectors.tolist()))
    build_index(embeddings_df, shard_values=1000, leaf_rows=8).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert tuple(
        index_df.selectExpr("count(*)", "sum(rows)", "max(rows) < 330").first()
    ) == (12, 3000, True)
    neighbors_df = search_index(
        index_df, embeddings_df.filter("vec_id % 20 = 0"), factor=1
    )
    assert sorted(map(tuple, neighbors_df.collect())) == _brute_force_knn(
        np.arange(3000), vectors, range(0, 3000, 20)
    )


def test_larger_factor_prunes_more_within_approximation_bound():
    vectors = np.random.default_rng(2).normal(size=(20_000, 6))
    ids = np.arange(20_000)
    tree = VantagePointTree.build(ids, vectors, 32)
    exact, approximate = (
        TreeSearch(tree, ids[:200], vectors[:200], 5, factor, True) for factor in (1, 2)
    )
    assert approximate.comparisons < exact.comparisons / 2 < 200 * 20_000 / 6
    assert (1 - approximate.scores[:, -1] <= 4 * (1 - exact.scores[:, -1])).all()
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(approximate.ids, exact.ids)
            ]
        )
        > 4.5
    )


def test_production_search_meets_recall_target(spark, large_dir):
    table = read_table(spark, large_dir, "embeddings").toArrow()
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, neighbor_id): score
        for query_id, _, neighbor_id, score in _brute_force_knn(
            ids, vectors, np.flatnonzero(ids % 50 == 0)
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_embeddings(spark, large_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual.items() & expected.items()) >= 0.98 * len(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [1e-320, 0.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        _frame(
            spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows]
        )
    )
    neighbors = search_index(build_index(embeddings_df), embeddings_df).collect()
    assert {row.query_id for row in neighbors} == {1, 2, 3, 4}
    assert sorted(tuple(row) for row in neighbors if row.query_id == 3) == [
        (3, 1, 1, 1),
        (3, 2, 2, 1),
        (3, 3, 4, -1),
    ]


def test_handles_empty_input_external_queries_and_invalid_factor(spark):
    empty_df = _frame(spark, [])
    single_row_df = _frame(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).count() == 0
    index_df = build_index(single_row_df)
    assert search_index(index_df, empty_df).count() == 0
    assert search_index(index_df, single_row_df, skip_own=False).count() == 1
    with pytest.raises(ValueError, match="at least 1"):
        search_index(index_df, single_row_df, factor=0.5)
