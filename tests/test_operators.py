"""Test generic operators against brute-force references, including skewed keys and forced large-data code paths."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tallystar.operators.attribution import Node, leaves, shapley_values
from tallystar.operators.frames import TooManyRowsError, collect_bounded, literal_frame
from tallystar.operators.graphs import connected_components, resolve_chains
from tallystar.operators.itemsets import find_frequent_itemsets
from tallystar.operators.joins import fits_broadcast, bloom_prefilter, salted_join
from tallystar.operators.least_squares import FeatureRows, FitSpec, RidgeProblem
from tallystar.operators.neighbours import nearest_in_group
from tallystar.operators.network import Network, train
from tallystar.operators.ordering import with_row_number
from tallystar.operators.quantiles import exact_quantiles, rank_distinct_values
from tallystar.operators.raking import rake
from tallystar.operators.versions import build_scd2_history
from tests.brute_force import (
    top_k_similarities,
    ridge_by_least_squares,
    jaccard_similarity,
)
from tests.support import collect_sorted_rows, settings


def create_slots_df(spark, slot_sets):
    return literal_frame(
        spark,
        ((i, sorted(slots)) for i, slots in enumerate(slot_sets)),
        "id bigint, slots array<int>",
    )


def test_fits_broadcast_enforces_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr("tallystar.operators.joins.BROADCAST_ROWS", 10)
    monkeypatch.setattr("tallystar.operators.joins.BROADCAST_BYTES", 1000)
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(11))
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 2000) AS text"))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(TooManyRowsError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, id, 0) AS key")
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert (
            max(
                Counter(
                    collect_sorted_rows(
                        joined_df.selectExpr("spark_partition_id()", "value IS NULL")
                    )
                ).values()
            )
            < 2500
        )


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, 9000), (256, 1200), (2**21, 1000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr("tallystar.operators.joins.FILTER_WORDS", words)
    filtered_rows = collect_sorted_rows(
        bloom_prefilter(
            spark.range(9000), spark.range(0, 9000, 9).selectExpr("int(id) AS id")
        )
    )
    assert (
        set(zip(range(0, 9000, 9))) <= set(filtered_rows)
        and len(filtered_rows) <= most_kept
    )


def test_quantiles_and_ranks_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.lognormal(5, 4, 500),
        "narrow": 100 + rng.random(200) / 1000,
        "tied": rng.choice([1.0, 2.0, 2.0, 9.0], 300),
        "pair": np.array([1e-9, 1e9]),
        "single": np.array([3.0]),
    }
    df = literal_frame(
        spark,
        ((name, x) for name, xs in groups.items() for x in xs),
        "name string, x double",
    )
    levels = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    for few_groups in (False, True):
        quantiles_df = exact_quantiles(df, ["name"], "x", levels, few_groups=few_groups)
        assert {name: stats for name, *stats in collect_sorted_rows(quantiles_df)} == {
            name: pytest.approx(
                [len(xs), xs.mean(), *np.quantile(xs, list(levels.values()))], rel=1e-12
            )
            for name, xs in groups.items()
        }
    ranked_df = rank_distinct_values(df, ["name"], "x").select(
        "name", "x", "below", "copies"
    )
    expected = {
        (name, x, (xs < x).sum(), (xs == x).sum())
        for name, xs in groups.items()
        for x in xs
    }
    assert sorted(collect_sorted_rows(ranked_df)) == sorted(expected)


def test_exact_quantiles_shuffles_only_values_near_the_quantile(spark):
    def count_shuffled_rows(plan) -> int:
        shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
        )

    df = spark.range(1, 30_001).selectExpr("id % 2 AS name", "double(id) AS x")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        medians_df = exact_quantiles(df, ["name"], "x", {"middle": 0.5}).select(
            "name", "middle"
        )
        assert sorted(medians_df.collect()) == [(0, 15_001.0), (1, 15_000.0)]
    assert (
        0 < count_shuffled_rows(medians_df._jdf.queryExecution().executedPlan()) < 1000
    )


def test_quantiles_are_exact_when_buckets_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("tallystar.operators.joins.BROADCAST_ROWS", 0)
    groups = np.random.default_rng(0).integers(1, 300, (20, 50)).astype(float)
    df = literal_frame(
        spark,
        ((name, x) for name, xs in enumerate(groups) for x in xs),
        "name int, x double",
    )
    quantiles_df = exact_quantiles(df, ["name"], "x", {"middle": 0.5})
    assert collect_sorted_rows(quantiles_df) == [
        (name, len(xs), xs.mean(), np.median(xs)) for name, xs in enumerate(groups)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, id % 4, 7) AS key", "string(id) AS name"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_row_number(df, ["key"], ["name"], "place")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY name)")
    )


@pytest.mark.parametrize("block_size", [1, 3, 50])
def test_blockwise_scd2_history_matches_window_result_for_skewed_key(spark, block_size):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, id % 40, 0) AS key",
        "id AS step",
        "id * 2 AS at",
        "nullif(pmod(hash(id DIV 4), 3), 0) AS x",
    )
    args = (df.union(df.filter("step % 5 = 0")), "key", ["step"], ["x"], "at")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_sorted_rows(
            build_scd2_history(*args, block_size)
        ) == collect_sorted_rows(build_scd2_history(*args))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(0).sample(range(-500, 500), 1000)
    chain = nodes[:300]
    star = nodes[300:998]
    pair = nodes[998:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star[1:]), pair]
    edges_df = literal_frame(
        spark,
        (sorted(edge, reverse=True) for edge in edges),
        "node bigint, parent bigint",
    )
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(expected)


def test_resolve_chains_resolves_long_chains_and_excludes_cycles(spark):
    edges = [(0, n, n - 1, n == 1) for n in range(1, 151)] + [
        (1, n, (n + 1) % 5, False) for n in range(7)
    ]
    resolved_df = resolve_chains(
        literal_frame(
            spark, edges, "scope int, source int, target int, arrived boolean"
        ),
        ["scope"],
    )
    assert collect_sorted_rows(resolved_df) == [(0, n, 0, n) for n in range(1, 151)]


@pytest.mark.parametrize(
    ("candidates", "rows"), [(100, 1000), (1000, 40), (100, 40), (3, 1000)]
)
def test_frequent_itemsets_are_exact_regardless_of_task_size(
    spark, monkeypatch, candidates, rows
):
    monkeypatch.setattr("tallystar.operators.itemsets.CANDIDATES_PER_TASK", candidates)
    monkeypatch.setattr("tallystar.operators.itemsets.ROWS_PER_TASK", rows)
    rng, slots = random.Random(0), range(0, 70, 7)
    baskets = [rng.sample(slots, rng.randrange(1, 9)) for _ in range(150)] + [slots] * 2
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    itemsets_df = find_frequent_itemsets(
        create_slots_df(spark, baskets), "slots", min_count=12, max_size=4
    )
    assert sorted(
        (tuple(itemset), n) for itemset, n in collect_sorted_rows(itemsets_df)
    ) == sorted(entry for entry in support_counts.items() if entry[1] >= 12)


@pytest.mark.parametrize("broadcast_rows", [100, 1])
def test_rake_matches_iterative_proportional_fitting_in_numpy(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tallystar.operators.joins.BROADCAST_ROWS", broadcast_rows)
    rows = [
        (g, a, b, 1 + (g + 3 * a + a * b) % 7, 10.0 + a, 16.5)
        for g in (1, 2)
        for a in range(3)
        for b in range(2)
    ]
    cells_df = literal_frame(
        spark,
        rows,
        "g int, a int, b int, members bigint, a_target double, b_target double",
    )
    weighted_counts = counts = np.reshape([row[3] for row in rows], (2, 3, 2))
    for _ in range(2):
        weighted_counts = (
            weighted_counts
            * (10.0 + np.arange(3))[:, None]
            / weighted_counts.sum(axis=2, keepdims=True)
        )
        weighted_counts = (
            weighted_counts * 16.5 / weighted_counts.sum(axis=1, keepdims=True)
        )
    actual = collect_sorted_rows(
        rake(cells_df, "g", ["a", "b"], 2).select("g", "a", "b", "weight")
    )
    assert [row[3] for row in actual] == pytest.approx(
        (weighted_counts / counts).ravel()
    )


@pytest.mark.parametrize("max_dense_width", [100, 0])
def test_both_ridge_solvers_match_exact_solution(spark, max_dense_width):
    rng = np.random.default_rng(0)
    categories = rng.integers(-1, 3, 80)
    x = rng.random(80)
    y = rng.normal(9, 1, 80)
    folds = np.arange(80) % 2
    df = literal_frame(
        spark,
        zip(categories, x, y, folds),
        "hot int, x double, target double, fold int",
    )

    def build_features(batch):
        indices = batch["hot"].to_numpy()
        return FeatureRows(
            np.flatnonzero(indices >= 0),
            indices[indices >= 0],
            batch["x"].to_numpy()[:, None],
            4,
        )

    problem = RidgeProblem(
        df, build_features, 4, folds=2, max_dense_width=max_dense_width
    )
    solutions = problem.solve([FitSpec(0.1), FitSpec(5.0, held_out=1)])
    design_matrix = np.column_stack(
        [categories[:, None] == np.arange(3), x, np.ones(80)]
    )
    assert solutions[:, 0] == pytest.approx(
        ridge_by_least_squares(design_matrix, y, 0.1)
    )
    assert solutions[:, 1] == pytest.approx(
        ridge_by_least_squares(design_matrix[::2], y[::2], 5.0)
    )
    assert problem.squared_errors(solutions)[1, 1] == pytest.approx(
        ((design_matrix @ solutions[:, 1] - y)[1::2] ** 2).sum()
    )


def test_tree_shapley_values_match_brute_force_over_all_permutations():
    splits = {
        0: (100, 0, 0.5, 1, 2),
        1: (60, 1, 0.3, 3, 4),
        4: (35, 0, 0.2, 5, 6),
        6: (25, 2, 0.6, 7, 8),
    }
    tree = {
        node_id: Node(rows, 0.0, *split) for node_id, (rows, *split) in splits.items()
    }
    for node_id, rows, value in (
        (2, 40, 1.0),
        (3, 25, -2.0),
        (5, 10, 4.0),
        (7, 5, 0.5),
        (8, 20, -3.0),
    ):
        tree[node_id] = Node(rows, value, -1, 0.0, -1, -1)

    def compute_expectation(row, known_features, node_id=0):
        node = tree[node_id]
        if node.left < 0:
            return node.value
        if node.feature in known_features:
            return compute_expectation(
                row,
                known_features,
                node.left if row[node.feature] <= node.threshold else node.right,
            )
        return (
            sum(
                tree[child].rows * compute_expectation(row, known_features, child)
                for child in (node.left, node.right)
            )
            / node.rows
        )

    rows = np.random.default_rng(0).random((40, 4))
    expected = np.zeros_like(rows)
    for (i, row), order, position in itertools.product(
        enumerate(rows), itertools.permutations(range(4)), range(4)
    ):
        contribution = compute_expectation(
            row, order[: position + 1]
        ) - compute_expectation(row, order[:position])
        expected[i, order[position]] += contribution / math.factorial(4)
    assert shapley_values(leaves(tree), rows) == pytest.approx(expected)


def test_network_learns_xor(spark):
    df = spark.range(0, 16000, numPartitions=4).selectExpr(
        "id % 2 AS a", "id DIV 2 % 2 AS b"
    )

    def build_features(batch):
        return FeatureRows(
            *np.empty((2, 0), int), np.column_stack([batch["a"], batch["b"]]), 2
        )

    initial_network = Network.around(np.zeros(2), 0.5, hidden=16)
    network = train(
        initial_network,
        df.selectExpr("*", "double(a ^ b) AS target"),
        build_features,
        epochs=5,
        learning_rate=0.02,
    )
    xor_inputs = build_features({"a": [0, 0, 1, 1], "b": [0, 1, 0, 1]})
    assert network.predict(xor_inputs) == pytest.approx([0, 1, 1, 0], abs=0.05)


def test_nearest_neighbours_meet_quality_threshold_with_small_blocks(spark):
    rng = random.Random(0)
    clusters = [rng.sample(range(100), 12) for _ in range(20)]
    slot_sets = [set(rng.sample(rng.choice(clusters), 8)) for _ in range(600)] + [
        set(clusters[0])
    ] * 300
    members_df = create_slots_df(spark, slot_sets).selectExpr(
        "'all' AS group", "id", "slots", "double(id) AS payload"
    )
    neighbours = collect_sorted_rows(
        nearest_in_group(members_df, neighbours=5, block_size=40)
    )
    assert Counter(member_id for member_id, *_ in set(neighbours)) == dict.fromkeys(
        range(900), 5
    )
    optimal_total = sum(top_k_similarities(slot_sets))
    assert all(
        a != b and similarity == jaccard_similarity(slot_sets[a], slot_sets[b])
        for a, b, similarity, _ in neighbours
    )
    assert sum(similarity for _, _, similarity, _ in neighbours) >= 0.8 * optimal_total
