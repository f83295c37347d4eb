from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tallystar.llm.curriculum import Curriculum, plan_mix, build_training_order
from tallystar.llm.queries import CURRICULUM, read_table, source_mix
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support import settings


def _expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, sum(source_sizes.values())
    while capped_sources := [
        source
        for source, weight in weights.items()
        if remaining_budget * weight / sum(weights.values()) > 3 * source_sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def _assert_meets_targets(plan, rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for text, source in rows:
        source_sizes[source] += len((text or "").split())
    targets = _expected_targets(source_sizes)
    assert len(plan) == len(rows)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[name] - target) <= max_doc_sizes[name] / 2 + 1e-6
        for name, target in targets.items()
    )


def test_source_mix_meets_targets(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("text", "source").collect()
    _assert_meets_targets(source_mix(spark, medium_dir).collect(), rows)


def test_plan_mix_caps_small_sources_iteratively_and_is_deterministic(spark):
    doc_counts = {"a": 3, "b": 70, "c": 600, "é": 140, "Z": 9, None: 40}
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), "en", source)
        for source, count in doc_counts.items()
        for doc_id in range(count)
    ]
    docs = make_documents(spark, rows)
    plan = plan_mix(docs, CURRICULUM).collect()
    _assert_meets_targets(plan, [(row[1], row[3]) for row in rows])
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert plan_mix(docs.repartition(5), CURRICULUM).collect() == plan


def test_training_order_follows_schedules(spark):
    docs = make_documents(
        spark,
        [
            (doc_id, "one two three four", "en", "abc"[doc_id % 3])
            for doc_id in range(3000)
        ],
    )
    curriculum = Curriculum([(4, 2, 0), (0, 2, 4), (0, 0, 0)], budget=4 / 3)
    ordered_rows = build_training_order(docs, curriculum).collect()
    source_a_share = (
        np.array([row.source == "a" for row in ordered_rows])
        .reshape(10, -1)
        .mean(axis=1)
    )
    assert source_a_share == pytest.approx(np.linspace(0.95, 0.05, 10), abs=0.01)
    planned_positions = sorted(
        (position, row.doc_id)
        for row in plan_mix(docs, curriculum).collect()
        for position in row.positions
    )
    assert Counter(doc_id for _, doc_id in planned_positions) == Counter(
        row.doc_id for row in ordered_rows
    )
    assert [position for position, _ in planned_positions] == pytest.approx(
        4 * np.arange(4000) + 2, abs=4
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    plan = plan_mix(odd_docs, CURRICULUM).collect()
    _assert_meets_targets(plan, [(row[1], row[3]) for row in make_edge_case_rows()])
    ordered_df = build_training_order(odd_docs, CURRICULUM)
    assert ordered_df.dtypes == odd_docs.dtypes
    planned_counts = Counter(row.doc_id for row in plan for _ in row.positions)
    assert Counter(row.doc_id for row in ordered_df.collect()) == planned_counts
    assert plan_mix(no_docs, CURRICULUM).collect() == []
    assert {
        row.taken
        for row in plan_mix(odd_docs.filter("text IS NULL"), CURRICULUM).collect()
    } == {0}


@pytest.mark.parametrize("schedules", [[], [(1,)], [(1, 1), (1, 1, 1)], [(1, -1)]])
def test_rejects_malformed_schedules(schedules):
    with pytest.raises(ValueError):
        Curriculum(schedules)
