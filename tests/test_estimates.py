"""Tests that the approximate reports stay within their error bounds."""

import numpy as np
import pytest

from tallystar.definitions import build_definition_sql
from tallystar.plans.models.profiles import similar_respondents
from tallystar.plans.reports.intervals import (
    bootstrap_pay_intervals,
    sample_median_ranks,
)
from tallystar.plans.reports.sketches import (
    approx_common_lists,
    approx_option_reach,
    approx_pay_quantiles,
)
from tests.brute_force import (
    top_k_similarities,
    load_choice_sets,
    defined_frame,
    query_items,
    jaccard_similarity,
)
from tests.support import collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_pay_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    choices_pdf = defined_frame(data_dir, "choices").merge(
        defined_frame(data_dir, "paid_rows")
    )
    pay_by_group = {
        key: pay.to_numpy()
        for key, pay in choices_pdf.groupby(["bridge", "option_id", "survey_year"]).pay
    }
    actual = collect_sorted_rows(approx_pay_quantiles(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(pay)) for key, pay in pay_by_group.items()
    )
    for row in actual:
        pay, quantiles = pay_by_group[row[:3]], row[4:]
        assert pay.min() <= quantiles[0] <= quantiles[1] <= quantiles[2] <= pay.max()
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert (pay < quantile).sum() <= (probability + 0.01) * len(pay) + 1
            assert (pay <= quantile).sum() >= (probability - 0.01) * len(pay) - 1


def test_option_reach_approximates_distinct_count(spark, data_dir):
    query = """SELECT bridge, option_id, period, count(DISTINCT response_id)
                FROM (SELECT *, unnest([strftime(landed_at, '%Y-%m'), 'all']) AS period FROM items)
                WHERE option_id IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(approx_option_reach(spark, data_dir))
    for estimate, (*key, count) in zip(
        actual, query_items(data_dir, query), strict=True
    ):
        assert estimate == (*key, pytest.approx(count, rel=0.05, abs=2))


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_common_lists_include_frequent_and_exclude_rare_combinations(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    query = """SELECT column_name, combination, sum(count(*)) OVER (PARTITION BY column_name)::BIGINT, count(*)
                FROM (SELECT column_name, response_id, string_agg(DISTINCT item, ';' ORDER BY item) AS combination
                      FROM items GROUP BY ALL)
                GROUP BY column_name, combination"""
    exact_counts = {
        row[:3]: row[3]
        for row in query_items(
            input_dir, query, rows=build_definition_sql("newest_rows")
        )
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_common_lists(spark, input_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * key[2]
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.004 * key[2]
        assert abs(estimate - exact_counts[key]) <= 0.001 * key[2]


def test_peers_share_country_and_have_exact_near_optimal_similarity(spark, data_dir):
    choice_sets = {
        response_id: choices
        for response_id, choices in load_choice_sets(data_dir).items()
        if len(choices) >= 5
    }
    respondents_pdf = defined_frame(data_dir, "current_rows").set_index("response_id")
    respondents_pdf = respondents_pdf[
        respondents_pdf.index.isin(choice_sets)
        & ~respondents_pdf.country.fillna("").isin(["", "NA"])
    ]
    country_groups = respondents_pdf.groupby("country").groups.values()
    best_similarities = np.concatenate(
        [top_k_similarities([choice_sets[n] for n in ids]) for ids in country_groups]
    )
    peers_pdf = similar_respondents(spark, data_dir).toArrow().to_pandas()
    assert (
        len(peers_pdf)
        == len(best_similarities)
        == len(
            peers_pdf.query("response_id != peer_id").groupby(
                ["response_id", "peer_id"]
            )
        )
    )
    assert list(respondents_pdf.country[peers_pdf.response_id]) == list(
        respondents_pdf.country[peers_pdf.peer_id]
    )
    assert list(peers_pdf.similarity) == [
        jaccard_similarity(choice_sets[a], choice_sets[b])
        for a, b in peers_pdf.iloc[:, :2].values
    ]
    np.testing.assert_array_equal(
        peers_pdf.peer_pay, respondents_pdf.comp_total_usd[peers_pdf.peer_id]
    )
    assert peers_pdf.similarity.sum() >= 0.8 * best_similarities.sum()


def test_bootstrap_intervals_are_within_theoretical_bounds_and_deterministic(
    spark, data_dir
):
    grouped_pay = defined_frame(data_dir, "paid_rows").groupby("country").pay
    pay_by_country = {
        country: pay
        for country, pay in grouped_pay
        if country not in ("", "NA") and len(pay) >= 30
    }
    actual = collect_sorted_rows(bootstrap_pay_intervals(spark, data_dir))
    assert actual and [row[:2] for row in actual] == sorted(
        (country, len(pay)) for country, pay in pay_by_country.items()
    )
    for country, size, median, low, high in actual:
        bounds = np.quantile(
            pay_by_country[country],
            0.5 + np.array([-1.7, -0.4, 0, 0.4, 1.7]) / np.sqrt(size),
        )
        assert bounds[0] <= low <= bounds[1] and bounds[3] <= high <= bounds[4]
        assert median == pytest.approx(bounds[2])
    assert collect_sorted_rows(bootstrap_pay_intervals(spark, data_dir)) == actual


@pytest.mark.parametrize("size", [30, 41])
def test_sampled_median_ranks_match_full_resampling_distribution(size):
    rng = np.random.default_rng(0)
    resampled_ranks = np.sort(rng.integers(size, size=(50_000, size)))[
        :, [(size - 1) // 2, size // 2]
    ]
    distributions = [
        np.bincount(ranks @ [size, 1], minlength=size**2) / len(ranks)
        for ranks in (resampled_ranks, sample_median_ranks(size, 50_000, rng))
    ]
    assert np.abs(distributions[0] - distributions[1]).sum() / 2 < 0.03
