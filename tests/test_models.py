"""Tests that compare the linear model with a closed-form solution and check the other models' holdout accuracy."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallystar.jobs import JOBS_BY_TOPIC
from tallystar.plans.models.encoding import build_pay_examples
from tallystar.plans.models.forest import (
    INPUT_COLUMNS,
    pay_model_explanations,
    pay_nonlinear_model,
)
from tallystar.plans.models.neural import pay_neural_model
from tallystar.plans.models.profiles import (
    SEGMENT_OPTION_TABLE,
    SEGMENT_TABLE,
    dev_type_classifier,
    respondent_segments,
)
from tallystar.plans.models.recommendations import option_recommendations
from tallystar.plans.models.reliability import pay_model_errors, pay_prediction_ranges
from tallystar.plans.models.ridge import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    LinearModel,
    pay_model_selection,
    pay_ridge_model,
)
from tallystar.star.stored import StarSchema
from tests.awkward import make_edge_case_tables, write_tables
from tests.brute_force import (
    load_choice_sets,
    defined_frame,
    load_ridge_examples,
    fit_predict_ridge,
    build_indicator_matrix,
)
from tests.support import collect_sorted_rows


def run_job_to_pandas(job, spark, *args) -> pd.DataFrame:
    return job(spark, *args).toArrow().to_pandas().set_index("response_id").sort_index()


def compute_relative_test_mae(
    data_dir: str, predicted: pd.Series
) -> tuple[float, float]:
    """Return the test MAE relative to the global-median and country-median baselines."""
    paid_pdf = (
        defined_frame(data_dir, "paid_rows")
        .set_index("response_id")
        .assign(y=lambda pdf: np.log(pdf.pay))
    )
    train_pdf = paid_pdf[paid_pdf.index % 5 != 0]
    test_pdf = paid_pdf[paid_pdf.index % 5 == 0]
    country_baseline = test_pdf.country.map(
        train_pdf.groupby("country").y.median()
    ).fillna(train_pdf.y.median())
    predictions = (predicted[test_pdf.index], train_pdf.y.median(), country_baseline)
    model_mae, global_mae, country_mae = (
        (test_pdf.y - prediction).abs().mean() for prediction in predictions
    )
    return model_mae / global_mae, model_mae / country_mae


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_ridge_predictions_match_closed_form_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    examples_pdf = load_ridge_examples(data_dir)
    train_pdf = examples_pdf[examples_pdf.response_id % 5 != 0]
    test_pdf = examples_pdf[examples_pdf.response_id % 5 == 0]
    scored_pdf = run_job_to_pandas(pay_ridge_model, spark, data_dir)
    assert list(scored_pdf.index) == list(test_pdf.response_id)
    assert scored_pdf.log_pay.to_numpy() == pytest.approx(
        np.log(test_pdf.pay.to_numpy())
    )
    assert scored_pdf.predicted_log_pay.to_numpy() == pytest.approx(
        fit_predict_ridge(train_pdf, test_pdf, 1.0), abs=1e-9
    )


def test_cross_validation_matches_separate_fits_and_saves_best_model(
    spark, awkward_dir, warehouse
):
    examples_pdf = load_ridge_examples(awkward_dir)
    metrics_pdf = (
        pay_model_selection(spark, awkward_dir, warehouse.root).toArrow().to_pandas()
    )
    assert len(metrics_pdf.groupby(["penalty", "fold"])) == len(metrics_pdf) == 25
    for row in metrics_pdf.itertuples():
        train_pdf, test_pdf = (
            examples_pdf[(examples_pdf.response_id % 5 == row.fold) == is_test]
            for is_test in (False, True)
        )
        errors = fit_predict_ridge(train_pdf, test_pdf, row.penalty) - np.log(
            test_pdf.pay
        )
        assert row[3:6] == pytest.approx(
            (len(train_pdf), len(test_pdf), np.sqrt((errors**2).mean()))
        )
        assert row.mean_rmse == pytest.approx(
            metrics_pdf.rmse[metrics_pdf.penalty == row.penalty].mean()
        )

    model = LinearModel.load(warehouse)
    all_examples_df = build_pay_examples(
        StarSchema.read(spark, awkward_dir),
        model.encoding.catalog,
        *CATEGORICAL_COLUMNS,
        *NUMERIC_COLUMNS,
    )
    expected_scores = fit_predict_ridge(
        examples_pdf, examples_pdf, metrics_pdf.penalty[metrics_pdf.mean_rmse.idxmin()]
    )
    assert [
        score
        for _, score in collect_sorted_rows(model.score(all_examples_df, "response_id"))
    ] == pytest.approx(expected_scores)


def test_group_error_metrics_match_holdout_errors(spark, awkward_dir):
    examples_pdf = load_ridge_examples(awkward_dir)
    train_pdf = examples_pdf[examples_pdf.response_id % 5 != 0]
    test_pdf = examples_pdf[examples_pdf.response_id % 5 == 0]
    errors = fit_predict_ridge(train_pdf, test_pdf, 1.0) - np.log(test_pdf.pay)
    expected = {
        (question, answer): pytest.approx(
            [len(group), group.mean(), group.abs().mean(), np.sqrt((group**2).mean())]
        )
        for question in CATEGORICAL_COLUMNS
        for answer, group in errors.groupby(
            test_pdf[question].fillna("NA").replace("", "NA")
        )
    }
    assert {
        row[:2]: list(row[2:])
        for row in collect_sorted_rows(pay_model_errors(spark, awkward_dir))
    } == expected


def test_prediction_intervals_use_calibration_residual_quantiles(spark, awkward_dir):
    examples_pdf = load_ridge_examples(awkward_dir)
    test_pdf, calibration_pdf, train_pdf = (
        split
        for _, split in examples_pdf.groupby(
            np.minimum(examples_pdf.response_id % 5, 2)
        )
    )
    residuals = np.log(calibration_pdf.pay) - fit_predict_ridge(
        train_pdf, calibration_pdf, 1.0
    )
    quantiles = np.quantile(residuals, [0.1, 0.9], method="inverted_cdf")
    intervals_pdf = run_job_to_pandas(pay_prediction_ranges, spark, awkward_dir)[
        ["low_pay", "high_pay"]
    ]
    assert intervals_pdf.to_numpy() == pytest.approx(
        np.exp(fit_predict_ridge(train_pdf, test_pdf, 1.0)[:, None] + quantiles)
    )


def test_prediction_intervals_have_80_percent_coverage(spark, large_dir):
    intervals_pdf = run_job_to_pandas(pay_prediction_ranges, spark, large_dir)
    assert intervals_pdf.pay.between(
        intervals_pdf.low_pay, intervals_pdf.high_pay
    ).mean() == pytest.approx(0.8, abs=0.02)


def test_forest_outperforms_global_median_on_small_sample(spark, medium_dir):
    assert (
        compute_relative_test_mae(
            medium_dir,
            run_job_to_pandas(pay_nonlinear_model, spark, medium_dir).predicted_log_pay,
        )[0]
        <= 0.8
    )


@pytest.mark.parametrize("job", [pay_nonlinear_model, pay_neural_model])
def test_model_outperforms_country_medians_and_linear_model(spark, large_dir, job):
    _, relative_mae = compute_relative_test_mae(
        large_dir, run_job_to_pandas(job, spark, large_dir).predicted_log_pay
    )
    _, linear_relative_mae = compute_relative_test_mae(
        large_dir,
        run_job_to_pandas(pay_ridge_model, spark, large_dir).predicted_log_pay,
    )
    assert relative_mae < linear_relative_mae <= 0.92


@pytest.mark.parametrize("job", [pay_nonlinear_model, pay_neural_model])
def test_holdout_pay_does_not_leak_into_model(spark, awkward_dir, tmp_path, job):
    tables = make_edge_case_tables()
    for row in tables["stored_respondents"]:
        if row["response_id"] % 5 == 0 and 0 < (row["comp_total_usd"] or 0) <= 1e6:
            row |= {"comp_total_usd": 1.0, "comp_total": "1"}
    before, after = (
        run_job_to_pandas(job, spark, data_dir).predicted_log_pay
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert np.isfinite(before).all() and before.to_numpy() == pytest.approx(
        after.to_numpy()
    )


def test_contributions_sum_to_prediction_and_country_is_top_feature(spark, medium_dir):
    contributions_pdf = run_job_to_pandas(pay_model_explanations, spark, medium_dir)
    by_respondent = contributions_pdf.groupby("response_id")
    assert len(contributions_pdf) == len(defined_frame(medium_dir, "paid_rows")) * len(
        INPUT_COLUMNS
    )
    np.testing.assert_allclose(
        by_respondent.contribution.sum() + by_respondent.base_log_pay.max(),
        by_respondent.predicted_log_pay.max(),
    )
    assert (
        contributions_pdf.contribution.abs()
        .groupby(contributions_pdf.answer)
        .mean()
        .idxmax()
        == "country"
    )


@pytest.mark.parametrize(
    ("tables", "gain"), [("medium_dir", 0.35), ("awkward_dir", None)]
)
def test_dev_type_classifier_predicts_known_labels_and_outperforms_majority_class(
    spark, request, tables, gain
):
    data_dir = request.getfixturevalue(tables)
    labels = (
        defined_frame(data_dir, "current_rows")
        .set_index("response_id")
        .dev_type.replace(["", "NA"], None)
    )
    train_labels = labels[labels.notna() & (labels.index % 5 != 0)]
    predictions_pdf = run_job_to_pandas(dev_type_classifier, spark, data_dir)
    assert (
        predictions_pdf.dev_type.to_dict() == labels.drop(train_labels.index).to_dict()
    )
    assert predictions_pdf.predicted_dev_type.isin(train_labels).all()
    if gain:
        labeled_pdf = predictions_pdf.dropna()
        baseline_accuracy = (labeled_pdf.dev_type == train_labels.mode()[0]).mean()
        assert (
            labeled_pdf.dev_type == labeled_pdf.predicted_dev_type
        ).mean() >= baseline_accuracy + gain


def test_segments_are_compact_clusters_and_profiles_are_stored(
    spark, medium_dir, warehouse
):
    choice_sets = load_choice_sets(medium_dir)
    segments_pdf = run_job_to_pandas(
        respondent_segments, spark, medium_dir, warehouse.root
    )
    assert segments_pdf.choices.to_dict() == {
        response_id: len(choices) for response_id, choices in choice_sets.items()
    }
    vectors = build_indicator_matrix(
        [choice_sets[response_id] for response_id in segments_pdf.index]
    )
    centroids_pdf = (
        pd.DataFrame(vectors).groupby(segments_pdf.segment.to_numpy()).mean()
    )
    distances = np.column_stack(
        [
            ((vectors - centroid) ** 2).sum(axis=1)
            for centroid in centroids_pdf.to_numpy()
        ]
    )
    assigned_distances = distances[
        np.arange(len(segments_pdf)),
        centroids_pdf.index.get_indexer(segments_pdf.segment),
    ]
    assert segments_pdf.segment.between(0, 11).all()
    assert (
        assigned_distances.sum() <= 0.96 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.9
    assert (
        dict(collect_sorted_rows(warehouse.read(SEGMENT_TABLE)))
        == segments_pdf.segment.value_counts().to_dict()
    )
    assert warehouse.read(SEGMENT_OPTION_TABLE).groupBy().sum("share").first()[
        0
    ] == pytest.approx(centroids_pdf.values.sum())


def split_holdout_languages(
    data_dir: str,
) -> tuple[dict[int, list[int]], dict[int, int]]:
    observed, held_out = {}, {}
    for response_id, choices in load_choice_sets(data_dir).items():
        observed[response_id] = sorted(
            option for bridge, option in choices if bridge == "RespondentLanguage"
        )
        if response_id % 5 == 0 and len(observed[response_id]) > 1:
            held_out[response_id] = observed[response_id].pop(
                response_id // 5 % len(observed[response_id])
            )
    return observed, held_out


def test_recommendations_outperform_popularity_baseline_on_holdout_languages(
    spark, large_dir
):
    observed, held_out = split_holdout_languages(large_dir)
    recommendations = set(
        run_job_to_pandas(option_recommendations, spark, large_dir).option_id.items()
    )
    popular_options = [
        option
        for option, _ in Counter(
            n for options in observed.values() for n in options
        ).most_common()
    ]
    baseline_hits = sum(
        option in [n for n in popular_options if n not in observed[response_id]][:5]
        for response_id, option in held_out.items()
    )
    assert len(recommendations & held_out.items()) > baseline_hits


def test_recommendations_exclude_observed_options_and_handle_too_few_candidates(
    spark, awkward_dir
):
    observed, _ = split_holdout_languages(awkward_dir)
    recommendations = collect_sorted_rows(option_recommendations(spark, awkward_dir))
    expected_ranks = [
        (response_id, index + 1)
        for response_id in sorted(observed)
        for index in range(min(5, 7 - len(observed[response_id])))
    ]
    assert [row[:2] for row in recommendations] == expected_ranks
    assert len(
        {
            (response_id, option)
            for response_id, _, option in recommendations
            if option not in observed[response_id]
        }
    ) == len(recommendations)


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["models"])
def test_models_handle_two_respondents_with_mostly_null_answers(spark, tmp_path, job):
    answers = {"country": "A", "dev_type": "B", "comp_total_usd": 9.0}
    data_dir = write_tables(
        tmp_path,
        stored_respondents=[
            {"row_no": response_id, "response_id": response_id, **answers}
            for response_id in (4, 5)
        ],
        stored_bridges=[
            (response_id, "RespondentLanguage", option)
            for response_id in (4, 5)
            for option in range(5)
        ],
        answer_options=[
            ("ProgrammingLanguage", option, f"L{option}") for option in range(6)
        ],
    )
    assert job(spark, data_dir).collect()
