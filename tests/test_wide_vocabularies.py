"""Test jobs on synthetic high-cardinality data with far more options, roles and countries than the questionnaire."""

import numpy as np
import pytest

from tallystar.definitions import build_definition_sql
from tallystar.jobs import JOBS
from tallystar.plans.models.encoding import (
    ALL_CATEGORICAL_COLUMNS,
    ALL_NUMERIC_COLUMNS,
    build_pay_examples,
)
from tallystar.plans.models.forest import ForestModel, pay_nonlinear_model
from tallystar.plans.models.neural import pay_neural_model
from tallystar.plans.models.ridge import pay_ridge_model
from tallystar.star.stored import StarSchema
from tests.awkward import make_response, write_tables
from tests.brute_force import load_choice_sets, build_indicator_matrix
from tests.support import assert_same_rows, query_expected_table, collect_sorted_rows
from tests.test_models import compute_relative_test_mae, run_job_to_pandas

NUM_OPTIONS = 10_000
LANGUAGE_OPTIONS = [
    ("ProgrammingLanguage", option, f"L{option}") for option in range(NUM_OPTIONS)
]


def write_star_schema(
    output_dir,
    respondents: list[dict],
    choices: list,
    options: int = NUM_OPTIONS,
    **extra_tables,
) -> str:
    fact_rows = [
        {"row_no": i, "response_id": i, **answers}
        for i, answers in enumerate(respondents)
    ]
    bridge_rows = [
        (i, "RespondentLanguage", option_id)
        for i, option_ids in enumerate(choices)
        for option_id in option_ids
    ]
    star_tables = {
        "stored_respondents": fact_rows,
        "stored_bridges": bridge_rows,
        "answer_options": LANGUAGE_OPTIONS[:options],
    }
    return write_tables(output_dir, **star_tables, **extra_tables)


@pytest.fixture(scope="module")
def many_options(tmp_path_factory) -> str:
    respondents = [
        {"country": "A", "dev_type": f"R{i % 2}", "comp_total_usd": 1e4 * (1 + i % 2)}
        for i in range(40)
    ]
    choices = [[*range(i % 2, 10, 2), NUM_OPTIONS - 1 - i % 2] for i in range(40)]
    responses = [
        make_response(
            i, language_worked=f"L{i}", language_wanted="L9999", comp_total="NA"
        )
        for i in range(9)
    ]
    return write_star_schema(
        tmp_path_factory.mktemp("options"),
        respondents,
        choices,
        survey_responses=responses,
    )


@pytest.mark.parametrize(
    "name", ["option_pairs", "frequent_option_sets", "pay_feature_table"]
)
def test_exact_jobs_handle_ten_thousand_options(spark, many_options, name):
    assert_same_rows(
        JOBS[name](spark, many_options).toArrow(),
        query_expected_table(many_options, build_definition_sql(name)),
    )


@pytest.mark.parametrize(
    ("name", "rows", "holds"),
    [
        ("pay_ridge_model", 8, "abs(predicted_log_pay - log_pay) < 0.01"),
        ("pay_model_selection", 25, "rmse < 0.35"),
        ("pay_model_errors", 6, "rmse < 0.01"),
        ("pay_prediction_ranges", 8, "low_pay <= high_pay"),
        ("pay_model_explanations", 40 * 31, "abs(contribution) < 0.35"),
        ("pay_neural_model", 40, "abs(predicted_log_pay - log_pay) < 0.5"),
        ("stream_pay_estimates", 9, "predicted_log_pay BETWEEN 9 AND 10"),
        ("dev_type_classifier", 8, "predicted_dev_type = dev_type"),
        ("respondent_segments", 40, "choices = 6"),
        ("similar_respondents", 200, "similarity = 1"),
        ("option_recommendations", 200, "place <= 5"),
        (
            "language_attraction_rank",
            NUM_OPTIONS,
            "abs(score * 10007.65 - if(option_id = 9999, 8.65, 1)) < 1e-6",
        ),
    ],
)
def test_model_jobs_handle_ten_thousand_options(spark, many_options, name, rows, holds):
    assert tuple(
        JOBS[name](spark, many_options)
        .selectExpr("count(*)", f"count_if({holds})")
        .first()
    ) == (rows, rows)


def test_classifier_learns_common_roles_despite_high_cardinality_write_ins(
    spark, tmp_path
):
    respondents = [
        {"dev_type": f"R{i % 3}" if i < 3000 else f"write-in {i}"}
        for i in range(29_000)
    ]
    data_dir = write_star_schema(
        tmp_path, respondents, [[i % 3, 3 + i % 7] for i in range(29_000)], options=10
    )
    common_roles_df = JOBS["dev_type_classifier"](spark, data_dir).where(
        "response_id < 3000"
    )
    assert tuple(
        common_roles_df.selectExpr(
            "count(*)", "count_if(predicted_dev_type = dev_type)"
        ).first()
    ) == (600, 600)


@pytest.mark.parametrize("job", [pay_nonlinear_model, pay_neural_model])
def test_models_learn_pay_levels_for_over_five_thousand_countries(spark, tmp_path, job):
    rng = np.random.default_rng(0)
    country_log_pay, (countries, roles) = rng.normal(10, 0.6, 5500), rng.integers(
        [[5500], [4]], size=(2, 36_000)
    )
    pay = np.exp(country_log_pay[countries] + 0.3 * roles + rng.normal(0, 0.15, 36_000))
    respondents = [
        {"country": f"C{c}", "dev_type": f"R{r}", "comp_total_usd": p}
        for c, r, p in zip(countries, roles, pay)
    ]
    data_dir = write_star_schema(tmp_path, respondents, [], options=5)
    assert (
        compute_relative_test_mae(
            data_dir, run_job_to_pandas(job, spark, data_dir).predicted_log_pay
        )[1]
        <= 0.92
    )


def test_neighbours_are_near_optimal_for_ten_thousand_respondents_in_one_country(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    choices = [rng.choice(200, 8, replace=False).tolist() for _ in range(10_000)]
    data_dir = write_star_schema(
        tmp_path, [{"country": "A"}] * 10_000, choices, options=200
    )
    indicators = build_indicator_matrix(
        list(load_choice_sets(data_dir).values())
    ).astype(np.float32)
    top_overlaps = np.concatenate(
        [np.sort(chunk @ indicators.T)[:, -6:-1] for chunk in np.split(indicators, 10)]
    )
    row_count, total_similarity = (
        JOBS["similar_respondents"](spark, data_dir)
        .selectExpr("count(*)", "sum(similarity)")
        .first()
    )
    assert (
        row_count == 50_000
        and total_similarity >= 0.9 * (top_overlaps / (16 - top_overlaps)).sum()
    )


def test_saved_forest_predictions_are_unchanged_after_saving_ridge_model(
    spark, awkward_dir, warehouse
):
    expected = collect_sorted_rows(
        pay_nonlinear_model(spark, awkward_dir, warehouse.root).drop("log_pay")
    )
    pay_ridge_model(spark, awkward_dir, warehouse.root)
    model = ForestModel.load(warehouse)
    examples_df = build_pay_examples(
        StarSchema.read(spark, awkward_dir),
        model.additive.encoding.catalog,
        *ALL_CATEGORICAL_COLUMNS,
        *ALL_NUMERIC_COLUMNS,
    )
    assert (
        collect_sorted_rows(
            model.score(examples_df.where("is_test"), "response_id").drop("effects")
        )
        == expected
    )
