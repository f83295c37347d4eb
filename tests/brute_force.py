"""Brute-force reference implementations for testing the approximate jobs."""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd

from tallystar.definitions import build_definition_sql
from tests.support import query_expected_table, collect_sorted_rows


@cache
def defined_frame(data_dir: str, name: str) -> pd.DataFrame:
    """Run a named SQL definition. The result is cached, so callers must not mutate it."""
    return query_expected_table(data_dir, build_definition_sql(name)).to_pandas()


def query_items(
    data_dir: str, select_sql: str, rows: str = "FROM survey_responses"
) -> list[tuple]:
    """Run ``select_sql`` against the ``items`` CTE, which has one row per item listed in ``rows``."""
    sql = f"WITH source_rows AS ({rows}), items AS ({build_definition_sql('named_items')}) {select_sql}"
    return collect_sorted_rows(query_expected_table(data_dir, sql))


def load_choice_sets(data_dir: str) -> dict[int, set[tuple[str, int]]]:
    """Map each response ID to its set of selected ``(bridge, option_id)`` pairs."""
    choice_sets = defaultdict(set)
    for response_id, bridge, option_id, _ in defined_frame(
        data_dir, "choices"
    ).itertuples(index=False):
        choice_sets[response_id].add((bridge, option_id))
    return dict(choice_sets)


def build_indicator_matrix(sets: list[set]) -> np.ndarray:
    """Multi-hot encode the sets as a 0/1 matrix with one row per set."""
    column_index = {member: i for i, member in enumerate(set().union(*sets))}
    matrix = np.zeros((len(sets), len(column_index)))
    for row, members in enumerate(sets):
        matrix[row, [column_index[member] for member in members]] = 1
    return matrix


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def top_k_similarities(sets: list[set], k: int = 5) -> np.ndarray:
    """Return the Jaccard similarities of each set to its exact ``k`` nearest neighbours, as a flat array."""
    matrix = build_indicator_matrix(sets)
    intersection_sizes = matrix @ matrix.T
    similarity = intersection_sizes / (
        intersection_sizes.diagonal()[:, None]
        + intersection_sizes.diagonal()
        - intersection_sizes
    )
    return np.sort(similarity, axis=1)[:, -k - 1 : -1].ravel()


def ridge_by_least_squares(
    matrix: np.ndarray, target: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve ridge regression as augmented least squares. The last column is the unpenalised intercept."""
    penalty_rows = np.sqrt(penalty) * np.eye(matrix.shape[1])[:-1]
    return np.linalg.lstsq(
        np.vstack([matrix, penalty_rows]),
        np.append(target, np.zeros(len(penalty_rows))),
    )[0]


def load_ridge_examples(data_dir: str) -> pd.DataFrame:
    """Load respondents with pay data, adding each one's set of language option IDs as ``languages``."""
    choice_sets = load_choice_sets(data_dir)
    paid_df = defined_frame(data_dir, "paid_rows").sort_values("response_id")
    languages = [
        {
            option_id
            for bridge, option_id in choice_sets.get(response_id, ())
            if bridge == "RespondentLanguage"
        }
        for response_id in paid_df.response_id
    ]
    return paid_df.assign(languages=languages)


def fit_predict_ridge(
    train_df: pd.DataFrame, test_df: pd.DataFrame, penalty: float
) -> np.ndarray:
    """Fit a ridge regression of log pay on ``train_df`` and return its predictions for ``test_df``."""

    def extract_feature_sets(df: pd.DataFrame) -> list[set]:
        categorical_df = (
            df[["country", "dev_type", "ed_level", "employment", "org_size"]]
            .fillna("NA")
            .replace("", "NA")
        )
        return [
            {*enumerate(row), *languages}
            for row, languages in zip(categorical_df.values, df.languages)
        ]

    train_features = list(set().union(*extract_feature_sets(train_df)))

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        years = df.years_code.where(df.years_code >= 0)
        indicators = [
            [feature in row for feature in train_features]
            for row in extract_feature_sets(df)
        ]
        return np.column_stack(
            [indicators, np.log1p(years.fillna(0)), years.isna(), np.ones(len(df))]
        )

    return build_design_matrix(test_df) @ ridge_by_least_squares(
        build_design_matrix(train_df), np.log(train_df.pay), penalty
    )
