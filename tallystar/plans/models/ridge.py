"""The linear pay model: exact ridge regression on log pay, with cross-validated penalty selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.batches import map_batches
from tallystar.operators.frames import literal_frame
from tallystar.operators.least_squares import EXACT_TOLERANCE, FitSpec, RidgeProblem
from tallystar.plans.models.encoding import (
    NUM_FOLDS,
    FeatureEncoding,
    extract_feature_values,
    fold,
    build_pay_examples,
)
from tallystar.questionnaire import LANGUAGES
from tallystar.runtime import materialize
from tallystar.sources.warehouse import LoadTransaction, Warehouse
from tallystar.star.catalog import NumberedCatalog, open_numbered_catalog
from tallystar.star.stored import StarSchema

CATEGORICAL_COLUMNS = ("country", "dev_type", "ed_level", "employment", "org_size")
NUMERIC_COLUMNS = ("years_code",)
PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)
COEFFICIENT_TABLE = "PayCoefficient"
SCORE_SCHEMA = "response_id bigint, log_pay double, predicted_log_pay double"


@dataclass(frozen=True)
class LinearModel:
    """A log pay model with an intercept and one weight per feature. ``means`` holds the features' training means."""

    encoding: FeatureEncoding
    weights: np.ndarray
    intercept: float
    means: np.ndarray

    @classmethod
    def solve(
        cls,
        problem: RidgeProblem,
        encoding: FeatureEncoding,
        penalty: float | np.ndarray,
        tolerance: float = EXACT_TOLERANCE,
    ) -> LinearModel:
        """Fit a model on all rows of ``problem``, which must not be empty."""
        solution = problem.solve([FitSpec(penalty)], tolerance)[:, 0]
        return cls(encoding, solution[:-1], solution[-1], problem.means)

    def score(self, examples: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``predicted_log_pay`` for each example."""
        encode_batch = self.encoding.rows
        weights = self.weights
        intercept = self.intercept

        def predict(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [encode_batch(batch).times(weights) + intercept]

        return map_batches(
            self.encoding.inputs(examples, *keep_cols),
            predict,
            "predicted_log_pay double",
            keep_cols,
        )

    def save(self, txn: LoadTransaction, table: str = COEFFICIENT_TABLE) -> None:
        """Save the model as a table of named coefficients that analysts can query directly."""
        features = self.encoding.with_figures(
            coefficient=self.weights, training_mean=self.means
        )
        intercept_row = (
            self.encoding.width,
            "intercept",
            "",
            "",
            None,
            self.intercept,
            1.0,
        )
        txn.write(
            table,
            features.union(literal_frame(txn.spark, [intercept_row], features.schema)),
            "overwrite",
        )

    @classmethod
    def load(
        cls, warehouse: Warehouse, table: str = COEFFICIENT_TABLE
    ) -> LinearModel | None:
        """Load the saved model, or return None if there is none."""
        if table not in warehouse.tables():
            return None
        model_df = warehouse.read(table)
        weights, means = (
            column.to_numpy()
            for column in extract_feature_values(
                model_df, "coefficient", "training_mean"
            )
        )
        return cls(
            FeatureEncoding(model_df.filter("kind <> 'intercept'")),
            weights[:-1],
            weights[-1],
            means[:-1],
        )


def build_ridge_problem(
    examples: DataFrame, encoding: FeatureEncoding, folded: bool = False
) -> RidgeProblem:
    """Build the least-squares problem for predicting log pay from encoded examples."""
    examples = examples.withColumns(
        {"target": F.col("log_pay"), "fold": fold() if folded else F.lit(0)}
    )
    inputs = materialize(encoding.inputs(examples, "target", "fold"))
    return RidgeProblem(
        inputs, encoding.rows, encoding.width, NUM_FOLDS if folded else 1
    )


def build_linear_examples(star: StarSchema) -> tuple[DataFrame, NumberedCatalog]:
    """Return paid respondents with the linear model's input columns, and the catalog for their ``choices``."""
    catalog = open_numbered_catalog(star.options, [LANGUAGES])
    return (
        build_pay_examples(star, catalog, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS),
        catalog,
    )


def fit_pay_model(
    train_df: DataFrame, catalog: NumberedCatalog, penalty: float = 1.0
) -> LinearModel | None:
    """Fit the linear model, or return None if there are no training rows."""
    encoding = FeatureEncoding.fit(
        train_df, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, catalog
    )
    problem = build_ridge_problem(train_df, encoding)
    return LinearModel.solve(problem, encoding, penalty) if problem.rows.sum() else None


def train_pay_model(
    star: StarSchema, warehouse: Warehouse, penalty: float = 1.0
) -> DataFrame:
    """Fit and save the model, unless there are no training rows. Return the test examples."""
    examples, catalog = build_linear_examples(star)
    model = fit_pay_model(examples.filter("NOT is_test"), catalog, penalty)
    if model:
        with warehouse.load() as txn:
            model.save(txn)
    return examples.filter("is_test")


def pay_ridge_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress log pay on country, job, experience and languages, and score the test set with the saved model."""
    warehouse = Warehouse(spark, output)
    test_df = train_pay_model(StarSchema.read(spark, data_dir), warehouse)
    model = LinearModel.load(warehouse)
    return (
        model.score(test_df, "response_id", "log_pay")
        if model
        else literal_frame(spark, [], SCORE_SCHEMA)
    )


def select_penalty(
    star: StarSchema, warehouse: Warehouse, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Cross-validate the penalties, refit on all examples with the best one and save the model.

    Returns the RMSE per penalty and fold. All folds share one encoding: a category that appears only in the
    held-out fold gets a zero coefficient, which is equivalent to having no indicator.
    """
    examples, catalog = build_linear_examples(star)
    encoding = FeatureEncoding.fit(
        examples, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, catalog
    )
    problem = build_ridge_problem(examples, encoding, folded=True)
    total_rows = problem.rows.sum()
    folds = [
        fold_id
        for fold_id, row_count in enumerate(problem.rows)
        if 0 < row_count < total_rows
    ]

    results = []
    for penalty in penalties if folds else ():
        squared_errors = problem.squared_errors(
            problem.solve([FitSpec(penalty, fold_id) for fold_id in folds])
        )
        rmse = np.sqrt(squared_errors[folds].diagonal() / problem.rows[folds])
        results += [
            (
                penalty,
                fold_id,
                total_rows - problem.rows[fold_id],
                problem.rows[fold_id],
                fold_rmse,
                rmse.mean(),
            )
            for fold_id, fold_rmse in zip(folds, rmse, strict=True)
        ]
    if results:
        best_penalty = min(results, key=lambda result: result[-1])[0]
        with warehouse.load() as txn:
            LinearModel.solve(problem, encoding, best_penalty).save(txn)
    schema = "penalty double, fold int, train_rows bigint, test_rows bigint, rmse double, mean_rmse double"
    return literal_frame(warehouse.spark, results, schema)


def pay_model_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the linear model's penalty by five-fold cross-validation; all 26 fits share one pass over the data."""
    return select_penalty(StarSchema.read(spark, data_dir), Warehouse(spark, output))
