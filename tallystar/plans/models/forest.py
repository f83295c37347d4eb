"""The non-linear pay model and its feature attributions.

An additive model estimates each input column's effect on log pay. A random forest then uses these effects to fit
the residuals, capturing interactions such as experience paying differently by country. The forest thus trains on
about thirty dense features, one per input column, instead of hundreds of indicators.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.planning import constant_array
from tallystar.operators.attribution import Leaf, Node, leaves, shapley_values
from tallystar.operators.batches import matrix_to_list_array, map_batches
from tallystar.operators.frames import literal_frame
from tallystar.plans.models.encoding import (
    ALL_CATEGORICAL_COLUMNS,
    ALL_NUMERIC_COLUMNS,
    FeatureEncoding,
    build_pay_examples,
)
from tallystar.plans.models.ridge import SCORE_SCHEMA, LinearModel, build_ridge_problem
from tallystar.questionnaire import LIST_COLUMNS, LIST_QUESTIONS
from tallystar.runtime import materialize
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import NumberedCatalog, open_numbered_catalog
from tallystar.star.cleaning import YEAR_COLUMNS
from tallystar.star.stored import StarSchema

FOREST_TABLE = "PayForest"
ADDITIVE_TABLE = "PayForestCoefficient"
INPUT_COLUMNS = (*ALL_CATEGORICAL_COLUMNS, *YEAR_COLUMNS, *LIST_COLUMNS)
EXPLANATION_SCHEMA = "response_id bigint, answer string, contribution double, base_log_pay double, predicted_log_pay double"

# Pay varies far more by country than by any other input, so country coefficients get much weaker regularization.
COUNTRY_PENALTY = 1.0
OTHER_PENALTY = 300.0
# The additive model is only a starting point for the forest or the network, so an iterative solver may stop early.
ADDITIVE_TOLERANCE = 1e-5

# Map each bridge and its count column to the input column they were derived from.
_INPUT_COLUMN_BY_SOURCE = {
    source: question.column
    for question in LIST_QUESTIONS
    for source in (question.bridge, question.count_column)
}


def fit_additive_model(
    train_df: DataFrame, catalog: NumberedCatalog
) -> LinearModel | None:
    """Fit a linear model of log pay on all input columns. Return None if there are no training rows."""
    encoding = FeatureEncoding.fit(
        train_df, ALL_CATEGORICAL_COLUMNS, ALL_NUMERIC_COLUMNS, catalog
    )
    problem = build_ridge_problem(train_df, encoding)
    penalties = [
        COUNTRY_PENALTY if source == "country" else OTHER_PENALTY
        for source in encoding.sources
    ]
    if not problem.rows.sum():
        return None
    return LinearModel.solve(
        problem, encoding, np.repeat(penalties, encoding.sizes), ADDITIVE_TOLERANCE
    )


def with_additive_effects(
    model: LinearModel, examples: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, the ``additive`` prediction and the mean-centred ``effects`` of ``INPUT_COLUMNS``."""
    encoding = model.encoding
    weights = model.weights
    intercept = model.intercept
    num_inputs = len(INPUT_COLUMNS)
    input_indices = np.repeat(
        [
            INPUT_COLUMNS.index(_INPUT_COLUMN_BY_SOURCE.get(source, source))
            for source in encoding.sources
        ],
        encoding.sizes,
    )
    encode_batch = encoding.rows
    mean_terms = np.bincount(input_indices, model.means * weights, num_inputs)

    def compute_effects(batch: pa.RecordBatch) -> list:
        features = encode_batch(batch)
        dense_slice = slice(features.first_dense, None)
        terms = (features.dense * weights[dense_slice]) @ np.eye(num_inputs)[
            input_indices[dense_slice]
        ]
        np.add.at(
            terms, (features.rows, input_indices[features.hot]), weights[features.hot]
        )
        return [terms.sum(axis=1) + intercept, matrix_to_list_array(terms - mean_terms)]

    scored = map_batches(
        encoding.inputs(examples, *keep_cols),
        compute_effects,
        "additive double, effects array<double>",
        keep_cols,
    )
    return scored.withColumn("features", array_to_vector("effects"))


@dataclass(frozen=True)
class ForestModel:
    """A saved non-linear model, consisting of an additive model and the random forest stored in ``folder``."""

    additive: LinearModel
    forest: RandomForestRegressionModel
    folder: str

    @staticmethod
    def train(
        train_df: DataFrame,
        catalog: NumberedCatalog,
        warehouse: Warehouse,
        num_trees: int = 16,
        max_depth: int = 6,
        huber_delta: float = 0.5,
    ) -> None:
        """Fit and save both models, unless there are no training rows. All trees train together, one pass per level.

        Pay reported in the wrong unit produces huge residuals, so the trees fit the Huber loss gradient: log pay
        residuals clipped to ``huber_delta``. This also bounds the forest's correction to the additive model.
        """
        additive = fit_additive_model(train_df, catalog)
        if additive is None:
            return
        residual = F.expr(
            f"greatest(least(log_pay - additive, {huber_delta}D), -{huber_delta}D) AS label"
        )
        residuals_df = materialize(
            with_additive_effects(additive, train_df, "log_pay").select(
                "features", residual
            )
        )
        regressor = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=50,
            featureSubsetStrategy="0.7",
            seed=0,
        )
        folder = f"forests/{uuid.uuid4().hex}"
        regressor.fit(residuals_df).save(f"{warehouse.root}/{folder}")
        with warehouse.load() as txn:
            additive.save(txn, ADDITIVE_TABLE)
            txn.write(
                FOREST_TABLE,
                literal_frame(warehouse.spark, [[folder]], "folder string"),
                "overwrite",
            )

    @classmethod
    def load(cls, warehouse: Warehouse) -> ForestModel | None:
        """Load the saved model, or return None if there is none."""
        if FOREST_TABLE not in warehouse.tables():
            return None
        folder = f"{warehouse.root}/{warehouse.read(FOREST_TABLE).first().folder}"
        return cls(
            LinearModel.load(warehouse, ADDITIVE_TABLE),
            RandomForestRegressionModel.load(folder),
            folder,
        )

    def score(self, examples: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, ``predicted_log_pay`` and the ``effects`` used for the prediction."""
        scored = self.forest.transform(
            with_additive_effects(self.additive, examples, *keep_cols)
        )
        return scored.selectExpr(
            *keep_cols, "additive + prediction AS predicted_log_pay", "effects"
        )

    def explain(self, examples: DataFrame) -> DataFrame:
        """Return Shapley values per respondent and input column. Their sum plus ``base_log_pay`` is the prediction."""
        all_leaves, forest_mean = self._leaves_and_mean(examples.sparkSession)
        base_value = (
            self.additive.intercept
            + self.additive.means @ self.additive.weights
            + forest_mean
        )

        def compute_contributions(batch: pa.RecordBatch) -> list:
            effects = batch["effects"].flatten().to_numpy().reshape(batch.num_rows, -1)
            return [matrix_to_list_array(effects + shapley_values(all_leaves, effects))]

        keep_cols = ("response_id", "predicted_log_pay")
        explained = map_batches(
            self.score(examples, "response_id"),
            compute_contributions,
            "parts array<double>",
            keep_cols,
        )
        return explained.select(
            *keep_cols, F.posexplode("parts").alias("place", "contribution")
        ).select(
            "response_id",
            constant_array(INPUT_COLUMNS, "string")[F.col("place")].alias("answer"),
            "contribution",
            F.lit(float(base_value)).alias("base_log_pay"),
            "predicted_log_pay",
        )

    def _leaves_and_mean(self, spark: SparkSession) -> tuple[list[Leaf], float]:
        """Return the forest's leaves and mean prediction. Tree count and depth bound the saved nodes collected."""
        nodes = spark.read.parquet(f"{self.folder}/data").selectExpr(
            "treeID",
            "nodeData.id",
            "nodeData.impurityStats[0]",
            f"nodeData.prediction / {self.forest.getNumTrees}",
            "nodeData.split.featureIndex",
            "get(nodeData.split.leftCategoriesOrThreshold, 0)",
            "nodeData.leftChild",
            "nodeData.rightChild",
        )
        trees: dict[int, dict[int, Node]] = {}
        for tree_id, node_id, *fields in nodes.collect():
            trees.setdefault(tree_id, {})[node_id] = Node(*fields)
        return [leaf for tree in trees.values() for leaf in leaves(tree)], sum(
            tree[0].value for tree in trees.values()
        )


def _train_and_reload(
    star: StarSchema, warehouse: Warehouse
) -> tuple[ForestModel | None, DataFrame]:
    """Train and save the model, then return the reloaded model and all examples."""
    catalog = open_numbered_catalog(star.options)
    examples = build_pay_examples(
        star, catalog, *ALL_CATEGORICAL_COLUMNS, *ALL_NUMERIC_COLUMNS
    )
    ForestModel.train(examples.filter("NOT is_test"), catalog, warehouse)
    return ForestModel.load(warehouse), examples


def pay_nonlinear_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict log pay from all answers and their interactions, and score the test set with the saved model."""
    model, examples = _train_and_reload(
        StarSchema.read(spark, data_dir), Warehouse(spark, output)
    )
    if model is None:
        return literal_frame(spark, [], SCORE_SCHEMA)
    return model.score(examples.filter("is_test"), "response_id", "log_pay").drop(
        "effects"
    )


def pay_model_explanations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each answer's contribution to each respondent's predicted log pay in the non-linear model."""
    model, examples = _train_and_reload(
        StarSchema.read(spark, data_dir), Warehouse(spark, output)
    )
    return (
        model.explain(examples)
        if model
        else literal_frame(spark, [], EXPLANATION_SCHEMA)
    )
