"""The neural network pay model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.batches import map_batches
from tallystar.operators.frames import literal_frame, repartition_and_materialize
from tallystar.operators.network import Network, train
from tallystar.plans.models.encoding import (
    ALL_CATEGORICAL_COLUMNS,
    ALL_NUMERIC_COLUMNS,
    FeatureEncoding,
    extract_feature_values,
    is_test,
)
from tallystar.plans.models.forest import fit_additive_model
from tallystar.questionnaire import MAX_PAY_USD
from tallystar.runtime import materialize
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import NumberedCatalog, open_numbered_catalog
from tallystar.star.stored import StarSchema, get_current_respondents

NETWORK_TABLE = "PayNetwork"
FEATURE_TABLE = "PayNetworkFeature"

_SCORE_SCHEMA = (
    "response_id bigint, is_test boolean, log_pay double, predicted_log_pay double"
)


@dataclass(frozen=True)
class NeuralModel:
    """A neural network and its feature encoding."""

    encoding: FeatureEncoding
    network: Network

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        catalog: NumberedCatalog,
        hidden_size: int = 32,
        epochs: int = 6,
        learning_rate: float = 0.003,
    ) -> NeuralModel | None:
        """Fit a network, or return None if there are no training rows.

        Training is warm-started from the additive model, so only a few epochs are needed.
        """
        additive = fit_additive_model(train_df, catalog)
        if additive is None:
            return None
        encoding = additive.encoding
        inputs = materialize(
            encoding.inputs(train_df.withColumnRenamed("log_pay", "target"), "target")
        )
        initial_network = Network.around(
            additive.weights, additive.intercept, hidden_size
        )
        return cls(
            encoding,
            train(initial_network, inputs, encoding.rows, epochs, learning_rate),
        )

    def score(self, examples: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``predicted_log_pay`` for each example."""
        network = self.network
        encode_batch = self.encoding.rows
        inputs = self.encoding.inputs(examples, *keep_cols)
        return map_batches(
            inputs,
            lambda batch: [network.predict(encode_batch(batch))],
            "predicted_log_pay double",
            keep_cols,
        )

    def save(self, warehouse: Warehouse) -> None:
        values = self.network.parameters
        parameters_df = warehouse.spark.createDataFrame(
            pa.table({"place": np.arange(len(values)), "value": values})
        )
        tables = {FEATURE_TABLE: self.encoding.features, NETWORK_TABLE: parameters_df}
        with warehouse.load() as txn:
            txn.write_all(tables, "overwrite")

    @classmethod
    def load(cls, warehouse: Warehouse) -> NeuralModel:
        encoding = FeatureEncoding(warehouse.read(FEATURE_TABLE))
        parameters = extract_feature_values(warehouse.read(NETWORK_TABLE), "value")[
            0
        ].to_numpy()
        hidden_size = (len(parameters) - encoding.width - 1) // (encoding.width + 2)
        return cls(encoding, Network(encoding.width, hidden_size, parameters))


def pay_neural_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a neural network for log pay across the cluster, and score every respondent with the saved model.

    ``log_pay`` is null for respondents without valid pay. These rows and the test set are excluded from training.
    """
    star = StarSchema.read(spark, data_dir)
    catalog = open_numbered_catalog(star.options)
    log_pay = F.expr(
        f"if(comp_total_usd <= {MAX_PAY_USD}, ln(comp_total_usd), NULL) AS log_pay"
    )
    respondents = get_current_respondents(
        star.fact, *ALL_CATEGORICAL_COLUMNS, *ALL_NUMERIC_COLUMNS, log_pay
    ).withColumn("is_test", is_test())
    examples = repartition_and_materialize(
        star.with_choices(catalog, respondents, keep_all=True), "response_id"
    )
    model = NeuralModel.train(
        examples.filter("NOT is_test AND log_pay IS NOT NULL"), catalog
    )
    if model is None:
        return literal_frame(spark, [], _SCORE_SCHEMA)
    warehouse = Warehouse(spark, output)
    model.save(warehouse)
    return NeuralModel.load(warehouse).score(
        examples, "response_id", "is_test", "log_pay"
    )
