"""A wide-and-deep regression network, trained across the cluster by model averaging.

In each epoch, every task starts from the global parameters and trains on its own partition with Adam.
Spark then averages the tasks' parameters, weighted by row count. Only parameters are sent over the
network, and a failed task can be retried independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.operators.batches import collect_cells, sum_over_partitions
from tallystar.operators.least_squares import FeatureRows

# Huber loss threshold. Larger errors are penalised linearly to limit the influence of outliers.
HUBER_DELTA = 0.3
# Local models diverge with every step, so large partitions use larger minibatches rather than more steps.
STEPS_PER_EPOCH = 100
MIN_MINIBATCH = 32


@dataclass(frozen=True)
class Network:
    """A linear term plus one hidden ReLU layer. All parameters are stored in a single flat vector."""

    inputs: int
    hidden: int
    parameters: np.ndarray

    @classmethod
    def around(
        cls, weights: np.ndarray, intercept: float, hidden: int, seed: int = 0
    ) -> Network:
        """Initialize a network whose predictions match the given linear model."""
        hidden_weights = np.random.default_rng(seed).normal(
            0, 0.05, len(weights) * hidden
        )
        return cls(
            len(weights),
            hidden,
            np.concatenate(
                [hidden_weights, np.zeros(2 * hidden), weights, [intercept]]
            ),
        )

    def predict(self, features: FeatureRows) -> np.ndarray:
        return self._forward(features)[1]

    def gradient(self, features: FeatureRows, target: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean Huber loss, in the same layout as ``parameters``."""
        activations, prediction = self._forward(features)
        d_out = np.clip(prediction - target, -HUBER_DELTA, HUBER_DELTA) / len(target)
        d_hidden = np.outer(d_out, self._layers()[2]) * (activations > 0)
        d_weights = features.transposed_times(d_hidden)
        d_linear = features.transposed_times(d_out)
        return np.concatenate(
            [
                d_weights.ravel(),
                d_hidden.sum(axis=0),
                d_out @ activations,
                d_linear,
                [d_out.sum()],
            ]
        )

    def _layers(self) -> list[np.ndarray]:
        return np.split(
            self.parameters,
            np.cumsum(
                [self.inputs * self.hidden, self.hidden, self.hidden, self.inputs]
            ),
        )

    def _forward(self, features: FeatureRows) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, bias, output_weights, linear_weights, intercept = self._layers()
        activations = np.maximum(
            features.times(hidden_weights.reshape(self.inputs, self.hidden)) + bias, 0
        )
        return (
            activations,
            activations @ output_weights + features.times(linear_weights) + intercept,
        )


def train(
    network: Network,
    frame: DataFrame,
    featurize: Callable[[pa.RecordBatch], FeatureRows],
    epochs: int,
    learning_rate: float,
) -> Network:
    """Fit the ``target`` column of a materialized, non-empty DataFrame, with linear learning rate decay."""
    minibatch_size = max(
        MIN_MINIBATCH, frame.count() // frame.rdd.getNumPartitions() // STEPS_PER_EPOCH
    )
    for epoch in range(epochs):
        trainer = _make_partition_trainer(
            network,
            featurize,
            minibatch_size,
            learning_rate * (1 - epoch / epochs),
            seed=epoch,
        )
        weighted_sums = collect_cells(
            sum_over_partitions(frame, trainer), [len(network.parameters) + 1]
        )
        network = Network(
            network.inputs, network.hidden, weighted_sums[:-1] / weighted_sums[-1]
        )
    return network


def _make_partition_trainer(
    initial: Network,
    featurize: Callable[[pa.RecordBatch], FeatureRows],
    minibatch_size: int,
    lr: float,
    seed: int,
) -> Callable[[Iterator[pa.RecordBatch]], np.ndarray]:
    """Build a function that trains on one partition for one epoch.

    The function returns the fitted parameters multiplied by the row count, followed by the row count.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network = Network(initial.inputs, initial.hidden, initial.parameters.copy())
        rng = np.random.default_rng(seed)
        first_moment = second_moment = step = num_rows = 0
        for batch in batches:
            features = featurize(batch)
            target = batch["target"].to_numpy()
            num_rows += batch.num_rows
            num_minibatches = math.ceil(batch.num_rows / minibatch_size)
            minibatch_ids = rng.permutation(batch.num_rows) % num_minibatches
            for minibatch_id, minibatch in enumerate(
                features.split(minibatch_ids, num_minibatches)
            ):
                gradient = network.gradient(
                    minibatch, target[minibatch_ids == minibatch_id]
                )
                step += 1
                first_moment = 0.9 * first_moment + 0.1 * gradient
                second_moment = 0.99 * second_moment + 0.01 * gradient**2
                denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4
                network.parameters[:] -= (
                    lr * first_moment / (1 - 0.9**step) / denominator
                )
        return num_rows * np.append(network.parameters, 1)

    return train_partition
