"""Ridge regression across multiple penalties and cross-validation folds at the cost of a single fit.

A fit depends on the data only through the Gram matrix Z'Z, where Z holds the features, a constant and the
target. A single pass computes that matrix per fold; all models and validation errors are derived from it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.operators.batches import sum_arrays

MAX_DENSE_WIDTH = 2048
EXACT_TOLERANCE = 1e-12


class FeatureRows(NamedTuple):
    """A feature matrix with ``width`` columns: sparse indicators followed by the columns of ``dense``.

    The nonzero indicators are stored in coordinate (COO) format as ``(rows[n], hot[n])``.
    """

    rows: np.ndarray
    hot: np.ndarray
    dense: np.ndarray
    width: int

    @property
    def first_dense(self) -> int:
        return self.width - self.dense.shape[1]

    def split(self, split_ids: np.ndarray, num_splits: int) -> list[FeatureRows]:
        """Split the rows into ``num_splits`` matrices by their ``split_ids``, preserving row order."""
        entry_split_ids = split_ids[self.rows]
        order = np.argsort(entry_split_ids, kind="stable")
        entries_by_split = np.split(
            order, np.searchsorted(entry_split_ids[order], np.arange(1, num_splits))
        )
        rows_by_split = [
            np.flatnonzero(split_ids == split_id) for split_id in range(num_splits)
        ]
        return [
            FeatureRows(
                np.searchsorted(rows, self.rows[entries]),
                self.hot[entries],
                self.dense[rows],
                self.width,
            )
            for rows, entries in zip(rows_by_split, entries_by_split, strict=True)
        ]

    def to_array(self) -> np.ndarray:
        matrix = np.zeros((len(self.dense), self.width))
        matrix[self.rows, self.hot] = 1
        matrix[:, self.first_dense :] = self.dense
        return matrix

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix @ weights`` without building the dense matrix."""
        return (
            _gather(weights, self.hot, self.rows, len(self.dense))
            + self.dense @ weights[self.first_dense :]
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Compute ``matrix.T @ values`` without building the dense matrix."""
        return np.concatenate(
            [
                _gather(values, self.rows, self.hot, self.first_dense),
                self.dense.T @ values,
            ]
        )


def _gather(
    values: np.ndarray,
    source_indices: np.ndarray,
    target_indices: np.ndarray,
    size: int,
) -> np.ndarray:
    """Scatter-add ``values[source_indices]`` into a new array at ``target_indices``."""
    if values.ndim == 1:
        return np.bincount(target_indices, values[source_indices], size)
    return np.column_stack(
        [_gather(column, source_indices, target_indices, size) for column in values.T]
    )


class FitSpec(NamedTuple):
    """Settings for one fit: the L2 penalty (scalar or per feature) and an optional held-out fold."""

    penalty: float | np.ndarray
    held_out: int | None = None


class RidgeProblem:
    """Ridge regression on ``frame``, which has a ``target`` column and a ``fold`` column from 0 to ``folds - 1``.

    For up to ``max_dense_width`` features, Z'Z is computed once and solved directly. Wider problems use
    matrix-free conjugate gradients, with one pass over ``frame`` per iteration shared by all fits.
    """

    def __init__(
        self,
        frame: DataFrame,
        featurize: Callable[[pa.RecordBatch], FeatureRows],
        width: int,
        folds: int = 1,
        max_dense_width: int = MAX_DENSE_WIDTH,
    ):
        def split_by_fold(batch: pa.RecordBatch) -> list[FeatureRows]:
            row_indices, col_indices, dense, _ = featurize(batch)
            dense = np.column_stack(
                [dense, np.ones(batch.num_rows), batch["target"].to_numpy()]
            )
            return FeatureRows(row_indices, col_indices, dense, width + 2).split(
                batch["fold"].to_numpy(), folds
            )

        def compute_upper_gram(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                np.triu(matrix.T @ matrix)
                for matrix in map(FeatureRows.to_array, split_by_fold(batch))
            ]

        self._frame = frame
        self._by_fold = split_by_fold
        self._width = width
        self._folds = folds
        self._moments = None
        if width <= max_dense_width:
            upper = sum_arrays(frame, compute_upper_gram, (folds, width + 2, width + 2))
            self._moments = upper + np.triu(upper, 1).swapaxes(1, 2)
        constant_and_target = self._times(np.eye(width + 2, 2, -width))
        self._sums = constant_and_target[:, :-1, 0]
        self._with_target = constant_and_target[:, :-1, 1]

    @property
    def rows(self) -> np.ndarray:
        """The number of rows in each fold."""
        return self._sums[:, -1].astype(np.int64)

    @property
    def means(self) -> np.ndarray:
        """The mean of each feature over all folds."""
        return self._sums[:, :-1].sum(axis=0) / self.rows.sum()

    def solve(
        self, specs: Sequence[FitSpec], tolerance: float = EXACT_TOLERANCE
    ) -> np.ndarray:
        """Return one column per fit: its coefficients followed by its unpenalised intercept.

        Each fit must have at least one training row.
        """
        train_mask = np.array(
            [[fold != spec.held_out for spec in specs] for fold in range(self._folds)],
            float,
        )
        penalties = np.column_stack(
            [
                np.append(np.broadcast_to(spec.penalty, self._width), 0.0)
                for spec in specs
            ]
        )
        rhs = self._with_target.T @ train_mask
        if self._moments is None:
            return self._conjugate_gradients(train_mask, penalties, rhs, tolerance)
        solutions = (
            np.linalg.solve(
                np.tensordot(fold_mask, self._moments[:, :-1, :-1], 1)
                + np.diag(penalty),
                fit_rhs,
            )
            for fold_mask, penalty, fit_rhs in zip(
                train_mask.T, penalties.T, rhs.T, strict=True
            )
        )
        return np.column_stack(list(solutions))

    def squared_errors(self, solutions: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors, with one row per fold and one column per solution."""
        residual_weights = np.pad(solutions, ((0, 1), (0, 0)), constant_values=-1)
        return np.maximum(
            (self._times(residual_weights) * residual_weights).sum(axis=1), 0
        )

    def _times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply each fold's Gram matrix Z'Z by ``vectors``."""
        if self._moments is not None:
            return self._moments @ vectors
        split_by_fold = self._by_fold

        def multiply_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                matrix.transposed_times(matrix.times(vectors))
                for matrix in split_by_fold(batch)
            ]

        return sum_arrays(self._frame, multiply_batch, (self._folds, *vectors.shape))

    def _conjugate_gradients(
        self,
        train_mask: np.ndarray,
        penalties: np.ndarray,
        rhs: np.ndarray,
        tolerance: float,
    ) -> np.ndarray:
        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return np.divide(
                numerator,
                denominator,
                out=np.zeros_like(numerator),
                where=denominator > 0,
            )

        # An indicator's column sum equals its diagonal entry in Z'Z, which makes it a good preconditioner.
        preconditioner = np.abs(self._sums.T @ train_mask) + penalties
        solutions, residual = np.zeros_like(rhs), rhs
        direction = residual / preconditioner
        norm_sq = initial_norm_sq = (residual * direction).sum(axis=0)
        while (norm_sq > tolerance**2 * initial_norm_sq).any():
            fold_products = self._times(np.pad(direction, ((0, 1), (0, 0))))[:, :-1]
            matvec = (fold_products * train_mask[:, None]).sum(
                axis=0
            ) + penalties * direction
            step_size = safe_divide(norm_sq, (direction * matvec).sum(axis=0))
            solutions = solutions + step_size * direction
            residual = residual - step_size * matvec
            norm_sq, prev_norm_sq = (residual**2 / preconditioner).sum(axis=0), norm_sq
            direction = (
                residual / preconditioner
                + safe_divide(norm_sq, prev_norm_sq) * direction
            )
        return solutions
