"""Exact Shapley values for regression trees, vectorised over batches of rows.

An excluded feature follows both branches of its splits, weighted by their training row counts
(Lundberg et al., "Consistent Individualized Feature Attribution for Tree Ensembles", 2018).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A tree node with ``rows`` training samples. Values up to ``threshold`` go ``left``, which is -1 for a leaf."""

    rows: float
    value: float
    feature: int
    threshold: float
    left: int
    right: int


class Leaf(NamedTuple):
    """The ``features`` on a leaf's decision path, their required ranges ``(low, high]`` and their contributions.

    Row ``n`` of ``credit`` holds the Shapley values for bitmask ``n``, where bit ``i`` is set if feature ``i`` is
    in range.
    """

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    credit: np.ndarray


def leaves(
    tree: Mapping[int, Node], node_id: int = 0, path: Mapping[int, tuple] | None = None
) -> Iterator[Leaf]:
    """Yield the leaves under a node. ``path`` maps each feature split on so far to its range and row fraction."""
    node, path = tree[node_id], path or {}
    if node.left >= 0:
        low, high, fraction = path.get(node.feature, (-np.inf, np.inf, 1.0))
        for child, bounds in (
            (node.left, (low, node.threshold)),
            (node.right, (node.threshold, high)),
        ):
            yield from leaves(
                tree,
                child,
                {
                    **path,
                    node.feature: (*bounds, fraction * tree[child].rows / node.rows),
                },
            )
    elif path:
        low, high, fractions = np.array(list(path.values())).T
        yield Leaf(
            np.array(list(path)), low, high, node.value * _leaf_shapley_table(fractions)
        )


def _leaf_shapley_table(fractions: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of a product of range indicators for every pass/fail pattern.

    The values are the integral of the product's gradient from ``fractions`` to the pattern. The gradient is a
    polynomial, so Gauss-Legendre quadrature integrates it exactly.
    """
    patterns = np.arange(2 ** len(fractions))[:, None] >> np.arange(len(fractions)) & 1
    points, weights = np.polynomial.legendre.leggauss(len(fractions))
    interpolated = fractions + (points[:, None, None] + 1) / 2 * (patterns - fractions)
    gradients = interpolated.prod(axis=2, keepdims=True) / interpolated
    return (patterns - fractions) * np.tensordot(weights / 2, gradients, 1)


def shapley_values(all_leaves: Iterable[Leaf], rows: np.ndarray) -> np.ndarray:
    """Return each feature's contribution to the difference between each row's prediction and the mean prediction."""
    columns = np.ascontiguousarray(rows.T)
    contributions = np.zeros_like(columns)
    for leaf in all_leaves:
        feature_values = columns[leaf.features]
        in_range = (feature_values > leaf.low[:, None]) & (
            feature_values <= leaf.high[:, None]
        )
        contributions[leaf.features] += leaf.credit.T[
            :, 2 ** np.arange(len(leaf.features)) @ in_range
        ]
    return contributions.T
