"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from storyweave.operators.batches import concat_ranges

# Indices and values of the nonzero features.
SparseVector = tuple[np.ndarray, np.ndarray]

TEMPERATURE_GRID = np.geomspace(0.05, 20, 241)


class SparseRows(NamedTuple):
    """Concatenated sparse vectors, where `lengths` holds the number of entries per row."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.lengths))


class SparseWeights:
    """A sparse (features, classes) matrix with `values` at the sorted row-major indices `cells`."""

    def __init__(self, cells: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.cells = cells
        self.values = values
        self.shape = shape
        features, self.classes = np.divmod(cells, shape[1])
        self._starts = np.searchsorted(features, np.arange(shape[0] + 1)).astype(
            np.int32
        )

    def touched_by(self, vector: SparseVector) -> SparseVector:
        """Return the weight indices for the vector's features and the feature value for each."""
        features, values = vector
        starts, counts = self._spans(features)
        return concat_ranges(starts, counts), np.repeat(values, counts)

    def logits(self, vector: SparseVector) -> np.ndarray:
        idx, values = self.touched_by(vector)
        return np.bincount(self.classes[idx], values * self.values[idx], self.shape[1])

    def batch_logits(self, rows: SparseRows) -> np.ndarray:
        """Return the logits for all `rows` as a (rows, classes) matrix."""
        (starts, counts), n_classes = self._spans(rows.features), self.shape[1]
        idx = concat_ranges(starts, counts)
        size = len(rows.lengths) * n_classes
        cells = (
            np.arange(0, size, n_classes).repeat(rows.lengths).repeat(counts)
            + self.classes[idx]
        )
        products = rows.values.repeat(counts) * self.values[idx]
        return np.bincount(cells, products, size).reshape(-1, n_classes)

    def _spans(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._starts[features]
        return starts, self._starts[1:][features] - starts


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with elastic net regularization.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        vectors: Sequence[SparseVector],
        labels: Sequence[int],
        shape: tuple[int, int],
    ) -> SparseWeights:
        """Fit weights of `shape` (features, classes), processing the examples in input order.

        Each class only has weights for features seen in its own examples, so the optimizer state
        never exceeds the size of the training data, regardless of the number of classes.
        """
        by_class = defaultdict(list)
        for (features, _), label in zip(vectors, labels, strict=True):
            by_class[label].append(features)
        seen = [
            np.flatnonzero(np.bincount(np.concatenate(by_class[c]))) * shape[1] + c
            for c in by_class
        ]
        cells = np.sort(np.concatenate(seen))
        layout = SparseWeights(cells, np.zeros(len(cells)), shape)
        linear_acc, squared_acc = np.zeros((2, len(cells)))
        for _ in range(self.epochs):
            for vector, label in zip(vectors, labels):
                idx, values = layout.touched_by(vector)
                linear = linear_acc[idx]
                old_squared = squared_acc[idx]
                classes = layout.classes[idx]
                weights = self._leader(linear, old_squared)
                errors = np.exp(
                    log_softmax(np.bincount(classes, values * weights, shape[1]))
                )
                errors[label] -= 1
                gradient = values * errors[classes]
                new_squared = old_squared + gradient**2
                sigma = (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.alpha
                linear_acc[idx], squared_acc[idx] = (
                    linear + gradient - sigma * weights,
                    new_squared,
                )
        weights = self._leader(linear_acc, squared_acc)
        return SparseWeights(cells[weights != 0], weights[weights != 0], shape)

    def _leader(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Return the weights minimizing cumulative loss; exactly 0 where `|linear_acc| <= l1`."""
        thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return thresholded / ((self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on holdout examples, or 1 if there are none.

    As in Platt scaling, the targets are smoothed with one pseudo-example to allow for errors.
    Otherwise, a model with no holdout errors would drive the temperature toward zero.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )
    losses = [
        -(targets * log_softmax(logits / value)).sum() for value in TEMPERATURE_GRID
    ]
    return float(TEMPERATURE_GRID[np.argmin(losses)])
