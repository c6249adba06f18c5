"""Boosting hyperparameters and the array representation of a fitted tree."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Regularization and split gain follow Chen and Guestrin (KDD 2016).

    For a node with n rows and residual sum G, let S = sign(G) * max(|G| - reg_alpha, 0). Its leaf
    value is ``learning_rate * S / (n + reg_lambda)`` and its score ``S ** 2 / (n + reg_lambda)``.
    A split must improve the score by more than ``gamma``.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 10
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    gamma: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    min_leaf_rows: int = 1
    # Stop early after this many rounds without improvement in validation error.
    patience: int | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.n_estimators, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError("tree, depth and row counts must be at least 1")
        if not all(
            0 < x <= 1
            for x in (self.learning_rate, self.subsample, self.colsample_bytree)
        ):
            raise ValueError(
                "the learning rate and sample shares must be above 0 and at most 1"
            )
        if min(self.gamma, self.reg_alpha, self.reg_lambda) < 0:
            raise ValueError("penalties cannot be negative")

    def score(self, n_rows: np.ndarray, residual_sum: np.ndarray) -> np.ndarray:
        thresholded_sum = np.maximum(np.abs(residual_sum) - self.reg_alpha, 0)
        return (
            thresholded_sum
            * thresholded_sum
            / (np.maximum(n_rows, 1) + self.reg_lambda)
        )

    def leaf_value(self, n_rows: np.ndarray, residual_sum: np.ndarray) -> np.ndarray:
        thresholded_sum = np.sign(residual_sum) * np.maximum(
            np.abs(residual_sum) - self.reg_alpha, 0
        )
        return (
            self.learning_rate
            * thresholded_sum
            / (np.maximum(n_rows, 1) + self.reg_lambda)
        )


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as parallel arrays indexed by node, with parents before children.

    Node k routes rows with ``feature[k] <= threshold[k]`` to ``left[k]`` and all other rows to
    ``left[k] + 1``. A leaf has ``left[k] == 0``.
    """

    NODE_BYTES: ClassVar[int] = 40

    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    n_rows: np.ndarray
    value: np.ndarray

    def __eq__(self, other: Self) -> bool:
        return all(map(np.array_equal, vars(self).values(), vars(other).values()))

    @property
    def n_leaves(self) -> int:
        return (len(self.left) + 1) // 2

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the node indices at each depth, breadth-first and left to right."""
        level = np.zeros(1, np.intp)
        while len(level):
            yield level
            left_children = self.left[level]
            level = np.add.outer(left_children[left_children > 0], [0, 1]).ravel()

    def descend(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the tree for an ``(n_features, n_rows)`` feature matrix.

        At each level, yield the indices, current nodes and child nodes of rows not yet at a leaf.
        """
        rows = np.arange(matrix.shape[1] if self.left[0] else 0)
        node = np.zeros_like(rows)
        while len(rows):
            is_left = (
                matrix.take(self.feature[node] * matrix.shape[1] + rows)
                <= self.threshold[node]
            )
            child = self.left[node] + ~is_left
            yield rows, node, child
            internal_idx = np.flatnonzero(self.left[child])
            rows = rows[internal_idx]
            node = child[internal_idx]

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index of each input row, given an ``(n_features, n_rows)`` matrix."""
        leaf_indices = np.zeros(matrix.shape[1], np.intp)
        for rows, _, child in self.descend(matrix):
            leaf_indices[rows] = child
        return leaf_indices
