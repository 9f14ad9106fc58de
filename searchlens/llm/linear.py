"""Logistic regression over sparse binary features, small enough to fit on one machine.

Used on bounded training samples only; scoring runs in Spark tasks.
"""

from __future__ import annotations

import numpy as np


class SparseRows:
    """Rows of feature numbers, each number at most once per row."""

    def __init__(self, rows: list[np.ndarray]):
        self.starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
        self.features = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        self.row_of = np.repeat(np.arange(len(rows)), np.diff(self.starts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row_of, weights[self.features], len(self))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(rows: SparseRows, dense: np.ndarray, labels: np.ndarray, use: np.ndarray, n_features: int,
                 keep: int = 2_000, penalty: float = 1e-5, steps: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of the sparse features, of the ``dense`` columns, and the intercept.

    ``use`` marks the training rows. Only the ``keep`` features that differ
    most between the classes get a weight; both classes weigh the same.
    """
    y = labels.astype(float)
    positives, negatives = (use & (y == 1)).sum(), (use & (y == 0)).sum()
    if not positives or not negatives:
        return np.zeros(n_features), np.zeros(dense.shape[1]), (30.0 if positives else -30.0)
    share = [np.bincount(rows.features, (use & (y == c))[rows.row_of], n_features) / n for c, n in ((1, positives), (0, negatives))]
    spread = np.sqrt((share[0] * (1 - share[0]) + 1 / positives) / positives + (share[1] * (1 - share[1]) + 1 / negatives) / negatives)
    contrast = np.abs(share[0] - share[1]) / spread
    chosen = np.argsort(-contrast, kind="stable")[:keep]
    chosen = chosen[contrast[chosen] > 2]
    place = np.full(n_features, -1)
    place[chosen] = np.arange(len(chosen))
    inside = (place[rows.features] >= 0) & use[rows.row_of]
    features, row_of = place[rows.features[inside]], rows.row_of[inside]
    importance = np.where(use, np.where(y == 1, 0.5 / positives, 0.5 / negatives), 0.0)
    # Adam on the full sample; x holds the chosen weights, those of the dense columns and the intercept.
    k = len(chosen)
    x = np.zeros(k + dense.shape[1] + 1)
    m, s = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        p = sigmoid(np.bincount(row_of, x[features], len(y)) + dense @ x[k:-1] + x[-1])
        error = importance * (p - y)
        grad = np.concatenate([np.bincount(features, error[row_of], k), dense.T @ error, [error.sum()]])
        grad[:-1] += penalty * x[:-1]
        m, s = 0.9 * m + 0.1 * grad, 0.99 * s + 0.01 * grad**2
        x -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(n_features)
    weights[chosen] = x[:k]
    return weights, x[k:-1], float(x[-1])
