"""Lasso logistic regression for training sets that fit in memory."""

import numpy as np

from waypost.llm.arrays import is_run_start


class SparseIndicators:
    """A sparse binary matrix in coordinate (COO) format, with ones at the given row and column indices."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]):
        order = np.argsort(rows, kind="stable")
        self._rows = rows[order]
        self._columns = columns[order]
        self.shape = shape
        self._firsts = np.flatnonzero(is_run_start(self._rows))

    def transpose(self) -> "SparseIndicators":
        return SparseIndicators(self._columns, self._rows, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        product[self._rows[self._firsts]] = np.add.reduceat(
            dense.T.take(self._columns, 1), self._firsts, 1
        ).T
        return product


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_lasso(
    features, class_counts: np.ndarray, penalty: float, num_steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (features x classes) and intercepts that minimise mean log loss plus `penalty` times the L1 norm.

    `features` is a dense or sparse binary matrix. `class_counts` holds the number of observations per
    row and class. The solver is accelerated proximal gradient descent (FISTA), with per-feature step
    sizes from a diagonal bound on the curvature, so the weights of rare features converge quickly.
    """
    targets = (class_counts / class_counts.sum()).astype(np.float32)
    sample_weights = targets.sum(axis=1, keepdims=True)
    features_t = features.transpose()
    curvature = (
        sample_weights
        * (features @ np.ones((features.shape[1], 1), np.float32) + 1)
        / 2
    )
    step_sizes = 1 / np.maximum(
        np.vstack([features_t @ curvature, curvature.sum(axis=0)]), 1e-12
    )
    shrinkage = penalty * step_sizes
    shrinkage[-1] = 0

    # The last row holds the intercepts.
    coefs = lookahead = np.zeros((features.shape[1] + 1, targets.shape[1]), np.float32)
    for step in range(num_steps):
        residuals = (
            softmax(features @ lookahead[:-1] + lookahead[-1]) * sample_weights
            - targets
        )
        updated = lookahead - step_sizes * np.vstack(
            [features_t @ residuals, residuals.sum(axis=0)]
        )
        prev_coefs = coefs
        coefs = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = coefs + step / (step + 3) * (coefs - prev_coefs)
    return coefs[:-1].astype(float), coefs[-1].astype(float)
