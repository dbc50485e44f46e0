"""Logistic regression on sparse features, for training classifiers on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from quirework.llm.arrays import offsets_to_segment_ids, sigmoid
from quirework.llm.batches import flatten_list_array, to_list_array
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SPARSE_COLUMNS = "features array<bigint>, amounts array<float>"

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 8
RELATIVE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format with ``height`` rows."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseMatrix:
        columns, offsets = flatten_list_array(table["features"])
        return cls(
            table.num_rows,
            offsets_to_segment_ids(offsets),
            columns,
            flatten_list_array(table["amounts"])[0],
        )

    def to_lists(self) -> list[pa.Array]:
        """Convert to the two ``SPARSE_COLUMNS`` list arrays. Entries must be sorted by row."""
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1))
        return [
            to_list_array(self.columns, offsets),
            to_list_array(self.values.astype("f4"), offsets),
        ]

    def cells(self, selection: np.ndarray) -> SparseMatrix:
        return SparseMatrix(
            self.height,
            self.rows[selection],
            self.columns[selection],
            self.values[selection],
        )

    def with_column(self, column: int, values: np.ndarray) -> SparseMatrix:
        return SparseMatrix(
            self.height,
            np.concatenate([self.rows, np.arange(self.height)]),
            np.concatenate([self.columns, np.full(self.height, column)]),
            np.concatenate([self.values, values]),
        )


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, matrix: SparseMatrix) -> np.ndarray:
        terms = self.weights[matrix.columns] * matrix.values
        return np.bincount(matrix.rows, terms, matrix.height) + self.bias

    def probabilities(self, matrix: SparseMatrix) -> np.ndarray:
        return sigmoid(self.logits(matrix))


def fit_logistic(
    matrix: SparseMatrix,
    num_features: int,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
    prior_logit: float = 0.0,
) -> LinearModel:
    """Fit a model by minimising cross-entropy against ``targets``, which may be soft labels.

    ``l2_penalty`` shrinks the weights towards 0 and the bias towards ``prior_logit``, so the model
    is defined even for empty or single-class input. ``sample_weight`` scales each row's loss.
    """
    is_active = np.bincount(matrix.columns, minlength=num_features) > 0
    matrix = replace(matrix, columns=(np.cumsum(is_active) - 1)[matrix.columns])

    def build_model(params: np.ndarray) -> LinearModel:
        return LinearModel(params[:-1], params[-1] + prior_logit)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = build_model(params).logits(matrix)
        loss = np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
        errors = sample_weight * (sigmoid(logits) - targets)
        weight_gradient = np.bincount(
            matrix.columns, errors[matrix.rows] * matrix.values
        )
        gradient = np.append(weight_gradient, errors.sum()) + l2_penalty * params
        return loss + l2_penalty / 2 * params @ params, gradient

    fitted = build_model(_minimise_lbfgs(objective, np.zeros(is_active.sum() + 1)))
    weights = np.zeros(num_features)
    weights[is_active] = fitted.weights
    return LinearModel(weights, fitted.bias)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= RELATIVE_TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
