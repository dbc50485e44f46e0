"""Gradient-boosted decision trees that are fitted on a sample and applied as a SQL expression.

Training uses logistic loss with second-order split gains and leaf values (Friedman, "Greedy
Function Approximation", 2001; Chen and Guestrin, 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

from quirework.llm.arrays import sigmoid

THRESHOLDS_PER_FEATURE = 64
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Split:
    """Tree node that routes rows with ``feature <= threshold`` to ``low``. Leaves are floats."""

    feature: str
    threshold: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        feature_names: Sequence[str],
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 30,
        max_depth: int = 3,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit the ensemble on ``features``, with one row per label and one column per feature.

        With no training rows, the model predicts a constant probability of 1/4.
        """
        quantiles = np.linspace(0, 1, THRESHOLDS_PER_FEATURE)
        ensemble = [
            float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5)))
        ]
        if not len(labels):
            return cls(tuple(ensemble))
        bin_edges = [
            np.unique(np.quantile(values, quantiles, method="lower"))
            for values in features.T
        ]
        bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, features.T)
        ]
        logits = np.full(len(labels), ensemble[0])

        def grow_tree(rows: np.ndarray, remaining_depth: int) -> Split | float:
            predicted = sigmoid(logits[rows])
            residuals = labels[rows] - predicted
            hessians = predicted * (1 - predicted)
            if remaining_depth:
                gains = [
                    _compute_split_gains(binned[rows], residuals, hessians)
                    for binned in bins
                ]
                best_feature = int(np.argmax([gain.max() for gain in gains]))
                best_bin = int(gains[best_feature].argmax())
                if gains[best_feature][best_bin] > MIN_GAIN:
                    low_mask = bins[best_feature][rows] <= best_bin
                    children = [
                        grow_tree(rows[mask], remaining_depth - 1)
                        for mask in (low_mask, ~low_mask)
                    ]
                    return Split(
                        feature_names[best_feature],
                        float(bin_edges[best_feature][best_bin]),
                        *children,
                    )
            leaf_value = float(
                learning_rate * residuals.sum() / (hessians.sum() + LEAF_L2_PENALTY)
            )
            logits[rows] += leaf_value
            return leaf_value

        ensemble += [
            grow_tree(np.arange(len(labels)), max_depth) for _ in range(num_trees)
        ]
        return cls(tuple(ensemble))

    def probability(self) -> Column:
        """Return the positive-class probability, reading features from same-named columns."""
        return 1 / (1 + exp(-expr(" + ".join(map(_tree_to_sql, self.trees)))))


def _compute_split_gains(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Compute the loss reduction from splitting after each bin."""
    cum_residuals, cum_hessians = (
        np.cumsum(np.bincount(bins, weights)) for weights in (residuals, hessians)
    )
    low_score = cum_residuals**2 / (cum_hessians + LEAF_L2_PENALTY)
    high_score = (cum_residuals[-1] - cum_residuals) ** 2 / (
        cum_hessians[-1] - cum_hessians + LEAF_L2_PENALTY
    )
    return low_score + high_score - low_score[-1]


def _tree_to_sql(tree: Split | float) -> str:
    if isinstance(tree, Split):
        condition = f"`{tree.feature}` <= {tree.threshold!r}D"
        return f"IF({condition}, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"
    return f"({tree!r}D)"
