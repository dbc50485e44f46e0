"""Plans which chunk lengths to pack into each sequence, using only the length histogram.

A pattern is up to three lengths that fill a sequence exactly. Non-negative least squares finds
the repeat count for each pattern that best reproduces the histogram (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). The counts are rounded, and the
remaining chunks are packed with best-fit decreasing. The cost depends on the sequence capacity,
not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

PRICING_STEPS = 25
DESCENT_STEPS = 150


class SequenceLayout(NamedTuple):
    """A layout of ordered ``(length, copies)`` runs, shared by ``repeats`` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[SequenceLayout]:
    """Plan exactly ``histogram[n]`` slots of each length ``n``; the last index is the capacity."""
    layouts, remaining = _round_repeats(*fit_patterns(histogram), histogram)
    return layouts + pack_best_fit_decreasing(remaining)


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns as zero-padded rows of three lengths, and their least-squares repeat counts.

    Column generation avoids building the full pattern matrix: patterns are priced against the
    current residual, the most promising join a working set, and the problem is solved on that set.
    """
    # Weight all lengths equally in the loss, and ignore empty slots (length 0).
    weights = np.arange(len(histogram)) > 0
    rng = np.random.default_rng(0)
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(PRICING_STEPS):
        residual = weights * (
            histogram - _count_slots_by_length(patterns, repeats, len(histogram))
        )
        candidates = _find_improving_patterns(residual, histogram > 0, rng)
        patterns, unique_idx = np.unique(
            np.concatenate([patterns, candidates]), axis=0, return_index=True
        )
        repeats = _run_projected_descent(
            patterns,
            np.pad(repeats, (0, len(candidates)))[unique_idx],
            histogram,
            weights,
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def _count_slots_by_length(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), num_bins)


def _find_improving_patterns(
    residual: np.ndarray, is_present: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Propose a pair and a triple for each observed length, keeping those that reduce the loss.

    Gains are jittered so that lengths do not all pair with the same highest-residual length.
    """
    capacity = len(residual) - 1
    prices = np.where(is_present, residual, -np.inf)
    prices[0] = 0
    candidates = []
    for length in np.flatnonzero(is_present).tolist():
        free_space = capacity - length
        gains = (
            prices[length]
            + prices[: free_space // 2 + 1]
            + prices[free_space::-1][: free_space // 2 + 1]
        )
        best = int(np.argmax(gains * rng.uniform(0.2, 1, len(gains))))
        candidates += [
            (length, other, free_space - other)
            for other in {0, best}
            if gains[other] > 0
        ]
    return np.sort(np.array(candidates, np.int64).reshape(-1, 3), axis=1)


def _run_projected_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent with a stable step size for each pattern."""
    first, second, third = patterns.T.copy()
    slot_counts = weights * _count_slots_by_length(
        patterns, np.ones(len(patterns)), len(histogram)
    )
    step_sizes = 1 / slot_counts[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(DESCENT_STEPS):
        residual = weights * (
            histogram - _count_slots_by_length(patterns, lookahead, len(histogram))
        )
        updated = np.maximum(
            lookahead
            + step_sizes * (residual[first] + residual[second] + residual[third]),
            0,
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[SequenceLayout], list[int]]:
    """Round repeats, capped by the available chunks; return layouts and the leftover histogram."""
    remaining, layouts = histogram.tolist(), []
    for idx in np.argsort(-repeats, kind="stable"):
        runs = tuple(
            Counter(length for length in patterns[idx].tolist()[::-1] if length).items()
        )
        count = min(
            round(repeats[idx]),
            *(remaining[length] // copies for length, copies in runs),
        )
        if count:
            layouts.append(SequenceLayout(runs, count))
            for length, copies in runs:
                remaining[length] -= count * copies
    return layouts, remaining


def pack_best_fit_decreasing(histogram: list[int]) -> list[SequenceLayout]:
    """Pack chunks longest first, each into the fullest sequence that can hold it.

    Sequences with identical layouts are processed together, so counts can be arbitrarily large.
    """
    capacity = len(histogram) - 1
    bins: list[tuple[int, SequenceLayout]] = [
        (capacity, SequenceLayout((), sum(histogram)))
    ]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, (runs, repeats) = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    SequenceLayout((*runs, (length, copies)), num_filled),
                ),
            )
            if num_filled < repeats:
                insort(bins, (free_space, SequenceLayout(runs, repeats - num_filled)))
            remaining -= copies * num_filled
    return [layout for _, layout in bins if layout.runs]
