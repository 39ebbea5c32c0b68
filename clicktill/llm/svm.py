"""Linear support vector machines over sparse rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from clicktill.llm.arrays import lengths_to_offsets

_MAX_PASSES = 40
_TOLERANCE = 0.05


class SparseRows(NamedTuple):
    """A CSR matrix of row ``offsets``, column indices (``features``) and ``values``; no empty rows."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.features) * self.values, self.offsets[:-1]
        )

    def where(self, row_mask: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)
        entry_mask = np.repeat(row_mask, lengths)
        return type(self)(
            lengths_to_offsets(lengths[row_mask]),
            self.features[entry_mask],
            self.values[entry_mask],
        )


def fit(
    rows: SparseRows, labels: Sequence[int], num_features: int, cost: float
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Rows must be L2-normalised. ``labels`` are 1 or -1, and ``cost`` is the soft-margin penalty C.
    """
    splits = rows.offsets[1:-1]
    features = np.split(rows.features.astype(np.intp), splits)
    values = np.split(rows.values, splits)
    weights = np.zeros(num_features)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_step = 0.0
        for row in rng.permutation(len(labels)).tolist():
            margin = labels[row] * float(weights[features[row]] @ values[row])
            step = min(max(duals[row] + 1 - margin, 0.0), cost) - duals[row]
            if step:
                duals[row] += step
                weights[features[row]] += step * labels[row] * values[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def predict_one_vs_one(
    rows: SparseRows, pairwise_weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class with the most votes and its minimum margin, which also breaks ties.

    ``pairwise_weights`` holds one weight vector per pair of classes, in ``combinations`` order.
    """
    shape = num_classes, len(rows.offsets) - 1
    votes = np.zeros(shape)
    min_margins = np.full(shape, np.inf)
    for pair, weights in zip(combinations(range(num_classes), 2), pairwise_weights):
        margins = rows.dot(weights)
        for class_id, margin in zip(pair, (margins, -margins)):
            votes[class_id] += margin > 0
            min_margins[class_id] = np.minimum(min_margins[class_id], margin)
    candidate_margins = np.where(votes == votes.max(axis=0), min_margins, -np.inf)
    return candidate_margins.argmax(axis=0), candidate_margins.max(axis=0)
