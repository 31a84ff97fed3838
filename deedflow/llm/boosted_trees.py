"""Gradient-boosted trees in numpy: fitted on a bounded sample, scored as flat arrays.

All trees are complete and of one depth, so a forest is three arrays and a row
is scored by moving from node ``i`` to ``2i + 1`` or ``2i + 2``, for all rows
and trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Inner nodes' features and thresholds, leaves' values; one row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        node = np.zeros((len(x), len(self.feature)), np.int64)
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        inner = self.feature.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.start - self.value[trees, node - inner].sum(axis=1)))


def fit(x: np.ndarray, y: np.ndarray, monotonic: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 64, least_weight: float = 2.0, smoothing: float = 1.0) -> Forest:
    """Fit trees on logistic loss; ``monotonic`` has -1, 0 or 1 for each column of ``x``.

    With -1 the probability never rises as the feature grows: a split that
    would make it rise is not taken, and both sides stay within the middle of
    the two values that it gave, so that later splits can't undo it.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    raw, inner = np.full(len(y), start), 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)  # a node that isn't split sends all rows left
    value = np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, weight = y - p, p * (1 - p)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for at in range(inner):
            low, high = bounds[at]
            rows = np.flatnonzero(node == at)
            bounds[2 * at + 1] = bounds[2 * at + 2] = low, high
            best = (1e-6, None)
            total, mass = slope[rows].sum(), weight[rows].sum()
            for f, edges in enumerate(cuts):
                if not len(edges) or not len(rows):
                    continue
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(edges) + 1))[:-1]
                h = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(edges) + 1))[:-1]
                left = np.clip(g / (h + smoothing), low, high)
                right = np.clip((total - g) / (mass - h + smoothing), low, high)
                gain = g**2 / (h + smoothing) + (total - g) ** 2 / (mass - h + smoothing) - total**2 / (mass + smoothing)
                gain[(h < least_weight) | (mass - h < least_weight) | (monotonic[f] * (right - left) < 0)] = 0
                cut = int(np.argmax(gain))
                if gain[cut] > best[0]:
                    best = (gain[cut], (f, cut, left[cut], right[cut]))
            if best[1]:
                f, cut, left, right = best[1]
                feature[tree, at], threshold[tree, at] = f, cuts[f][cut]
                middle = (left + right) / 2
                if monotonic[f] > 0:
                    bounds[2 * at + 1], bounds[2 * at + 2] = (low, middle), (middle, high)
                elif monotonic[f] < 0:
                    bounds[2 * at + 1], bounds[2 * at + 2] = (middle, high), (low, middle)
                node[rows] = 2 * at + 1 + (binned[rows, f] > cut)
            else:
                node[rows] = 2 * at + 1
        for leaf in range(inner + 1):
            rows = node == inner + leaf
            step = slope[rows].sum() / (weight[rows].sum() + smoothing)
            value[tree, leaf] = rate * np.clip(step, *bounds[inner + leaf])
        raw += value[tree, node - inner]
    return Forest(feature, threshold, value, start)
