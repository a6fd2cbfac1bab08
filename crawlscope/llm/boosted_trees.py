"""Histogram gradient-boosted trees for binary labels, stored as flat arrays.

Every tree is complete to the same depth: the children of node ``i`` are
``2i + 1`` and ``2i + 2``.  All rows then walk down a tree together, one
NumPy step per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """``feature`` and ``threshold`` are (trees, inner nodes); ``leaf`` is (trees, leaves)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (len(leaf) - 1)]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
    ridge: float = 1.0, least: float = 2.0,
) -> Trees:
    """Fit log-loss trees on quantile-binned features; ``least`` is the smallest hessian sum of a leaf.

    With no rows, or one label only, the trees return that constant rate.
    """
    inner, leaves = 2**depth - 1, 2**depth
    rate_1 = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate_1 / (1 - rate_1)))
    features = x.shape[1]
    if not len(y) or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], "left") for f in range(features)], axis=1)
    flat = binned + np.arange(features) * bins
    score = np.full(len(y), base)
    made = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = ((node - first)[:, None] * (features * bins) + flat).ravel()
            shape = (width, features, bins)
            g = np.bincount(place, np.repeat(gradient, features), width * features * bins).reshape(shape).cumsum(2)
            h = np.bincount(place, np.repeat(hessian, features), width * features * bins).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(width, -1).max(1) > 1e-9):
                f, b = divmod(int(best[k]), bins)
                if b < len(cuts[f]):
                    feature[first + k], threshold[first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        at = node - inner
        leaf = rate * np.bincount(at, gradient, leaves) / (np.bincount(at, hessian, leaves) + ridge)
        score += leaf[at]
        made.append((feature, threshold, leaf))
    return Trees(base, *(np.stack(part) for part in zip(*made)))
