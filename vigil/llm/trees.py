"""Gradient-boosted regression trees for yes-or-no labels, in NumPy.

All trees have the same depth and are stored as complete binary trees, so a whole
batch of rows descends a level with a few array operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Forest:
    base: float
    feature: np.ndarray    # tree x inner node
    threshold: np.ndarray  # tree x inner node; rows above it go right
    leaf: np.ndarray       # tree x leaf

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int32)
            while len(x) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            out += leaf[at - inner]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3,
        penalty: float = 2.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss with second-order leaf values."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], 1)
    n, width = x.shape
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    score = np.full(n, np.log(share / (1 - share)))
    base, features, thresholds, leaves = score[0], [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at, feature, threshold = np.zeros(n, int), np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((at - first)[:, None] * width + np.arange(width)) * BINS + bins
            sums = [np.bincount(cell.ravel(), np.repeat(v, width), nodes * width * BINS)
                    .reshape(nodes, width, BINS).cumsum(2) for v in (slope, curve)]
            left, whole = [s[:, :, :-1] for s in sums], [s[:, :, -1:] for s in sums]
            gain = (left[0] ** 2 / (left[1] + penalty) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + penalty)
                    - whole[0] ** 2 / (whole[1] + penalty)).reshape(nodes, -1)
            best = gain.argmax(1)
            for k, b in enumerate(best):
                f, edge = divmod(int(b), BINS - 1)
                if gain[k, b] > 1e-6 and edge < len(edges[f]):
                    feature[first + k], threshold[first + k] = f, edges[f][edge]
            at = 2 * at + 1 + (x[np.arange(n), feature[at]] > threshold[at])
        leaf = at - (2 ** depth - 1)
        value = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, curve, 2 ** depth) + penalty)
        score += value[leaf]
        features.append(feature), thresholds.append(threshold), leaves.append(value)
    return Forest(base, np.array(features), np.array(thresholds), np.array(leaves))
