"""Gradient-boosted trees over binned features, held as flat arrays.

Training works on a bounded sample in memory; scoring walks all rows down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: node i has the children 2i + 1 and 2i + 2.

    ``feature`` and ``limit`` (trees x inner nodes) send a row to the right
    when its feature exceeds the limit; ``leaf`` (trees x leaves) has what a
    tree adds to the log-odds.
    """

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        odds, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4,
                      rate: float = 0.15, bins: int = 64, least: float = 5.0) -> BoostedTrees:
    """Trees that lower the logistic loss of ``y`` (0 or 1), split on feature histograms.

    Without rows the probability is one half everywhere; with one label only
    it is that label's smoothed share.
    """
    n, width = x.shape
    inner = 2 ** depth - 1
    start = float(np.log((y.sum() + .5) / (n - y.sum() + .5)))
    feature = np.zeros((trees, inner), np.int64)
    limit = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return BoostedTrees(start, feature[:0], limit[:0], leaf[:0])
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # by feature, ascending
    binned = np.stack([np.searchsorted(edges[j], x[:, j]) for j in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    odds = np.full(n, start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, np.maximum(p * (1 - p), 1e-9)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            at = (cells + (node - first)[:, None] * width * bins).ravel()
            sums = [np.bincount(at, np.repeat(v, width), nodes * width * bins)
                    .reshape(nodes, width, bins).cumsum(axis=2) for v in (slope, curve)]
            (gl, hl), (g, h) = sums, [s[:, :1, -1:] for s in sums]
            gain = gl ** 2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g ** 2 / (h + 1)
            gain[(hl < least) | (h - hl < least)] = 0
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            useful = gain[np.arange(nodes), best] > 1e-6
            feature[tree, first:first + nodes] = f
            limit[tree, first:first + nodes] = np.where(useful, edges[f, b], np.inf)
            own = node - first
            right = (binned[np.arange(n), f[own]] > b[own]) & useful[own]
            node = 2 * node + 1 + right
        at = node - inner
        g, h = (np.bincount(at, v, inner + 1) for v in (slope, curve))
        leaf[tree] = rate * g / (h + 1)
        odds += leaf[tree][at]
    return BoostedTrees(start, feature, limit, leaf)
