"""Gradient-boosted trees for two classes, on histograms.

Features are cut into at most ``BINS`` bins by their quantiles.  Each tree is grown level by level: one pass
sums the loss's first and second derivatives per node, feature and bin, and every node takes the split
with the largest gain.  The finished trees lie in flat arrays, one row per tree, where node ``i`` has the
children ``2i + 1`` and ``2i + 2``, so prediction moves all rows down all trees with array lookups."""

from __future__ import annotations

import numpy as np

BINS = 64


class BoostedTrees:
    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 5.0, least_rows: int = 20):
        self.trees, self.depth, self.rate, self.ridge, self.least_rows = trees, depth, rate, ridge, least_rows

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(cuts, column, "right") for cuts, column in zip(self.cuts, rows.T)], axis=1)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        inner = 2**self.depth - 1
        self.feature = np.zeros((self.trees, inner), "i4")
        self.cut = np.full((self.trees, inner), np.inf)  # a node without a split sends all rows left
        self.value = np.zeros((self.trees, inner + 1))
        score = np.full(len(rows), self.start)
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = labels - chance, chance * (1 - chance)
            leaf = self._grow(tree, binned, slope, curve)
            sums = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
            self.value[tree] = self.rate * sums[0] / (sums[1] + self.ridge)
            score += self.value[tree][leaf]
        return self

    def _grow(self, tree: int, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        """Choose the tree's splits; returns each row's leaf."""
        node = np.zeros(len(binned), "i8")
        for level in range(self.depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            split = np.full((width, 2), -1)
            for feature in range(binned.shape[1]):
                place = node * BINS + binned[:, feature]
                g, h, n = (
                    np.bincount(place, weights, width * BINS).reshape(width, BINS).cumsum(axis=1) for weights in (slope, curve, None)
                )
                gain = g**2 / (h + self.ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.ridge) - g[:, -1:] ** 2 / (h[:, -1:] + self.ridge)
                gain[(n < self.least_rows) | (n[:, -1:] - n < self.least_rows)] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                split[better] = np.stack([np.full(width, feature), at], axis=1)[better]
            for i in np.flatnonzero(split[:, 0] >= 0):
                self.feature[tree, first + i], self.cut[tree, first + i] = split[i, 0], self.cuts[split[i, 0]][split[i, 1]]
            chosen = split[node]
            node = 2 * node + ((chosen[:, 0] >= 0) & (binned[np.arange(len(node)), chosen[:, 0]] > chosen[:, 1]))
        return node

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        at = np.arange(len(rows))[:, None]
        every = np.arange(self.trees)[None, :]
        node = np.zeros((len(rows), self.trees), "i8")
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[at, self.feature[every, node]] >= self.cut[every, node])
        score = self.start + self.value[every, node - (2**self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-score))
