"""Gradient-boosted regression trees for binary labels, small enough to travel with a task."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth over quantile cuts, fitted to the gradient of the logistic loss."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3, cuts: int = 16):
        self.trees, self.depth, self.rate, self.cuts = trees, depth, rate, cuts
        self.start, self.forest = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        splits = [(f, c) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.cuts)))[:-1]]
        above = np.array([x[:, f] > c for f, c in splits], np.float64)
        score = np.full(len(y), self.start)
        for _ in range(self.trees if splits else 0):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            node, tree = np.zeros(len(y), np.int64), []
            for _ in range(self.depth):
                chosen = np.zeros(node.max() + 1, np.int64)
                for k in range(len(chosen)):
                    at = node == k
                    g, h = slope * at, curve * at
                    right, weight = above @ g, above @ h
                    gain = right ** 2 / (weight + 1) + (g.sum() - right) ** 2 / (h.sum() - weight + 1)
                    chosen[k] = int(np.argmax(gain))
                tree.append([splits[c] for c in chosen])
                node = node * 2 + above[chosen[node], np.arange(len(y))].astype(np.int64)
                node = np.minimum(node, 2 ** len(tree) - 1)
                # every level has all its nodes, also those without rows
                tree[-1] += [splits[0]] * (2 ** (len(tree) - 1) - len(tree[-1]))
            size = 2 ** self.depth
            leaf = np.bincount(node, slope, size) / (np.bincount(node, curve, size) + 1) * self.rate
            self.forest.append((tree, leaf))
            score += leaf[node]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(x), self.start)
        for tree, leaf in self.forest:
            node = np.zeros(len(x), np.int64)
            for level in tree:
                feature, cut = np.array(level).T
                node = node * 2 + (x[np.arange(len(x)), feature.astype(np.int64)[node]] > cut[node])
            score += leaf[node]
        return 1 / (1 + np.exp(-score))
