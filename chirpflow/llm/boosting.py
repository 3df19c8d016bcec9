"""Small gradient-boosted trees for yes-or-no questions, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Full binary trees of one depth, kept as arrays so that all trees are walked at once."""

    def __init__(self, start: float, features: np.ndarray, cuts: np.ndarray, leaves: np.ndarray):
        self.start, self.features, self.cuts, self.leaves = start, features, cuts, leaves

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3, bins: int = 16, least: float = 1.0) -> BoostedTrees:
        """Newton steps on the logistic loss; a feature may be cut at up to ``bins`` quantiles of its values.

        All answers to "is the feature above the cut" are one matrix, so that
        a product with the slopes weighs every cut of a whole level at once.
        """
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1], method="lower")) for c in x.T]
        feature = np.repeat(np.arange(len(edges)), [len(e) for e in edges])
        cut = np.concatenate(edges).astype(np.float32)
        above = (x[:, feature] > cut).astype(np.float32)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        start, nodes = float(np.log(share / (1 - share))), (1 << depth) - 1
        score = np.full(len(y), start)
        features, cuts = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf, np.float32)
        leaves = np.zeros((trees, nodes + 1))
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend, at = y - p, np.maximum(p * (1 - p), 1e-6), np.zeros(len(y), np.int64)
            for level in range(depth):
                width = 1 << level
                mine = (at[:, None] == np.arange(width)).astype(np.float32)
                g, h = above.T @ (mine * slope[:, None].astype(np.float32)), above.T @ (mine * bend[:, None].astype(np.float32))
                all_g, all_h = slope @ mine, bend @ mine
                gain = np.where((h > least) & (all_h - h > least), g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1), -1)
                best = gain.argmax(0)
                split = gain[best, np.arange(width)] > all_g**2 / (all_h + 1)
                features[t, width - 1:2 * width - 1] = feature[best]
                cuts[t, width - 1:2 * width - 1] = np.where(split, cut[best], np.inf)
                at = 2 * at + (above[np.arange(len(y)), best[at]] * split[at]).astype(np.int64)
            leaves[t] = rate * np.bincount(at, slope, nodes + 1) / (np.bincount(at, bend, nodes + 1) + 1)
            score += leaves[t][at]
        return cls(start, features, cuts, leaves)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees, nodes = self.features.shape
        at, every, rows = np.zeros((len(x), trees), np.int64), np.arange(trees), np.arange(len(x))[:, None]
        for _ in range((nodes + 1).bit_length() - 1):
            at = 2 * at + 1 + (x[rows, self.features[every, at]] > self.cuts[every, at])
        return self.start + self.leaves[every, at - nodes].sum(1)
