"""Gradient-boosted trees for a yes-or-no question over a bounded set of examples."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: a feature and a border per inner node, a value per leaf."""

    depth: int = 4
    rate: float = 0.2
    base: float = 0.0
    features: list[np.ndarray] = field(default_factory=list)
    borders: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, trees: int = 60) -> BoostedTrees:
        """Learn from a row of ``x`` per example and 0 or 1 in ``y``, by logistic loss."""
        edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
        bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)], 1)
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        score = np.full(len(y), self.base)
        cells = bins + BINS * np.arange(x.shape[1])
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            feature, border = np.zeros((2, (1 << self.depth) - 1))
            for level in range(self.depth):
                width = 1 << level
                flat = (node[:, None] * BINS * x.shape[1] + cells).ravel()
                size = width * BINS * x.shape[1]
                g, h = (np.bincount(flat, np.repeat(v, x.shape[1]), size).reshape(width, -1, BINS).cumsum(-1) for v in (slope, bend))
                whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1)
                best = gain[:, :, :-1].reshape(width, -1).argmax(1)
                own, at = best // (BINS - 1), best % (BINS - 1)
                feature[width - 1 : 2 * width - 1], border[width - 1 : 2 * width - 1] = own, edges[own, at]
                node = 2 * node + (bins[np.arange(len(y)), own[node]] > at[node])
            leaves = 1 << self.depth
            value = self.rate * np.bincount(node, slope, leaves) / (np.bincount(node, bend, leaves) + 1)
            score += value[node]
            self.features.append(feature.astype(np.int64))
            self.borders.append(border)
            self.values.append(value)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Logarithm of the odds of a yes for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, border, value in zip(self.features, self.borders, self.values, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > border[node])
            total += value[node - len(feature)]
        return total
