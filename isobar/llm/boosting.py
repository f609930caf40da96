"""Gradient-boosted trees with monotonic constraints, kept as flat arrays of nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """All trees' nodes, one row per tree. Node ``i`` has the children ``2i+1`` and ``2i+2``."""

    bias: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        trees = np.arange(len(self.value))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            right = rows[np.arange(len(rows))[:, None], self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.bias + self.value[trees, node].sum(1))))


def fit(
    rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64
) -> BoostedTrees:
    """Train on rows of features and labels of 0 or 1.

    ``monotone`` has, for each feature, 1 if a higher value may only raise the probability, -1 if it
    may only lower it, and 0 for neither. A split that would break this is not taken, and the values
    below it stay on their side of its middle.
    """
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], 1)
    inner = 2**depth - 1
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    shape = (trees, 2 * inner + 1)
    model = BoostedTrees(bias, depth, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape))
    margin = np.full(len(rows), bias)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(2 * inner + 1):
            inside = np.flatnonzero(node == at)
            low, high = bounds[at]
            model.value[tree, at] = rate * np.clip(gradient[inside].sum() / (weight[inside].sum() + 1), low, high)
            if at >= inner:
                continue
            best = _best_split(binned[inside], gradient[inside], weight[inside], cuts, monotone, low, high)
            bounds[2 * at + 1] = bounds[2 * at + 2] = (low, high)
            if best is None:  # all rows go left
                node[inside] = 2 * at + 1
                continue
            feature, cut, left, right = best
            model.feature[tree, at], model.threshold[tree, at] = feature, cuts[feature][cut]
            node[inside] = 2 * at + 1 + (binned[inside, feature] > cut)
            middle = (left + right) / 2
            if monotone[feature] > 0:
                bounds[2 * at + 1], bounds[2 * at + 2] = (low, middle), (middle, high)
            elif monotone[feature] < 0:
                bounds[2 * at + 1], bounds[2 * at + 2] = (middle, high), (low, middle)
        margin += model.value[tree, node]
    return model


def _best_split(binned, gradient, weight, cuts, monotone, low, high, least: float = 1.0):
    """Feature, cut and both sides' values of the split with the greatest gain, if one gains."""
    best, found = 1e-6, None
    total, mass = gradient.sum(), weight.sum()
    for feature, edges in enumerate(cuts):
        g = np.cumsum(np.bincount(binned[:, feature], gradient, len(edges) + 1))[:-1]
        h = np.cumsum(np.bincount(binned[:, feature], weight, len(edges) + 1))[:-1]
        left, right = np.clip(g / (h + 1), low, high), np.clip((total - g) / (mass - h + 1), low, high)
        gain = 2 * (g * left + (total - g) * right) - (h + 1) * left**2 - (mass - h + 1) * right**2 - total**2 / (mass + 1)
        allowed = (h >= least) & (mass - h >= least) & (monotone[feature] * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        if len(gain) and gain.max() > best:
            cut = int(gain.argmax())
            best, found = gain[cut], (feature, cut, left[cut], right[cut])
    return found
