"""Gradient-boosted trees for yes-or-no labels, kept as flat numpy arrays.

All trees are complete binary trees of one depth.  The children of node n are
2n + 1 and 2n + 2, so a level of all rows is walked with two array look-ups.  A node that is not
split sends every row left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class BoostedTrees:
    """feature and threshold: [tree, inner node]; value: [tree, leaf]."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        at, total = np.arange(len(rows)), np.full(len(rows), self.base)
        depth = self.value.shape[1].bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return logistic(total)


def fit(
    rows: np.ndarray, target: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3,
    rate: float = 0.2, bins: int = 32, penalty: float = 5.0,
) -> BoostedTrees:
    """Fit with the logistic loss.

    monotonic holds +1, -1 or 0 for each feature: the probability never falls, never rises, or may do
    either as that feature grows.  A split that would break this is not taken, and both sides then stay
    on their side of its midpoint.  Without rows of both labels the result is constant.
    """
    n, width = rows.shape
    share = np.clip((target.sum() + 0.5) / (n + 1), 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
    model = BoostedTrees(
        np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base
    )
    if not n or target.min() == target.max():
        return model
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)])
    total = np.full(n, base)
    for t in range(trees):
        p = logistic(total)
        slope, curve = target - p, p * (1 - p)
        members, bounds = {0: np.arange(n)}, {0: (-np.inf, np.inf)}
        for node in range(2 * inner + 1):
            own, (low, high) = members[node], bounds[node]
            leaf = lambda g, h: np.clip(rate * g / (h + penalty), low, high)
            if node >= inner:
                model.value[t, node - inner] = step = leaf(slope[own].sum(), curve[own].sum())
                total[own] += step
                continue
            best = (1e-6, 0, 0, 0.0, 0.0)
            for f in range(width):
                size = len(cuts[f]) + 1
                g = np.cumsum(np.bincount(binned[f, own], slope[own], size))
                h = np.cumsum(np.bincount(binned[f, own], curve[own], size))
                left, right = leaf(g[:-1], h[:-1]), leaf(g[-1] - g[:-1], h[-1] - h[:-1])
                gain = g[:-1] ** 2 / (h[:-1] + penalty) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + penalty)
                gain = np.where(monotonic[f] * (right - left) < 0, -np.inf, gain - g[-1] ** 2 / (h[-1] + penalty))
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, k, left[k], right[k])
            gain, f, k, left, right = best
            goes_right = np.zeros(len(own), bool)
            bounds[2 * node + 1] = bounds[2 * node + 2] = (low, high)
            if gain > 1e-6:
                model.feature[t, node], model.threshold[t, node] = f, cuts[f][k]
                goes_right = binned[f, own] > k
                middle = (left + right) / 2
                if monotonic[f] > 0:
                    bounds[2 * node + 1], bounds[2 * node + 2] = (low, middle), (middle, high)
                elif monotonic[f] < 0:
                    bounds[2 * node + 1], bounds[2 * node + 2] = (middle, high), (low, middle)
            members[2 * node + 1], members[2 * node + 2] = own[~goes_right], own[goes_right]
    return model
