"""Gradient-boosted trees for two classes, with monotonic constraints, as flat numpy node arrays.

All trees are full binary trees of one depth: the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``, so a
batch of rows walks down all levels with array operations alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # goes right if above
    value: np.ndarray  # trees x leaves


def score(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Log odds of the positive class for each row of features."""
    total, each = np.full(len(rows), trees.base), np.arange(len(rows))
    inner = trees.feature.shape[1]
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value, strict=True):
        node = np.zeros(len(rows), np.int64)
        while len(rows) and node[0] < inner:
            node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
        total += value[node - inner]
    return total


def fit(rows: np.ndarray, labels: np.ndarray, rising: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Boosts logistic loss on ``labels`` (0 or 1). rising: per feature 1 or -1 if the score may only rise or fall with it, else 0."""
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    scores = np.full(len(rows), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            here = np.flatnonzero(node == i)
            low, high = bounds[i]
            best, middle, right = _best_split(binned[here], slope[here], curve[here], cuts, rising, low, high)
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if best is not None:
                feature, cut = best
                model.feature[t, i], model.threshold[t, i] = feature, cuts[feature][cut]
                right = binned[here, feature] > cut
                if rising[feature]:
                    below, above = ((low, middle), (middle, high))[:: rising[feature]]
                    bounds[2 * i + 1], bounds[2 * i + 2] = below, above
            node[here] = 2 * i + 1 + right
        for leaf in range(inner, 2 * inner + 1):
            here = node == leaf
            value = slope[here].sum() / (curve[here].sum() + 1.0)
            model.value[t, leaf - inner] = rate * np.clip(value, *bounds[leaf])
        scores += model.value[t, node - inner]
    return model


def _best_split(binned, slope, curve, cuts, rising, low, high):
    """The feature and cut with the largest gain that keeps to the constraints, and the middle of both sides' values."""
    best, most, middle = None, 1e-6, 0.0
    total, weight = slope.sum(), curve.sum()
    for f, cut in enumerate(cuts):
        if not len(cut) or len(slope) < 2:
            continue
        left = np.cumsum(np.bincount(binned[:, f], slope, len(cut) + 1))[:-1]
        left_weight = np.cumsum(np.bincount(binned[:, f], curve, len(cut) + 1))[:-1]
        right, right_weight = total - left, weight - left_weight
        a, b = np.clip(left / (left_weight + 1), low, high), np.clip(right / (right_weight + 1), low, high)
        gain = left**2 / (left_weight + 1) + right**2 / (right_weight + 1) - total**2 / (weight + 1)
        gain[(rising[f] * (b - a) < 0) | (np.minimum(left_weight, right_weight) < 1e-3)] = 0
        k = int(gain.argmax())
        if gain[k] > most:
            best, most, middle = (f, k), gain[k], (a[k] + b[k]) / 2
    return best, middle, np.zeros(len(slope), bool)
