"""Gradient-boosted trees for a yes/no label, with monotonic features.

The trainer takes a bounded sample in memory. The trees are complete binary trees
stored as flat numpy arrays, so a batch of rows is scored with a few array steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    feature: np.ndarray  # (trees, inner nodes): the feature a node compares
    threshold: np.ndarray  # (trees, inner nodes): rows above it go right
    value: np.ndarray  # (trees, leaves): what a leaf adds to the log-odds
    base: float


def score(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of features."""
    count, inner = trees.feature.shape
    node = np.zeros((len(rows), count), dtype=np.int64)
    every, row = np.arange(count), np.arange(len(rows))[:, None]
    while inner and node.size and node[0, 0] < inner:
        above = rows[row, trees.feature[every, node]] > trees.threshold[every, node]
        node = 2 * node + 1 + above
    total = trees.base + trees.value[every, node - inner].sum(axis=1)
    return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, weights: np.ndarray | None = None,
        trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48, penalty: float = 5.0) -> Trees:
    """Fit trees by Newton steps on the logistic loss.

    ``monotone`` has +1, -1 or 0 for each feature: the score never falls, never
    rises, or is free as that feature grows. A row counts as often as its weight says,
    once by default. With no rows, or one label only, the model returns that constant.
    """
    weights = np.ones(len(labels)) if weights is None else weights
    inner = 2**depth - 1
    mean = (labels @ weights + 1) / (weights.sum() + 2)
    base = float(np.log(mean / (1 - mean)))
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    model = Trees(feature, threshold, value, base)
    if not len(rows) or labels.min() == labels.max():
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)])
    margin = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = weights * (labels - chance), weights * chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        limits = {0: (-np.inf, np.inf)}
        for here in range(inner):
            low, high = limits[here]
            mine = np.flatnonzero(node == here)
            best = _best_split(binned[:, mine], slope[mine], curve[mine], monotone, bins, penalty, low, high)
            middle = None
            if best:
                column, cut, left, right = best
                feature[tree, here], threshold[tree, here] = column, cuts[column][cut]
                middle = (left + right) / 2
            down = binned[feature[tree, here], mine] > cut if best else np.zeros(len(mine), dtype=bool)
            node[mine] = 2 * here + 1 + down
            sign = monotone[feature[tree, here]] if best else 0
            limits[2 * here + 1] = (low, middle) if sign > 0 else (middle, high) if sign < 0 else (low, high)
            limits[2 * here + 2] = (middle, high) if sign > 0 else (low, middle) if sign < 0 else (low, high)
        for leaf in range(inner + 1):
            mine = node == leaf + inner
            step = slope[mine].sum() / (curve[mine].sum() + penalty)
            value[tree, leaf] = rate * np.clip(step, *limits[leaf + inner])
        margin += value[tree, node - inner]
    return model


def _best_split(binned, slope, curve, monotone, bins, penalty, low, high):
    """(feature, cut, left step, right step) with the largest gain, or None."""
    best, found = 1e-6, None
    total, weight = slope.sum(), curve.sum()
    step = np.clip(total / (weight + penalty), low, high)
    whole = total * step - (weight + penalty) * step**2 / 2
    for column, codes in enumerate(binned):
        left_g = np.cumsum(np.bincount(codes, slope, bins + 1))[:-1]
        left_h = np.cumsum(np.bincount(codes, curve, bins + 1))[:-1]
        right_g, right_h = total - left_g, weight - left_h
        left = np.clip(left_g / (left_h + penalty), low, high)
        right = np.clip(right_g / (right_h + penalty), low, high)
        gain = (left_g * left - (left_h + penalty) * left**2 / 2
                + right_g * right - (right_h + penalty) * right**2 / 2 - whole)
        gain[(monotone[column] * (right - left) < 0) | (left_h < 1e-3) | (right_h < 1e-3)] = -np.inf
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (column, cut, left[cut], right[cut])
    return found
