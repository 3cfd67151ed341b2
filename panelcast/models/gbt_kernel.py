"""Boosted regression trees in NumPy, grown from histograms level by level
(Chen and Guestrin, 2016).

Inputs are numbers cut into bins, and one category per row whose indicators
can be split on.  A histogram is a sum over rows, so histograms of several
tasks add up to that of all rows.  Which rows and columns a tree takes follows
from the seed, the tree's number and the rows' keys, not from their order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from panelcast.models.lstm_kernel import mix64

BINS = 256
#: Added to the row count of a leaf, which shrinks leaves of few rows.
SHRINKAGE = 1.0
_LEAST_GAIN = 1e-6


@dataclass(frozen=True)
class Forest:
    """Complete trees as arrays, one row per tree, nodes level by level.

    ``split`` names a node's input, or inputs + category for an indicator; rows
    at or above ``threshold`` go right.
    """

    base: float
    split: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray, category: np.ndarray) -> np.ndarray:
        """Predictions for rows of inputs ``x`` and their categories (-1: none)."""
        inner, inputs, rows = self.split.shape[1], x.shape[1], np.arange(len(x))
        total = np.full(len(x), self.base)
        for split, threshold, leaf in zip(self.split, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                column = split[node]
                value = np.where(column < inputs, x[rows, np.minimum(column, inputs - 1)],
                                 column - inputs == category)
                node = 2 * node + 1 + (value >= threshold[node])
            total += leaf[node - inner]
        return total


@dataclass(frozen=True)
class Growth:
    """Settings of a forest."""

    trees: int
    depth: int
    rate: float
    row_share: float
    column_share: float
    least_rows: int
    seed: int


def _chosen(keys: np.ndarray, tree: int, settings: Growth) -> np.ndarray:
    """1 for the rows that a tree is grown on, 0 for others."""
    salt = mix64(np.array([settings.seed << 32 | tree], np.uint64))
    return (mix64(keys.astype(np.uint64) ^ salt) >> np.uint64(11)) < settings.row_share * 2.0 ** 53


def _gains(left: np.ndarray, total: np.ndarray, least_rows: int) -> np.ndarray:
    """Gain of splits, from sum (first) and count (second) of the rows on the left and of all."""
    right = total - left

    def score(part: np.ndarray) -> np.ndarray:
        return part[0] ** 2 / (part[1] + SHRINKAGE)

    fits = (left[1] >= max(least_rows, 1)) & (right[1] >= max(least_rows, 1))
    return np.where(fits, score(left) + score(right) - score(total), 0.0)


def grow(x: np.ndarray, category: np.ndarray, target: np.ndarray, keys: np.ndarray, width: int,
         cuts: list[np.ndarray], settings: Growth,
         add: Callable[[np.ndarray], np.ndarray] = lambda part: part) -> Forest:
    """Fit a forest of squared error to the rows.

    ``cuts`` holds the ascending thresholds of each input, fewer than ``BINS``;
    ``width`` is the number of categories.  ``add`` sums an array over all tasks
    that hold rows.
    """
    inputs, inner = x.shape[1], 2 ** settings.depth - 1
    bins = np.column_stack([np.searchsorted(cut, x[:, i], "right") for i, cut in enumerate(cuts)])
    thresholds = np.full((inputs, BINS - 1), np.inf)
    for i, cut in enumerate(cuts):
        thresholds[i, :len(cut)] = cut
    total = add(np.array([target.sum(), len(target)]))
    base = total[0] / total[1]
    rest = target - base
    splits = np.zeros((settings.trees, inner), np.int64)
    bounds = np.full((settings.trees, inner), np.inf)
    leaves = np.zeros((settings.trees, inner + 1))
    places = np.arange(inputs) * BINS + bins
    known = np.flatnonzero(category >= 0)
    for tree in range(settings.trees):
        weight = _chosen(keys, tree, settings).astype(np.float64)
        order = np.random.default_rng([settings.seed, tree]).permutation(inputs + width)
        allowed = order < max(int(settings.column_share * len(order)), 1)
        stats = np.stack([rest * weight, weight])
        node = np.zeros(len(x), np.int64)  # within its level
        for level in range(settings.depth + 1):
            count = 2 ** level
            if level == settings.depth:
                sums = add(np.stack([np.bincount(node, s, minlength=count) for s in stats]))
                leaves[tree] = settings.rate * sums[0] / (sums[1] + SHRINKAGE)
                break
            cells = (node[:, None] * (inputs * BINS) + places).ravel()
            numbers = np.stack([np.bincount(cells, np.repeat(s, inputs), minlength=count * inputs * BINS)
                                for s in stats])
            groups = node[known] * width + category[known]
            indicators = np.stack([np.bincount(groups, s[known], minlength=count * width) for s in stats])
            sums = add(np.concatenate([numbers, indicators], axis=1))
            numbers = sums[:, :count * inputs * BINS].reshape(2, count, inputs, BINS)
            indicators = sums[:, count * inputs * BINS:].reshape(2, count, width)
            whole = numbers[:, :, :1].sum(axis=3)
            gains = np.concatenate([
                (_gains(numbers.cumsum(axis=3)[..., :-1], whole[..., None], settings.least_rows)
                 * allowed[:inputs, None]).reshape(count, -1),
                _gains(whole - indicators, whole, settings.least_rows) * allowed[inputs:]], axis=1)
            # The first of equally good splits, also if sums were rounded differently.
            best = (gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
            useful = gains[np.arange(count), best] > _LEAST_GAIN
            column, cut = np.divmod(best, BINS - 1)
            indicator = best >= inputs * (BINS - 1)
            column = np.where(indicator, inputs + best - inputs * (BINS - 1), column)
            bound = np.where(indicator, 0.5, thresholds[np.minimum(column, inputs - 1), cut])
            here = slice(count - 1, 2 * count - 1)
            splits[tree, here] = np.where(useful, column, 0)
            bounds[tree, here] = np.where(useful, bound, np.inf)
            own, edge = splits[tree, here][node], bounds[tree, here][node]
            value = np.where(own < inputs, x[np.arange(len(x)), np.minimum(own, inputs - 1)],
                             own - inputs == category)
            node = 2 * node + (value >= edge)
        rest = rest - leaves[tree][node]
    return Forest(float(base), splits, bounds, leaves)
