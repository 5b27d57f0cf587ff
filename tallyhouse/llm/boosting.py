"""Gradient-boosted trees for a yes-or-no label (Friedman 2001), fitted on histograms.

The trees are oblivious: all nodes of a level ask the same question. A prediction is then a few
whole-column comparisons and one lookup per tree, which suits numpy inside a task.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

N_BINS = 16


@dataclass(frozen=True)
class BoostingSettings:
    """Each tree sees about `row_share` of the rows and `feature_share` of the features."""

    n_trees: int = 120
    depth: int = 5
    learning_rate: float = 0.25
    l2: float = 2.0
    row_share: float = 0.3
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Tree t asks `x[features[t, level]] > thresholds[t, level]`; the answers number its leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """For a matrix with a row per feature, the log odds of yes in each column."""
        total = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves.take(_leaf_indices(columns, features, thresholds))
        return total

    @classmethod
    def fit(
        cls, columns: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> Self:
        """Minimize the logistic loss, with one Newton step per leaf."""
        random = np.random.default_rng(settings.seed)
        edges = np.array([_bin_edges(values) for values in columns])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint8
        )
        n_offered = max(1, int(settings.feature_share * len(bins)))
        log_odds, trees = np.zeros(len(labels)), []
        for _ in range(settings.n_trees):
            chance = 1 / (1 + np.exp(-log_odds))
            gradient, hessian = labels - chance, chance * (1 - chance)
            # Rows that are still far off are drawn more often, and weigh less to make up for it.
            drawn = np.minimum(settings.row_share * (0.2 + 10 * np.abs(gradient)), 1)
            rows = np.flatnonzero(random.random(len(labels)) < drawn)
            offered = random.permutation(len(bins))[:n_offered]
            sample = (
                bins[offered][:, rows],
                (gradient / drawn)[rows],
                (hessian / drawn)[rows],
            )
            choices, cuts = _grow_tree(*sample, settings)
            features = offered[choices]
            leaf = _leaf_indices(bins, features, cuts)
            sums = (
                np.bincount(leaf, part, 1 << settings.depth)
                for part in (gradient, hessian)
            )
            leaves = settings.learning_rate * next(sums) / (next(sums) + settings.l2)
            log_odds += leaves[leaf]
            trees.append((features, edges[features, cuts], leaves))
        return cls(*map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """N_BINS - 1 thresholds: every value if they are few, and otherwise quantiles."""
    distinct = np.unique(values)
    if len(distinct) < N_BINS:
        return np.pad(distinct, (0, N_BINS - 1 - len(distinct)), "edge")
    inner = values[(values > distinct[0]) & (values < distinct[-1])]
    quantiles = np.quantile(inner, np.linspace(0, 1, N_BINS - 1)[1:], method="lower")
    return np.append(distinct[0], quantiles)


def _leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf = np.zeros(columns.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf += leaf + (columns[feature] > threshold)
    return leaf


def _grow_tree(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """For each level, the feature and the bin after which a split gains most over all its nodes."""
    node = np.zeros(len(gradient), np.intp)
    splits = []
    for level in range(settings.depth):
        cells = node * N_BINS + bins
        histograms = [
            [np.bincount(row, part, N_BINS << level) for row in cells]
            for part in (gradient, hessian)
        ]
        left = np.reshape(histograms, (2, len(bins), -1, N_BINS)).cumsum(axis=3)
        right = left[..., -1:] - left
        gains = sum(
            side[0] ** 2 / (side[1] + settings.l2) for side in (left, right)
        ).sum(axis=1)
        feature, cut = divmod(int(np.argmax(gains[:, :-1])), N_BINS - 1)
        node = 2 * node + (bins[feature] > cut)
        splits.append((feature, cut))
    return np.array(splits).T
