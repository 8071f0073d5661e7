"""Gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at the same depth share one split, so scoring many rows takes
only a few vectorized comparisons per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from zonemarts.llm.text_classifier import sigmoid

_BINS = 32
_LEAF_RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Each tree has one (feature, threshold) split per level and leaf values."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 160,
        depth: int = 6,
        learning_rate: float = 0.25,
        samples_per_tree: int = 16_000,
    ) -> BoostedTrees:
        """Fit with Newton steps on the logistic loss. ``features`` has one row per feature.

        Each tree is trained on a random subset of the samples and a random half of the features.
        """
        rng, trees = np.random.default_rng(0), []
        bin_edges = [_cut_points(values) for values in features]
        bins = np.array(
            [np.searchsorted(e, x) for e, x in zip(bin_edges, features)], np.uint8
        )
        log_odds = np.zeros(len(labels))
        for _ in range(n_trees):
            sample = rng.permutation(len(labels))[:samples_per_tree]
            feature_ids = rng.permutation(len(features))[: len(features) // 2 + 1]
            probs = sigmoid(log_odds[sample])
            bin_splits, leaf_values = _fit_tree(
                bins[feature_ids][:, sample],
                labels[sample] - probs,
                probs * (1 - probs),
                depth,
            )
            splits = [
                (feature_ids[i], bin_edges[feature_ids[i]][j]) for i, j in bin_splits
            ]
            trees.append((splits, learning_rate * leaf_values))
            log_odds += cls(trees[-1:]).log_odds(features)
        return cls(trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(features.shape[1])
        for splits, leaf_values in self.trees:
            leaf = np.zeros(features.shape[1], np.uint16)
            for feature, threshold in splits:
                leaf = 2 * leaf + (features[feature] > threshold)
            total += leaf_values[leaf]
        return total


def _cut_points(values: np.ndarray) -> np.ndarray:
    """Return bin edges from quantiles of all values and, to isolate rare ones, distinct values."""
    levels = np.linspace(0, 1, _BINS // 2)
    quantiles = [
        np.quantile(data, levels, method="lower")
        for data in (values, np.unique(values))
    ]
    return np.sort(np.concatenate(quantiles))


def _fit_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Fit a tree from histograms. Return each level's best (feature, bin) split and leaf values."""
    leaf, splits = np.zeros(bins.shape[1], np.int64), []
    for level in range(depth):
        gains = []
        for row in bins:
            resid_sum, hess_sum = (
                np.bincount(leaf * _BINS + row, w, _BINS << level)
                .reshape(-1, _BINS)
                .cumsum(1)
                for w in (residuals, hessians)
            )
            left = resid_sum**2 / (hess_sum + _LEAF_RIDGE)
            right = (resid_sum[:, -1:] - resid_sum) ** 2 / (
                hess_sum[:, -1:] - hess_sum + _LEAF_RIDGE
            )
            gains.append((left + right).sum(axis=0))
        splits.append(best_split := divmod(int(np.argmax(gains)), _BINS))
        leaf = 2 * leaf + (bins[best_split[0]] > best_split[1])
    resid_sum, hess_sum = (
        np.bincount(leaf, w, 1 << depth) for w in (residuals, hessians)
    )
    return splits, resid_sum / (hess_sum + _LEAF_RIDGE)
