"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: ensemble size, learning rate, split constraints and L2 regularisation."""

    trees: int = 80
    depth: int = 3
    rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 4
    ridge: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of features."""
        trees = np.arange(len(self.leaves))
        n_leaves = self.leaves.shape[1]
        node = np.ones((len(rows), len(trees)), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                np.take_along_axis(rows, self.features[trees, node], 1)
                > self.thresholds[trees, node]
            )
        return self.base + self.leaves[trees, node - n_leaves].sum(axis=1)


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing them level-wise from histograms of quantile bins."""
    edges = np.stack([_compute_bin_edges(column, config.bins) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, rows.T, strict=True)
        ]
    )
    shape = (config.trees, 1 << config.depth)
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = BoostedTrees(
        base_margin, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )

    margins = np.full(len(labels), base_margin)
    row_indices = np.arange(len(labels))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_ids = np.zeros(len(labels), np.intp)
        for n_nodes in (1 << level for level in range(config.depth)):
            feature, split_bin = _find_best_splits(
                binned, node_ids, n_nodes, residuals, hessians, config
            )
            features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                feature,
                edges[feature, split_bin],
            )
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], row_indices] > split_bin[node_ids]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_ids, values, len(leaves))
            for values in (residuals, hessians)
        )
        leaves[:] = config.rate * residual_sums / (hessian_sums + config.ridge)
        margins += leaves[node_ids]
    return model


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at the midpoints between distinct values. The last and any unused edges are infinite."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= n_bins:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, n_bins - 1).astype(int)
        ]
    return np.r_[midpoints, np.full(n_bins - len(midpoints), np.inf)]


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and last left bin for each node in a level. With no gain, all rows go left."""
    bin_indices = node_ids * config.bins + binned

    def sum_left_right(values: np.ndarray | None) -> np.ndarray:
        histograms = np.stack(
            [np.bincount(row, values, n_nodes * config.bins) for row in bin_indices]
        )
        left = histograms.reshape(len(bin_indices), n_nodes, config.bins).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    split_scores = (
        sum_left_right(residuals) ** 2 / (sum_left_right(hessians) + config.ridge)
    ).sum(axis=0)
    is_valid = sum_left_right(None).min(axis=0) >= config.min_leaf_rows
    is_valid[..., -1] = True
    best_splits = (
        np.where(is_valid, split_scores, -np.inf)
        .transpose(1, 0, 2)
        .reshape(n_nodes, -1)
        .argmax(axis=1)
    )
    return np.divmod(best_splits, config.bins)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise-linear map from margins to probabilities, clamped outside the fitted range."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression of labels on margins by pooling adjacent violators. An empty fit predicts 0."""
    unique_margins, group_ids, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, size in zip(
        unique_margins, np.bincount(group_ids, labels), counts, strict=True
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, high, positives, size))
    points = [
        (edge, positives / size)
        for low, high, positives, size in pools
        for edge in sorted({low, high})
    ]
    return Calibration(*np.array(points or [(0.0, 0.0)]).T)
