"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup tables: one over the bins of each feature, and one over a coarse
grid for each selected feature pair. The tables are trained by cyclic boosting: every round updates
each table in turn with a small step from a shallow tree fitted on that table's features only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from clickstat.llm.labels import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. ``l2`` shrinks leaves with little data; ``max_rows`` caps the sample."""

    rounds: int = 60
    pair_rounds: int = 30
    pairs: int = 10
    rate: float = 0.05
    l2: float = 2.0
    bins: int = 128
    pair_bins: int = 24
    max_rows: int = 50_000


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps each feature or pair to per-bin log-odds contributions."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def binned(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def cells(
        self, bins: list[np.ndarray], term: tuple[int, ...], shape: tuple
    ) -> np.ndarray:
        """Return each row's flat index into a table of ``shape`` over the features in ``term``."""
        scaled = [
            bins[n] * size // (len(self.edges[n]) + 1) for n, size in zip(term, shape)
        ]
        return np.ravel_multi_index(scaled, shape)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        bins = self.binned(features)
        margins = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            margins += table.ravel()[self.cells(bins, term, table.shape)]
        return sigmoid(margins)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each halfway between two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    target_ranks = np.arange(1, num_bins) * len(values) / num_bins
    lower_indices = np.unique(np.searchsorted(np.cumsum(counts), target_ranks))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _gain(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + l2)


def _find_best_splits(sums: np.ndarray, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split's gain and index along the last axis of (residual, Hessian) sums."""
    left = np.cumsum(sums, axis=-1)
    gains = _gain(left, l2) + _gain(left[..., -1:] - left, l2)
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _fit_single_feature_tree(sums: np.ndarray, l2: float) -> list[tuple[slice]]:
    """Fit a depth-two tree on one feature and return its leaves as bin slices."""
    size = sums.shape[1]
    root_split = _find_best_splits(sums, l2)[1]
    left_split = _find_best_splits(sums[:, :root_split], l2)[1]
    right_split = (
        root_split + _find_best_splits(sums[:, root_split:], l2)[1]
        if root_split < size
        else size
    )
    return [
        (slice(*bounds),)
        for bounds in pairwise((0, left_split, root_split, right_split, size))
    ]


def _fit_pairwise_tree(
    sums: np.ndarray, l2: float
) -> tuple[float, list[tuple[slice, slice]]]:
    """Return the gain and leaves of the best tree that splits on one feature, then the other."""
    candidates = []
    for axis_order, grid in ((1, sums), (-1, sums.transpose(0, 2, 1))):
        left = np.cumsum(grid, axis=1)
        child_splits = _find_best_splits(left, l2), _find_best_splits(
            left[:, -1:] - left, l2
        )
        gains = child_splits[0][0] + child_splits[1][0]
        row = gains.argmax()
        leaves = [
            (row_slice, col_slice)[::axis_order]
            for row_slice, (_, splits) in zip(
                (slice(row + 1), slice(row + 1, None)), child_splits
            )
            for col_slice in (slice(splits[row]), slice(splits[row], None))
        ]
        candidates.append((gains[row], leaves))
    return max(candidates, key=lambda candidate: candidate[0])


class _Booster:
    """Boosting state: the partially fitted model and the current log-odds of its training rows."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ):
        self.labels, self.settings = labels, settings
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        edges = [_bin_edges(values, settings.bins) for values in features.T]
        self.model = AdditiveModel(intercept, edges, {})
        self.bins = self.model.binned(features)
        self.margins = np.full(len(labels), intercept)

    def _shape(self, term: tuple[int, ...]) -> tuple[int, ...]:
        max_bins = self.settings.bins if len(term) == 1 else self.settings.pair_bins
        return tuple(min(len(self.model.edges[n]) + 1, max_bins) for n in term)

    def _slopes(self) -> tuple[np.ndarray, np.ndarray]:
        probabilities = sigmoid(self.margins)
        return self.labels - probabilities, probabilities * (1 - probabilities)

    def _histogram(
        self, cells: np.ndarray, shape: tuple[int, ...], derivatives: tuple
    ) -> np.ndarray:
        sums = [np.bincount(cells, values, np.prod(shape)) for values in derivatives]
        return np.reshape(sums, (2, *shape))

    def boost(self, terms: Iterable[tuple[int, ...]], rounds: int) -> None:
        """Add a lookup table for each term and fit the tables by cyclic boosting."""
        l2 = self.settings.l2
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        cells = {
            term: self.model.cells(self.bins, term, self._shape(term))
            for term in tables
        }
        for term, table in rounds * list(tables.items()):
            sums = self._histogram(cells[term], table.shape, self._slopes())
            step = np.zeros_like(table)
            for leaf in (
                _fit_single_feature_tree(sums, l2)
                if len(term) == 1
                else _fit_pairwise_tree(sums, l2)[1]
            ):
                step[leaf] = (
                    self.settings.rate
                    * sums[0][leaf].sum()
                    / (sums[1][leaf].sum() + l2)
                )
            table += step
            self.margins += step.ravel()[cells[term]]
        self.model.tables.update(tables)

    def strongest_pairs(self) -> list[tuple[int, int]]:
        """Return the feature pairs with the highest single-tree gain on the residuals."""
        derivatives = self._slopes()

        def score_pair(pair: tuple[int, int]) -> float:
            shape = self._shape(pair)
            sums = self._histogram(
                self.model.cells(self.bins, pair, shape), shape, derivatives
            )
            return _fit_pairwise_tree(sums, self.settings.l2)[0]

        pairs = combinations(range(len(self.bins)), 2)
        return sorted(pairs, key=score_pair, reverse=True)[: self.settings.pairs]


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit main effects, then pairwise interactions on the residuals.

    Features must be finite and labels must be 0 or 1.
    """
    booster = _Booster(features, labels, settings)
    booster.boost([(n,) for n in range(features.shape[1])], settings.rounds)
    booster.boost(booster.strongest_pairs(), settings.pair_rounds)
    return booster.model
