"""Fit gradient-boosted trees with squared-error loss on a full DataFrame, using one Spark pass per tree level.

MLlib's `GBTRegressor` does not support missing values, leaf regularization, warm starts or sharing passes across
folds, all of which the jobs here need; `models.mllib` provides it for comparison. This module uses histogram-based
boosting (Friedman, 2001; Chen and Guestrin, 2016): Spark aggregates residuals by leaf, feature and bin, and the driver
picks splits from those sums. Only the smaller of two siblings is aggregated; the other uses histogram subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from fareloom.models.ensemble import Node, TreeEnsemble
from fareloom.models.histograms import (
    TRAINING,
    WATCHED,
    BinnedDataset,
    BinEdges,
    HistogramRequest,
    HistogramTotals,
    compute_quantile_edges,
)
from fareloom.models.leaves import MISSING_BIN, LeafFinder
from fareloom.operators.conform import require_columns
from fareloom.operators.features import filter_labelled

# With one bin above the last edge and one for missing values, bin indices fit in a byte.
MAX_BINS = 254
# Scores within this relative tolerance of the best count as ties, so summation order cannot change a split.
TIE_TOLERANCE = 1e-9
# Each pass reapplies the trees not yet reflected in the cached residuals. Rewriting the cache costs roughly this
# many tree applications, so it is rewritten whenever the running total reaches this threshold.
APPLICATIONS_PER_REWRITE = 100


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for one model.

    `l2` shrinks a leaf's value to `sum / (rows + l2)`. Missing values go to the better side of each split, or always
    right if `learn_missing` is false. `patience` enables early stopping: training ends once that many consecutive
    trees have each failed to reduce the best validation RMSE by the fraction `min_improvement`.
    """

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    l2: float = 1.0
    min_gain: float = 1e-6
    learn_missing: bool = True
    patience: int | None = None
    min_improvement: float = 0.005

    def __post_init__(self) -> None:
        if (
            self.n_trees < 1
            or self.max_depth < 1
            or self.learning_rate <= 0
            or self.l2 < 0
        ):
            raise ValueError(
                f"need positive n_trees, max_depth and learning_rate, and l2 of 0 or more: {self}"
            )


class FitSpec(NamedTuple):
    """A model's settings, training filter (`train`, default: all rows) and validation filter (`watch`) on the rest."""

    settings: BoostingSettings
    train: Column | None = None
    watch: Column | None = None


class StageMetrics(NamedTuple):
    """Error metrics after one boosting round. The `watched_*` metrics are None if there are no validation rows."""

    train_mae: float
    train_rmse: float
    watched_mae: float | None
    watched_rmse: float | None


@dataclass(frozen=True)
class FitResult:
    """Training result: the base prediction, the fitted trees, and the metrics after each tree."""

    features: tuple[str, ...]
    n_rows: int
    base: float
    trees: list[list[Node]]
    stages: list[StageMetrics]

    def model(self, n_trees: int | None = None) -> TreeEnsemble:
        """Build a model from the first `n_trees` trees (default: all), adding the base prediction to the first tree."""
        first_tree, *remaining_trees = self.trees[:n_trees]
        if self.base:
            first_tree = [
                node._replace(
                    tree_weight=1.0,
                    leaf_value=(
                        self.base + node.tree_weight * node.leaf_value
                        if node.is_leaf
                        else 0.0
                    ),
                )
                for node in first_tree
            ]
        return TreeEnsemble.of(
            self.features,
            [node for tree in (first_tree, *remaining_trees) for node in tree],
        )

    def model_with_base_tree(self) -> TreeEnsemble:
        """Build a model with a single-leaf tree for the base prediction, followed by all fitted trees unchanged."""
        base_tree = TreeEnsemble(
            self.features, (Node(0, 0, 1.0, leaf_value=self.base, cover=self.n_rows),)
        )
        return base_tree.followed_by(
            TreeEnsemble.of(self.features, chain.from_iterable(self.trees))
        )


class Split(NamedTuple):
    """A selected split, with the row counts and residual sums of its left and right children."""

    feature: int
    edge: int
    missing_left: bool
    counts: np.ndarray
    sums: np.ndarray


def fit_trees(
    df: DataFrame, features: Sequence[str], label: str, settings: BoostingSettings
) -> FitResult:
    """Fit one model on all rows with a finite label."""
    return fit_together(df, features, label, [FitSpec(settings)])[0]


def fit_together(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    specs: Sequence[FitSpec],
    *,
    edges: Sequence[BinEdges] | None = None,
    start_at_mean: bool = True,
) -> list[FitResult]:
    """Fit several models in shared passes. Each model's trees and bins depend only on its own training rows."""
    require_columns(df, [*features, label], "the training set")
    df = filter_labelled(df, label)
    train_filters = [lit(True) if spec.train is None else spec.train for spec in specs]
    val_filters = [lit(False) if spec.watch is None else spec.watch for spec in specs]
    roles = [
        when(is_train, TRAINING).when(is_val, WATCHED)
        for is_train, is_val in zip(train_filters, val_filters)
    ]
    edges = edges or compute_quantile_edges(df, features, train_filters, MAX_BINS)
    boosters = [
        _Booster(spec.settings, tuple(features), bin_edges, start_at_mean)
        for spec, bin_edges in zip(specs, edges)
    ]
    tree_applications = 0
    with closing(BinnedDataset(df, features, label, roles, edges)) as binned:
        while active := {
            index: booster for index, booster in enumerate(boosters) if not booster.done
        }:
            tree_applications += max(
                len(booster.trees) - booster.n_subtracted for booster in active.values()
            )
            if tree_applications >= APPLICATIONS_PER_REWRITE:
                binned.subtract(
                    {
                        index: booster.hand_over_trees()
                        for index, booster in active.items()
                        if booster.trees
                    }
                )
                tree_applications = 0
            for index, totals in binned.totals(
                {index: booster.probe() for index, booster in active.items()}
            ).items():
                boosters[index].advance(totals)
    return [booster.result() for booster in boosters]


def find_best_split(
    counts: np.ndarray,
    sums: np.ndarray,
    n_edges: Sequence[int],
    settings: BoostingSettings,
) -> Split | None:
    """Find the best split in a node's features-by-bins histogram, breaking ties by first feature, then lowest edge."""

    def compute_child_totals(histogram: np.ndarray) -> np.ndarray:
        """Return left and right totals by feature, edge and missing-value direction."""
        left = (
            histogram[:, 1:, None].cumsum(axis=1)
            + histogram[:, MISSING_BIN, None, None] * missing_directions
        )
        return np.array([left, histogram.sum(axis=1)[:, None, None] - left])

    missing_directions = np.arange(2 if settings.learn_missing else 1)
    child_counts = compute_child_totals(counts)
    child_sums = compute_child_totals(sums)
    is_edge = np.arange(counts.shape[1] - 1) < np.asarray(n_edges)[:, None]
    is_valid = is_edge[:, :, None] & (child_counts > 0).all(axis=0)
    if not is_valid.any():
        return None
    scores = np.where(
        is_valid,
        (child_sums**2 / np.maximum(child_counts + settings.l2, 1)).sum(axis=0),
        -1,
    )
    if (
        scores.max() - sums[0].sum() ** 2 / (counts[0].sum() + settings.l2)
        <= settings.min_gain
    ):
        return None
    best_index = np.unravel_index(
        np.argmax(scores >= scores.max() * (1 - TIE_TOLERANCE)), scores.shape
    )
    feature, edge, missing_left = map(int, best_index)
    best_counts = child_counts[:, feature, edge, missing_left]
    best_sums = child_sums[:, feature, edge, missing_left]
    if settings.learn_missing and counts[feature, MISSING_BIN] == 0:
        # This node saw no missing values in training, so default to the larger child.
        missing_left = best_counts[0] >= best_counts[1]
    return Split(feature, edge, bool(missing_left), best_counts, best_sums)


class _SiblingLeaves(NamedTuple):
    """The two leaves created by a split, with their parent's histogram."""

    smaller: int
    larger: int
    counts: np.ndarray
    sums: np.ndarray


class _Booster:
    """Training state of one model between passes: its completed trees and the tree in progress."""

    def __init__(
        self,
        settings: BoostingSettings,
        features: tuple[str, ...],
        edges: BinEdges,
        start_at_mean: bool,
    ):
        self.settings = settings
        self.features = features
        self.edges = edges
        self.start_at_mean = start_at_mean
        self.n_rows, self.base = 0, 0.0
        self.trees: list[list[Node]] = []
        self.n_subtracted = 0
        self.stages: list[StageMetrics] = []
        self._start_tree()

    @property
    def done(self) -> bool:
        return len(self.stages) == self.settings.n_trees or self._has_stalled()

    def result(self) -> FitResult:
        return FitResult(self.features, self.n_rows, self.base, self.trees, self.stages)

    def probe(self) -> HistogramRequest:
        """Build the next pass's histogram request, for a new tree's root or the smaller child of each new split."""
        if self.depth == 0:
            return HistogramRequest(self.recent, None, np.zeros(1, np.intp), self.base)
        tree = TreeEnsemble(self.features, tuple(self.growing))
        slots = {siblings.smaller: slot for slot, siblings in enumerate(self.forks)}
        leaf_slots = np.array(
            [slots.get(path[-1].node_id, -1) for path in tree.paths()]
        )
        return HistogramRequest(
            self.recent, LeafFinder(tree, self.edges), leaf_slots, self.base
        )

    def hand_over_trees(self) -> LeafFinder:
        """Return a finder for all completed trees. The caller must then subtract their predictions from the labels."""
        self.n_subtracted, self.recent = len(self.trees), None
        return self._finder(self.trees)

    def advance(self, totals: HistogramTotals) -> None:
        """Update the training state with the totals from one pass.

        The initial pass provides the mean label. Each later root pass provides the metrics of the preceding trees.
        """
        if self.n_rows == 0:
            self._set_base(totals)
            totals = totals._replace(sums=totals.sums - self.base * totals.counts)
        elif self.depth == 0:
            train_metrics, val_metrics = (
                _mae_and_rmse(*totals.errors[role]) for role in (TRAINING, WATCHED)
            )
            self.stages.append(StageMetrics(*train_metrics, *val_metrics))
        if not self.done:
            self._add_level(totals.counts, totals.sums)

    def _set_base(self, totals: HistogramTotals) -> None:
        self.n_rows = int(totals.counts[0, 0].sum())
        if self.n_rows == 0:
            raise ValueError("there are no labelled rows to train on")
        if self.start_at_mean:
            self.base = float(totals.sums[0, 0].sum() / self.n_rows)

    def _finder(self, trees: list[list[Node]]) -> LeafFinder | None:
        return (
            LeafFinder(
                TreeEnsemble.of(self.features, chain.from_iterable(trees)), self.edges
            )
            if trees
            else None
        )

    def _start_tree(self) -> None:
        self.depth, self.recent = 0, self._finder(self.trees[self.n_subtracted :])
        self.growing: list[Node] = []
        self.forks: list[_SiblingLeaves] = []

    def _add_level(self, counts: np.ndarray, sums: np.ndarray) -> None:
        """Split the deepest leaves, and complete the tree if it reaches `max_depth` or no leaf was split."""
        histograms = {}
        if self.depth == 0:
            self.growing, histograms[0] = [
                self._leaf(0, self.n_rows, sums[0, 0].sum())
            ], (counts[0], sums[0])
        for siblings, smaller_counts, smaller_sums in zip(self.forks, counts, sums):
            larger_counts = siblings.counts - smaller_counts
            histograms[siblings.smaller] = smaller_counts, smaller_sums
            histograms[siblings.larger] = larger_counts, np.where(
                larger_counts > 0, siblings.sums - smaller_sums, 0
            )
        self.depth, self.forks = self.depth + 1, []
        for node_id in sorted(histograms):
            self._split(self.growing[node_id], *histograms[node_id])
        if self.depth == self.settings.max_depth or not self.forks:
            self.trees.append(self.growing)
            self._start_tree()

    def _leaf(self, node_id: int, n_rows: float, residual_sum: float) -> Node:
        leaf_value = float(residual_sum / (n_rows + self.settings.l2))
        return Node(
            len(self.trees),
            node_id,
            self.settings.learning_rate,
            leaf_value=leaf_value,
            cover=int(n_rows),
        )

    def _split(self, leaf: Node, counts: np.ndarray, sums: np.ndarray) -> None:
        split = find_best_split(
            counts,
            sums,
            [len(feature_edges) for feature_edges in self.edges],
            self.settings,
        )
        if split is None:
            return
        left_id = len(self.growing)
        smaller_side = int(split.counts.argmin())
        self.forks.append(
            _SiblingLeaves(
                left_id + smaller_side, left_id + 1 - smaller_side, counts, sums
            )
        )
        self.growing += [
            self._leaf(left_id + side, split.counts[side], split.sums[side])
            for side in (0, 1)
        ]
        self.growing[leaf.node_id] = leaf._replace(
            feature=self.features[split.feature],
            threshold=float(self.edges[split.feature][split.edge]),
            left_id=left_id,
            right_id=left_id + 1,
            missing_left=split.missing_left,
            leaf_value=0.0,
        )

    def _has_stalled(self) -> bool:
        patience = self.settings.patience
        val_rmse = [stage.watched_rmse for stage in self.stages]
        if patience is None or len(val_rmse) <= patience or val_rmse[0] is None:
            return False
        threshold_ratio = 1 - self.settings.min_improvement
        recent_rounds = range(len(val_rmse) - patience, len(val_rmse))
        return not any(
            val_rmse[index] < threshold_ratio * min(val_rmse[:index])
            for index in recent_rounds
        )


def _mae_and_rmse(
    n_rows: float, absolute: float, squared: float
) -> tuple[float | None, float | None]:
    return (
        (float(absolute / n_rows), math.sqrt(squared / n_rows))
        if n_rows
        else (None, None)
    )
