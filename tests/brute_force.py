"""Brute-force reference implementations of the model computations, and small models for testing."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import combinations

import numpy as np

from fareloom.models.ensemble import Node, TreeEnsemble


def subset_worth(
    model: TreeEnsemble, row: Mapping[str, float | None], known: Collection[str]
) -> float:
    """Return the expected prediction given the `known` features, averaging all other splits by cover."""
    nodes = {(node.tree_id, node.node_id): node for node in model.nodes}

    def expected_value(node: Node) -> float:
        if node.is_leaf:
            return node.leaf_value
        left = nodes[node.tree_id, node.left_id]
        right = nodes[node.tree_id, node.right_id]
        if node.feature not in known:
            return (
                left.cover * expected_value(left) + right.cover * expected_value(right)
            ) / node.cover
        value = row[node.feature]
        is_missing = value is None or not math.isfinite(value)
        return expected_value(
            left
            if (node.missing_left if is_missing else value <= node.threshold)
            else right
        )

    return sum(
        root.tree_weight * expected_value(root)
        for root in model.nodes
        if root.node_id == 0
    )


def predict(model: TreeEnsemble, row: Mapping[str, float | None]) -> float:
    return subset_worth(model, row, model.features)


def shapley_values(
    players: Sequence[str], value_fn: Callable[[frozenset], float]
) -> list[float]:
    """Compute exact Shapley values by enumerating every subset."""
    n = len(players)
    values = {
        frozenset(s): value_fn(frozenset(s))
        for size in range(n + 1)
        for s in combinations(players, size)
    }
    return [
        sum(
            (values[s | {player}] - values[s]) / (n * math.comb(n - 1, len(s)))
            for s in values
            if player not in s
        )
        for player in players
    ]


def make_random_model(
    features: Sequence[str], depths: Sequence[int], seed: int = 0
) -> TreeEnsemble:
    """Build full trees of the given depths with thresholds 0-9. Paths may repeat features or be unreachable."""
    rng, nodes = random.Random(seed), []

    def build_subtree(tree_id: int, node_id: int, depth: int) -> int:
        node = Node(tree_id, node_id, 1 / (tree_id + 1))
        if depth == 0:
            nodes.append(
                node._replace(leaf_value=rng.uniform(-5, 5), cover=rng.randint(1, 50))
            )
        else:
            left, right = 2 * node_id + 2, 2 * node_id + 1
            cover = build_subtree(tree_id, left, depth - 1) + build_subtree(
                tree_id, right, depth - 1
            )
            split = {
                "feature": rng.choice(features),
                "threshold": float(rng.randrange(10)),
            }
            nodes.append(
                node._replace(
                    **split,
                    left_id=left,
                    right_id=right,
                    missing_left=cover % 2 == 0,
                    cover=cover,
                )
            )
        return nodes[-1].cover

    for tree_id, depth in enumerate(depths):
        build_subtree(tree_id, 0, depth)
    return TreeEnsemble.of(features, nodes)


def compute_staged_predictions(
    x: np.ndarray, y: np.ndarray, n_trees: int, max_depth: int, directions=(False, True)
) -> list[np.ndarray]:
    """Return the training predictions after each round of exact greedy boosting.

    Uses a learning rate of 0.3 and an L2 penalty of 1. NaN is treated as missing.
    """

    def fit_predict_tree(
        mask: np.ndarray, residuals: np.ndarray, depth: int
    ) -> np.ndarray:
        def node_score(node_mask: np.ndarray) -> float:
            return residuals[node_mask].sum() ** 2 / (node_mask.sum() + 1)

        left_masks = [
            mask & np.where(np.isnan(column), missing_left, column <= threshold)
            for column in x.T
            for threshold in np.unique(column[mask & ~np.isnan(column)])
            for missing_left in directions
            if depth < max_depth
            and (len(directions) == 2 or threshold < np.nanmax(column))
        ]
        left = max(
            left_masks,
            key=lambda split: node_score(split) + node_score(mask & ~split),
            default=mask,
        )
        if node_score(left) + node_score(mask & ~left) - node_score(mask) <= 1e-6:
            return mask * residuals[mask].sum() / (mask.sum() + 1)
        return fit_predict_tree(left, residuals, depth + 1) + fit_predict_tree(
            mask & ~left, residuals, depth + 1
        )

    predictions = [np.full(len(y), y.mean())]
    for _ in range(n_trees):
        predictions.append(
            predictions[-1]
            + 0.3 * fit_predict_tree(np.ones(len(y), bool), y - predictions[-1], 0)
        )
    return predictions[1:]
