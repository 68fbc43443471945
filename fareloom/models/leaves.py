"""Vectorized leaf lookup for batches of rows within a Spark task.

Nested CASE expressions exceed Spark's codegen limits at a few dozen trees, so trees are evaluated on Arrow batches
instead. Each leaf is defined by one interval per feature and whether it accepts missing values. A feature's bin
therefore selects a bitmask of candidate leaves, and the AND of these masks has one set bit per tree (Lucchese et al.,
"QuickScorer", 2015). This avoids per-row tree traversal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fareloom.models.ensemble import TreeEnsemble

MISSING_BIN = 0
# Process rows in chunks of roughly this many array elements so that each chunk fits in the CPU cache.
CELLS_PER_CHUNK = 65_536


def to_float_array(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a float64 NumPy array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def bin_columns(columns: Sequence[pa.Array], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return (features, rows) bin indices: 1 + the number of edges below each value, or `MISSING_BIN` if non-finite."""
    bins = np.empty((len(columns), len(columns[0])), np.intp)
    for feature, (column, feature_edges) in enumerate(zip(columns, edges, strict=True)):
        values = to_float_array(column)
        bins[feature] = np.where(
            np.isfinite(values), np.searchsorted(feature_edges, values) + 1, MISSING_BIN
        )
    return bins


def iter_row_chunks(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Yield consecutive row slices of roughly `CELLS_PER_CHUNK` array elements each."""
    chunk_size = max(256, CELLS_PER_CHUNK // max(1, cells_per_row))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


class LeafBounds:
    """The feature bounds of a model's leaves as (leaves, features) arrays, in `TreeEnsemble.paths` order."""

    def __init__(self, model: TreeEnsemble):
        paths = list(model.paths())
        shape = (len(paths), len(model.features))
        self.tree_ids = np.array([path[-1].tree_id for path in paths])
        self.values = np.array(
            [path[-1].tree_weight * path[-1].leaf_value for path in paths]
        )
        self.above = np.full(shape, -np.inf)
        self.up_to = np.full(shape, np.inf)
        self.takes_missing = np.ones(shape, bool)
        # Fraction of training rows that pass the path's splits on each feature.
        self.cover_share = np.ones(shape)
        for leaf, path in enumerate(paths):
            for split, child in pairwise(path):
                index = leaf, model.features.index(split.feature)
                is_left_child = child.node_id == split.left_id
                if is_left_child:
                    self.up_to[index] = min(self.up_to[index], split.threshold)
                else:
                    self.above[index] = max(self.above[index], split.threshold)
                if is_left_child != split.missing_left:
                    self.takes_missing[index] = False
                self.cover_share[index] *= child.cover / split.cover
        self.tested = np.isfinite(self.above) | np.isfinite(self.up_to)

    def thresholds(self) -> list[np.ndarray]:
        """Return each feature's distinct finite leaf bounds in ascending order."""
        bounds = np.concatenate([self.above, self.up_to]).T
        return [np.unique(values[np.isfinite(values)]) for values in bounds]

    def admits(self, feature: int, edges: np.ndarray) -> np.ndarray:
        """Return a (bins, leaves) boolean mask, true where the bin satisfies all the leaf's splits on `feature`."""
        upper_edges = np.append(edges, np.inf)[:, None]
        in_bounds = (self.above[:, feature] < upper_edges) & (
            upper_edges <= self.up_to[:, feature]
        )
        return np.vstack([self.takes_missing[:, feature], in_bounds])


class LeafFinder:
    """Bitmask-based leaf lookup. `edges` defaults to the model's split thresholds and must include all of them."""

    def __init__(self, model: TreeEnsemble, edges: Sequence[np.ndarray] | None = None):
        bounds = LeafBounds(model)
        self.cuts = bounds.thresholds() if edges is None else edges
        self.values = bounds.values
        self.n_trees = model.n_trees
        index_in_tree = np.arange(len(bounds.values)) - np.searchsorted(
            bounds.tree_ids, bounds.tree_ids
        )
        # Each tree uses one word of 8 to 64 bits, or multiple words if it has more than 64 leaves.
        self._word_bits = next(
            (bits for bits in (8, 16, 32) if index_in_tree.max() < bits), 64
        )
        bit_offsets = index_in_tree % self._word_bits
        self._first_leaves = np.flatnonzero(bit_offsets == 0)
        self._first_words = np.flatnonzero(index_in_tree[self._first_leaves] == 0)
        bit_positions = (
            np.cumsum(bit_offsets == 0) - 1
        ) * self._word_bits + bit_offsets
        self._masks = {}
        for feature in np.flatnonzero(bounds.tested.any(axis=0)).tolist() or [0]:
            flags = np.zeros(
                (
                    len(self.cuts[feature]) + 2,
                    len(self._first_leaves) * self._word_bits,
                ),
                bool,
            )
            flags[:, bit_positions] = bounds.admits(feature, self.cuts[feature])
            self._masks[feature] = np.packbits(flags, axis=1, bitorder="little").view(
                f"<u{self._word_bits // 8}"
            )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return a (rows, trees) matrix of the leaves reached, as indices into `values`."""
        feature_masks = (
            masks.take(bins[feature], axis=0) for feature, masks in self._masks.items()
        )
        words = next(feature_masks)
        for mask in feature_masks:
            words &= mask
        leaves = self._first_leaves + np.bitwise_count(words - 1)
        if len(self._first_words) == len(self._first_leaves):
            return leaves
        return np.maximum.reduceat(
            np.where(words == 0, -1, leaves), self._first_words, axis=1
        )

    def leaves_in_pieces(self, bins: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and leaf indices for each chunk of rows."""
        return (
            (chunk, self.leaves(bins[:, chunk]))
            for chunk in iter_row_chunks(bins.shape[1], len(self._first_leaves))
        )

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the sum of weighted leaf values for each row."""
        predictions = np.empty(bins.shape[1])
        for chunk, leaves in self.leaves_in_pieces(bins):
            predictions[chunk] = self.values.take(leaves).sum(axis=1)
        return predictions
