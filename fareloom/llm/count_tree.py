"""An R-tree over count vectors that finds set similarity candidates without comparing tokens.

Tokens are hashed into groups, and each set is represented by its vector of counts per group (Zhang et al., 2020). The
overlap of two sets is bounded by the sum of their element-wise minima. The same sum against a box's upper corner bounds
the overlap with any set in that box. A subtree is pruned when this bound is too small for the set sizes it contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

N_COUNT_GROUPS = 256
FANOUT = 8
# Each count is stored in one byte. A set's overflow is summed into an extra coordinate, `excess`.
_MAX_COUNT = 255
_PAIR_BATCH_SIZE = 1 << 15


def count_vector(tokens: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the count vector and its overflow (`excess`) for a set of 64-bit token hashes."""
    counts = np.minimum(
        np.bincount((tokens % N_COUNT_GROUPS).view(np.int64), minlength=N_COUNT_GROUPS),
        _MAX_COUNT,
    )
    return counts.astype(np.uint8), len(tokens) - int(counts.sum())


@dataclass(frozen=True)
class BoundingBoxes:
    """Bounding boxes of sets; a single set is a box with zero extent.

    `counts` and `excess` form the upper corner. `cell`, `component` and `size` each have a min and a max column.
    Only sets in the same cell and in different components are paired. `cap` is a caller-supplied upper bound on
    the overlap.
    """

    counts: np.ndarray
    excess: np.ndarray
    cap: np.ndarray
    cell: np.ndarray
    component: np.ndarray
    size: np.ndarray

    @classmethod
    def of_sets(
        cls,
        counts: np.ndarray,
        excess: np.ndarray,
        max_overlap: np.ndarray,
        *range_columns: np.ndarray,
    ) -> BoundingBoxes:
        return cls(
            counts,
            excess,
            max_overlap,
            *(np.column_stack([values, values]) for values in range_columns),
        )

    def __len__(self) -> int:
        return len(self.cap)

    def __getitem__(self, index: np.ndarray) -> BoundingBoxes:
        return BoundingBoxes(*(column[index] for column in vars(self).values()))

    def parents(self) -> BoundingBoxes:
        """Return the bounding box of each group of `FANOUT` consecutive boxes."""
        children = np.minimum(
            np.arange(-(-len(self) // FANOUT) * FANOUT), len(self) - 1
        ).reshape(-1, FANOUT)
        upper_corner = (
            column[children].max(axis=1)
            for column in (self.counts, self.excess, self.cap)
        )
        ranges = (
            np.column_stack(
                [column[children, 0].min(axis=1), column[children, 1].max(axis=1)]
            )
            for column in (self.cell, self.component, self.size)
        )
        return BoundingBoxes(*upper_corner, *ranges)


class CountTree:
    """An R-tree bulk-loaded by sorting, so leaves group sets of one cell and component with similar size and counts."""

    def __init__(self, sets: BoundingBoxes):
        first_half_sums = sets.counts[:, : N_COUNT_GROUPS // 2].sum(axis=1)
        size_bucket = np.log1p(sets.size[:, 0]) * 16 // 1
        self._order = np.lexsort(
            [first_half_sums, sets.component[:, 0], size_bucket, sets.cell[:, 0]]
        )
        self._levels = [sets[self._order]]
        while len(self._levels[-1]) > 1:
            self._levels.append(self._levels[-1].parents())

    def search(
        self, probes: BoundingBoxes, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (probe index, set index, Jaccard upper bound) for pairs that may reach `threshold`.

        All probes traverse the tree together, in bounded batches of (probe, box) pairs.
        """
        all_probe_ids = np.arange(len(probes) if len(self._order) else 0)
        stack = [(len(self._levels) - 1, all_probe_ids, np.zeros_like(all_probe_ids))]
        while stack:
            height, probe_ids, box_ids = stack.pop()
            if len(probe_ids) > _PAIR_BATCH_SIZE:
                stack.append(
                    (height, probe_ids[_PAIR_BATCH_SIZE:], box_ids[_PAIR_BATCH_SIZE:])
                )
            probe_ids = probe_ids[:_PAIR_BATCH_SIZE]
            box_ids = box_ids[:_PAIR_BATCH_SIZE]
            probe_ids, box_ids, overlaps = _filter_candidate_pairs(
                probes, probe_ids, self._levels[height], box_ids, threshold
            )
            if height == 0:
                union_sizes = (
                    probes.size[probe_ids, 0]
                    + self._levels[0].size[box_ids, 0]
                    - overlaps
                )
                yield probe_ids, self._order[box_ids], overlaps / union_sizes
            elif len(probe_ids):
                children = (box_ids[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                in_bounds = children < len(self._levels[height - 1])
                stack.append(
                    (
                        height - 1,
                        np.repeat(probe_ids, FANOUT)[in_bounds],
                        children[in_bounds],
                    )
                )


def _filter_candidate_pairs(
    probes: BoundingBoxes,
    probe_ids: np.ndarray,
    level: BoundingBoxes,
    box_ids: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that may reach `threshold`, with their overlap upper bounds. Cheap filters run first."""
    numerator, denominator = threshold.as_integer_ratio()
    cell = probes.cell[probe_ids, 0]
    component = probes.component[probe_ids, 0]
    size = probes.size[probe_ids, 0]
    min_size = np.maximum(level.size[box_ids, 0], -(-size * numerator // denominator))
    min_overlap = -(-(size + min_size) * numerator // (numerator + denominator))
    max_overlap = np.minimum(probes.cap[probe_ids], level.cap[box_ids])
    same_cell = (level.cell[box_ids, 0] <= cell) & (cell <= level.cell[box_ids, 1])
    has_other_component = (level.component[box_ids, 0] != component) | (
        level.component[box_ids, 1] != component
    )
    is_candidate = (
        same_cell
        & has_other_component
        & (min_size <= level.size[box_ids, 1])
        & (max_overlap >= min_overlap)
    )
    probe_ids = probe_ids[is_candidate]
    box_ids = box_ids[is_candidate]
    min_overlap = min_overlap[is_candidate]
    overlaps = np.minimum(probes.counts[probe_ids], level.counts[box_ids]).sum(
        axis=1, dtype=np.uint16
    )
    overlaps = overlaps + np.minimum(probes.excess[probe_ids], level.excess[box_ids])
    is_candidate = overlaps >= min_overlap
    return probe_ids[is_candidate], box_ids[is_candidate], overlaps[is_candidate]
