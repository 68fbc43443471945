"""Sparse suffix sampling with minimizers, sufficient to find every repeated window of a given length.

Each window is anchored at its minimizer: the position of the 8-byte sequence with the smallest hash, among those that
leave room for a prefix of a third of the window. The choice depends only on the window's bytes, so identical windows
have anchors at the same offset, and the suffixes there share at least that prefix. Adjacent windows usually share
an anchor, which leaves about three suffixes per window length instead of one per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fareloom.llm.bundles import factorize
from fareloom.llm.ragged import RaggedArray, mark_run_starts, concat_ranges
from fareloom.llm.words import GOLDEN_RATIO_64, hash_spans, sliding_uint64

MIN_WINDOW = 24
# Windows per batch, sized to fit in the CPU cache.
_STRIDE = 1 << 15


@dataclass(frozen=True)
class Anchors:
    """The suffix at `at` represents all windows in the byte range `start` to `end`; `key` is its prefix hash."""

    start: np.ndarray
    at: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, index: np.ndarray | slice) -> Anchors:
        return Anchors(*(column[index] for column in vars(self).values()))

    def followed_by(self, other: Anchors) -> Anchors:
        return Anchors(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )


def select_sparse_anchors(texts: RaggedArray, window_size: int) -> Anchors:
    """Select anchors that cover every window of every text exactly once."""
    prefix_length = window_size // 3
    byte_ngrams = sliding_uint64(texts.values)
    n_candidates = window_size - prefix_length + 1
    n_windows = max(len(texts.values) - window_size + 1, 0)
    run_start_batches = [np.empty(0, np.int64)]
    position_batches = [np.empty(0, np.int64)]
    for offset in range(0, n_windows, _STRIDE):
        minimizers = _leftmost_minima(
            byte_ngrams[offset : min(offset + _STRIDE, n_windows) + n_candidates - 1]
            * GOLDEN_RATIO_64,
            n_candidates,
        )
        change_indices = np.flatnonzero(mark_run_starts(minimizers))
        run_start_batches.append(offset + change_indices)
        position_batches.append(offset + minimizers[change_indices])
    run_starts, positions = np.concatenate(run_start_batches), np.concatenate(
        position_batches
    )
    run_starts, positions = (
        run_starts[is_new := mark_run_starts(positions)],
        positions[is_new],
    )
    text_end_indices = texts.offsets.searchsorted(positions, "right")
    start = np.maximum(run_starts, texts.offsets[text_end_indices - 1])
    end = np.minimum(
        np.append(run_starts, n_windows)[1:] - 1 + window_size,
        texts.offsets[text_end_indices],
    )
    start, positions, end = (
        column[end - start >= window_size] for column in (start, positions, end)
    )
    return Anchors(
        start,
        positions,
        end,
        hash_spans(texts.values, positions, np.full(len(positions), prefix_length)),
    )


def expand_to_windows(data: np.ndarray, anchors: Anchors, window_size: int) -> Anchors:
    """Expand `anchors` to one anchor per covered window, keyed by the hash of the full window."""
    start = concat_ranges(anchors.start, anchors.end - anchors.start - window_size + 1)
    return Anchors(
        start,
        start,
        start + window_size,
        hash_spans(data, start, np.full(len(start), window_size)),
    )


def deduplicate_anchors(data: np.ndarray, anchors: Anchors) -> tuple[Anchors, Anchors]:
    """Return the anchors deduplicated by the bytes they cover, and all anchors that have a duplicate."""
    _, codes = factorize(anchors.key)
    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    raw_bytes, seen = data.tobytes(), {}
    spans = zip(
        candidates.tolist(),
        anchors.start[candidates].tolist(),
        anchors.end[candidates].tolist(),
    )
    first_occurrence = np.arange(len(anchors))
    first_occurrence[candidates] = [
        seen.setdefault(raw_bytes[start:end], index) for index, start, end in spans
    ]
    group_sizes = np.bincount(first_occurrence, minlength=len(anchors))
    return anchors[group_sizes > 0], anchors[group_sizes[first_occurrence] > 1]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes, by their upper 32 bits."""
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)
