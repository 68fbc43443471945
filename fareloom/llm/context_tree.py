"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, from counts rather than a sequential pass.

Each byte is decomposed into eight binary decisions, each identified by the preceding bits prefixed with a 1. Every
decision has its own context tree, in which a child extends its parent's context by one older byte. A node assigns
its observed bits the weighted probability

    weighted = (KT + product of the children's weighted) / 2

where KT is the Krichevsky-Trofimov probability of its counts; a leaf uses KT alone. The next bit is predicted by
mixing the estimates along its path, weighting each node by KT's share of its weighted probability. None of this
depends on processing order, so counts can be aggregated across partitions, and subtrees are independent.

An n-gram packs a byte and its context into one integer, with the oldest byte most significant. A node's key holds the
context in its high bytes and the decision in its low byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from fareloom.llm.ragged import RaggedArray

# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text symbol.
BOUNDARY_BYTE = 0xFF
MAX_DEPTH = 6


@dataclass(frozen=True)
class TreeLevel:
    """The nodes with `depth` bytes of context, sorted by `keys` in ascending order.

    `tallies` holds each node's zero count, one count and log weighted probability. `trust` is the mixture weight of
    the node's own estimate in a prediction.
    """

    depth: int
    keys: np.ndarray
    tallies: np.ndarray
    trust: np.ndarray

    @classmethod
    def of_leaves(cls, ngrams: np.ndarray, counts: np.ndarray, depth: int) -> TreeLevel:
        keys, bits = extract_bit_decisions(ngrams)
        bit_counts = np.stack([((1 - bits) * counts).ravel(), (bits * counts).ravel()])
        keys, bit_counts = sum_by_key(keys.ravel(), bit_counts)
        return cls(
            depth,
            keys,
            np.vstack([bit_counts, kt_log_probability(*bit_counts)]),
            np.ones(len(keys)),
        )

    @classmethod
    def of_parents(
        cls, keys: np.ndarray, child_stats: np.ndarray, depth: int
    ) -> TreeLevel:
        """Build a parent level from the statistics of all its children, which may be partially aggregated."""
        keys, (zeros, ones, children_log_prob) = sum_by_key(
            truncate_context(keys, depth), child_stats
        )
        kt_log_prob = kt_log_probability(zeros, ones)
        log_total = np.logaddexp(kt_log_prob, children_log_prob)
        return cls(
            depth,
            keys,
            np.stack([zeros, ones, log_total - math.log(2)]),
            np.exp(kt_log_prob - log_total),
        )

    def up_to(self, min_depth: int) -> list[TreeLevel]:
        """Return this level and its ancestor levels with at least `min_depth` bytes of context."""
        levels = [self]
        while levels[-1].depth > min_depth:
            levels.append(
                TreeLevel.of_parents(
                    levels[-1].keys, levels[-1].tallies, levels[-1].depth - 1
                )
            )
        return levels


def extract_byte_ngrams(texts: RaggedArray, depth: int) -> RaggedArray:
    """Return each text's n-grams: one per byte, followed by one for the end-of-text symbol."""
    padded = np.insert(texts.values, np.repeat(texts.offsets, depth), BOUNDARY_BYTE)
    trailing_windows = np.ndarray(
        len(padded),
        ">u8",
        np.concatenate([np.zeros(7, np.uint8), padded]),
        strides=(1,),
    )
    is_target = padded != BOUNDARY_BYTE
    is_target[texts.offsets[1:] + depth * np.arange(1, len(texts) + 1)] = True
    ngrams = trailing_windows[is_target].astype(np.uint64)
    ngrams &= (1 << 8 * depth + 8) - 1
    return RaggedArray.from_lengths(ngrams, texts.lengths + 1)


def compute_code_lengths(ngrams: np.ndarray, levels: list[TreeLevel]) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte.

    `levels` must be ordered from the leaves to the root and contain every node on the n-grams' paths.
    """
    keys, bits = extract_bit_decisions(ngrams)
    prob_one = np.full(len(levels[0].keys), 0.5)
    for level in levels:
        nodes = level.keys.searchsorted(truncate_context(levels[0].keys, level.depth))
        zeros, ones, _ = level.tallies[:, nodes]
        prob_one += level.trust[nodes] * ((ones + 0.5) / (zeros + ones + 1) - prob_one)
    prob_one = prob_one[levels[0].keys.searchsorted(keys)]
    return -np.log2(np.where(bits, prob_one, 1 - prob_one)).sum(axis=0)


def extract_bit_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and observed bit for each of the eight decisions of each n-gram."""
    shifts = np.arange(7, -1, -1, dtype=np.uint64)[:, None]
    path = (ngrams & 0xFF | 0x100) >> shifts
    return ngrams >> 8 << 8 | path >> 1, (path & 1).astype(np.int8)


def truncate_context(keys: np.ndarray, depth: int) -> np.ndarray:
    """Return the keys of the ancestors with `depth` bytes of context."""
    return keys & (1 << 8 * depth + 8) - 1


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, np.array(
        [np.bincount(inverse, row, len(distinct)) for row in rows], np.float64
    )


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct], np.float64)[inverse]
