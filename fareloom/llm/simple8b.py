"""Simple-8b (Anh and Moffat, 2010): a word-aligned codec for token ids, with vectorised encoding and decoding.

The top four bits of each 64-bit word are a selector that gives the count and bit width of the ids packed into the other
60 bits. Ids are encoded in word-aligned blocks, and block offsets allow any block to be decoded independently. Ids that
need more than 20 bits are stored separately and replaced with an escape marker, so a rare large id does not reduce the
packing density of its word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fareloom.llm.ragged import lengths_to_offsets

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_SIZE = 1024
ESCAPE = (1 << 20) - 1


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. Entries `i` and `i + 1` of the offset arrays delimit block `i` in `words` and `escapes`."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word without crossing a block boundary."""
    escape_positions = np.flatnonzero(ids >= ESCAPE)
    clamped_ids = np.minimum(ids, ESCAPE)
    best_selectors = _find_best_selectors(clamped_ids)
    word_starts = _find_word_starts(best_selectors)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS)) * SELECTOR_BIT_WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        selected_starts = word_starts[word_indices]
        selected_words = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            selected_words |= clamped_ids[selected_starts + slot].astype(
                np.uint64
            ) << int(slot * SELECTOR_BIT_WIDTHS[selector])
        words[word_indices] = selected_words
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_SIZE), len(ids))
    return PackedIds(
        words,
        word_starts.searchsorted(block_bounds),
        ids[escape_positions],
        escape_positions.searchsorted(block_bounds),
    )


def decode(
    packed: PackedIds, first_block: int = 0, end_block: int | None = None
) -> np.ndarray:
    """Decode the ids in a range of blocks (all by default). Words with the same selector are unpacked together."""
    end_block = len(packed.word_offsets) - 1 if end_block is None else end_block
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    word_starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    ids = np.zeros(word_starts[-1], np.uint32)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS)) * SELECTOR_BIT_WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        bit_width = int(SELECTOR_BIT_WIDTHS[selector])
        selected_starts = word_starts[word_indices]
        selected_words = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            ids[selected_starts + slot] = (selected_words >> slot * bit_width) & (
                (1 << bit_width) - 1
            )
    ids[ids == ESCAPE] = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    return ids


def _find_best_selectors(ids: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most ids into a word starting there."""
    n_blocks = -(-len(ids) // BLOCK_SIZE)
    sentinel = np.iinfo(np.uint32).max
    blocks = np.full((n_blocks, BLOCK_SIZE + SELECTOR_COUNTS[0]), sentinel, np.uint32)
    blocks[:, :BLOCK_SIZE] = np.pad(
        ids, (0, n_blocks * BLOCK_SIZE - len(ids)), constant_values=sentinel
    ).reshape(-1, BLOCK_SIZE)
    window_max = blocks[:, :BLOCK_SIZE].copy()
    best_selectors = np.full(window_max.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        for shift in range(SELECTOR_COUNTS[selector + 1], SELECTOR_COUNTS[selector]):
            np.maximum(
                window_max, blocks[:, shift : shift + BLOCK_SIZE], out=window_max
            )
        # If this selector fits, so did all the previous ones (fewer, wider ids), so decrementing by one is enough.
        fits = window_max < 1 << int(SELECTOR_BIT_WIDTHS[selector])
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors.ravel()[: len(ids)]


def _find_word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, scanning all blocks in lockstep."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions += SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
