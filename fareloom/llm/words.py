"""Vectorized 64-bit hashing of words and word shingles in batches of UTF-8 texts."""

from __future__ import annotations

import numpy as np
import xxhash

from fareloom.llm.ragged import RaggedArray, concat_ranges

SPACE = ord(" ")
# Byte translation tables that lowercase A-Z and map every separator to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
ALPHANUMERIC_SPLIT_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    windows = sliding_uint64(data)
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    offset, pending = 8, np.flatnonzero(lengths > 8)
    while len(pending) and offset < _LONG_SPAN_BYTES:
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        offset = offset + 8
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def find_word_spans(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets and lengths of each text's words, treating space as the only separator."""
    in_word = texts.values != SPACE
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), lengths


def hash_words(texts: RaggedArray, split_table: bytes) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    normalized = texts.with_values(translate(texts.values, split_table))
    starts, lengths = find_word_spans(normalized)
    return starts.with_values(hash_spans(normalized.values, starts.values, lengths))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's `width`-word shingles in order. A shorter text has one shingle, or none if it has no words."""
    lengths = words.lengths
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    combined = padded[:n_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[shift : shift + n_windows]
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    return RaggedArray.from_lengths(
        mix64(combined[concat_ranges(starts, counts)]), counts
    )
