"""Document-level statistics that distinguish prose from boilerplate, all-caps text, symbol noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from fareloom.llm.ragged import RaggedArray, mark_run_starts
from fareloom.llm.tasks import make_text_udf
from fareloom.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    hash_spans,
    hash_shingles,
    translate,
    find_word_spans,
)

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
    "space_share",
    "short_word_share",
    "non_letter_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
)

(
    _LETTER,
    _UPPER,
    _DIGIT,
    _PUNCTUATION,
    _EXCLAMATION,
    _SPACE,
    _LINE_BREAK,
    _SYMBOL,
    _CONTINUATION,
) = range(9)
_BYTES_BY_CLASS = {
    _LETTER: string.ascii_lowercase.encode() + bytes(range(0xC3, 0xF0)),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _PUNCTUATION: b".,;:?'\"()-",
    _EXCLAMATION: b"!",
    _SPACE: b" \t\r",
    _LINE_BREAK: b"\n",
    _CONTINUATION: bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _SYMBOL,
    )
    for byte in range(256)
)


def text_statistics(text: Column | str) -> Column:
    """Compute the statistics in `STATISTIC_NAMES` as an array of finite doubles, all zero for null or empty text."""
    return make_text_udf(_compute_statistics, "array<double>")(text)


def _compute_statistics(texts: RaggedArray) -> pa.Array:
    byte_classes = translate(texts.values, _BYTE_CLASS_TABLE)
    n_classes = _CONTINUATION + 1
    class_counts = (
        np.bincount(
            texts.owners * n_classes + byte_classes, minlength=len(texts) * n_classes
        )
        .reshape(-1, n_classes)
        .T
    )
    n_chars = np.maximum(texts.lengths - class_counts[_CONTINUATION], 1)

    normalized_texts = texts.with_values(
        translate(texts.values, WHITESPACE_SPLIT_TABLE)
    )
    word_starts, word_lengths = find_word_spans(normalized_texts)
    word_hashes = word_starts.with_values(
        hash_spans(normalized_texts.values, word_starts.values, word_lengths)
    )
    n_words = np.maximum(word_hashes.lengths, 1)
    distinct_words, word_counts = word_hashes.tally()
    is_consecutive_duplicate = ~mark_run_starts(word_hashes.values) & ~mark_run_starts(
        word_hashes.owners
    )

    def average_per_word(values: np.ndarray) -> np.ndarray:
        return word_hashes.with_values(values).sums() / n_words

    def compute_duplicate_ngram_ratio(ngram_size: int) -> np.ndarray:
        shingles = hash_shingles(word_hashes, ngram_size)
        return (shingles.lengths - shingles.tally()[0].lengths) / n_words

    statistics = {
        "log_words": np.log1p(word_hashes.lengths),
        "log_word_length": np.log1p(average_per_word(word_lengths)),
        "log_words_per_line": np.log1p(
            word_hashes.lengths / (class_counts[_LINE_BREAK] + 1)
        ),
        "upper_case_share": class_counts[_UPPER] / n_chars,
        "digit_share": class_counts[_DIGIT] / n_chars,
        "punctuation_share": class_counts[_PUNCTUATION] / n_chars,
        "exclamation_share": class_counts[_EXCLAMATION] / n_chars,
        "symbol_share": class_counts[_SYMBOL] / n_chars,
        "space_share": class_counts[_SPACE] / n_chars,
        "short_word_share": average_per_word(word_lengths <= 3),
        "non_letter_word_share": average_per_word(
            byte_classes[word_starts.values] > _UPPER
        ),
        "stutter_share": average_per_word(is_consecutive_duplicate),
        "top_word_share": distinct_words.with_values(word_counts - 1).reduce(
            np.maximum, np.int64
        )
        / n_words,
        "repeated_word_share": (word_hashes.lengths - distinct_words.lengths) / n_words,
        "repeated_pair_share": compute_duplicate_ngram_ratio(2),
        "repeated_phrase_share": compute_duplicate_ngram_ratio(5),
    }
    feature_matrix = np.column_stack([statistics[name] for name in STATISTIC_NAMES])
    return pa.FixedSizeListArray.from_arrays(
        pa.array(feature_matrix.ravel()), len(STATISTIC_NAMES)
    ).cast(pa.list_(pa.float64()))
