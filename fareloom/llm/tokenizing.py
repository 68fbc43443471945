"""Tokenize texts with a `tokenizers` definition file, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import reduce
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fareloom.llm.ragged import RaggedArray
from fareloom.llm.tasks import slice_by_size, broadcast_with_worker_cache
from fareloom.llm.words import translate

TOKEN_DTYPE = np.dtype("<u4")
MAX_DEFINITION_BYTES = 64 << 20
CACHE_BYTES = 32 << 20
_PART_BYTES = 3 << 20
_CALL_BYTES = 16 << 10
_EXPANDED_PIECES = 1 << 16

# Byte class flags. _LEAD marks the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_VISIBLE, _LETTER, _LEAD, _BLANK, _PUNCTUATION = (1 << bit for bit in range(5))
_BYTE_CLASS_TABLE = bytes(
    _VISIBLE * (0x21 <= byte <= 0x7E)
    | _LETTER * (chr(byte) in string.ascii_letters)
    | _LEAD * (0xC3 <= byte <= 0xDF)
    | _BLANK * (chr(byte) in " \n")
    | _PUNCTUATION * (chr(byte) in string.punctuation)
    for byte in range(256)
)
# Latin and Cyrillic letters, none of which has a context-dependent form.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)])))
_PROBE_WORDS = ("word", "Слово", "Éa", "42", "it's", "so!", "a_b-c", "thé", "end.")
_PROBE_TEXT = "".join(
    map("".join, product(_PROBE_WORDS, ("", " ", "  ", "\n", "\n\n", ",", ". ")))
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the worker's `Encoder`. Only the driver needs the file."""
    if os.path.getsize(path) > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer definition")
    return broadcast_with_worker_cache(
        spark, Encoder, Path(path).read_text(encoding="utf-8"), end_id
    )


class Encoder:
    """Encodes each text as the ids of `Tokenizer.encode(text, add_special_tokens=False)` followed by `end_id`.

    Special token strings in the input are treated as ordinary text. Texts are split into words whose ids are cached.
    If that split changes the tokenizer's output on a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known = pa.array([], pa.binary())
        self._known_ids = RaggedArray.from_lengths(np.empty(0, TOKEN_DTYPE), [])
        self._spellings = _spellings(self._tokenizer)
        self._plain_word = f"^ ?[{''.join(map(chr, self._spellings)).strip()}]+$"
        probe = RaggedArray.from_arrow(pa.array([_PROBE_TEXT]))
        segments = RaggedArray(probe.values, _find_word_boundaries(probe))
        self._by_words = np.array_equal(
            self._in_full(probe.to_arrow()).values,
            self._fresh(segments.to_arrow()).values,
        )
        if not self._by_words:
            self._spellings = {}

    def encode(self, texts: RaggedArray) -> RaggedArray:
        encoded_chunks = [
            self._encode_part(texts.rows(chunk))
            for chunk in slice_by_size(texts.lengths, _PART_BYTES)
        ]
        pa.default_memory_pool().release_unused()
        return reduce(
            RaggedArray.followed_by,
            encoded_chunks,
            RaggedArray.from_lengths(np.empty(0, TOKEN_DTYPE), []),
        )

    def _encode_part(self, texts: RaggedArray) -> RaggedArray:
        boundaries = _find_word_boundaries(texts) if self._by_words else texts.offsets
        segments = pc.dictionary_encode(
            RaggedArray(texts.values, boundaries).to_arrow()
        )
        vocabulary, codes = (
            self._cached(segments.dictionary),
            segments.indices.to_numpy(),
        )
        vocabulary = vocabulary.followed_by(
            RaggedArray.from_lengths(np.array([self._end_id], TOKEN_DTYPE), [1])
        )
        text_offsets = (
            np.searchsorted(boundaries, texts.offsets)
            if self._by_words
            else np.arange(len(boundaries))
        )
        codes = np.insert(codes, text_offsets[1:], len(vocabulary) - 1)
        lengths = RaggedArray(
            vocabulary.lengths[codes], text_offsets + np.arange(len(text_offsets))
        ).sums()
        chunk_starts = range(0, max(len(codes), 1), _EXPANDED_PIECES)
        ids = [
            vocabulary.take(codes[start : start + _EXPANDED_PIECES]).values
            for start in chunk_starts
        ]
        return RaggedArray.from_lengths(np.concatenate(ids), lengths)

    def _cached(self, segments: pa.Array) -> RaggedArray:
        """Encode distinct segments through the cache. Eviction keeps the older half, which holds the frequent words."""
        while (
            self._known.nbytes
            + self._known_ids.values.nbytes
            + self._known_ids.offsets[1:].nbytes
            > CACHE_BYTES
        ):
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids.take(
                np.arange(half)
            )
        segment_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = self._known_ids.followed_by(self._fresh(cache_misses))
        return self._known_ids.take(cache_indices)

    def _fresh(self, segments: pa.Array) -> RaggedArray:
        """Encode without the cache. Letter-only words are normalized here and go straight to the model (3x faster)."""
        if not self._spellings:
            return self._in_full(segments)
        is_plain = pc.match_substring_regex(
            segments.cast(pa.string()), self._plain_word
        ).to_numpy(zero_copy_only=False)
        words = (
            segments.filter(is_plain).cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in "\0".join([*words, ""]).translate(self._spellings).split("\0")[:-1]:
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        encoded = RaggedArray(
            np.array(ids, TOKEN_DTYPE), np.array(offsets)
        ).followed_by(self._in_full(segments.filter(~is_plain)))
        return encoded.take(
            np.where(is_plain, is_plain.cumsum(), len(words) + (~is_plain).cumsum()) - 1
        )

    def _in_full(self, segments: pa.Array) -> RaggedArray:
        ids = [np.empty(0, TOKEN_DTYPE)]
        lengths = [np.empty(0, np.int64)]
        for chunk in slice_by_size(pc.binary_length(segments).to_numpy(), _CALL_BYTES):
            strings = (
                segments[chunk]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(strings)
                )
            )
        return RaggedArray.from_lengths(np.concatenate(ids), np.concatenate(lengths))


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized and pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    has_added_words = not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if has_added_words or len(pre_tokenize("a a")) != 2:
        return {}
    words_by_letter = {letter: pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    letter_map = {
        ord(letter): words[0][1:-1]
        for letter, words in words_by_letter.items()
        if len(words) == 1
    }
    return {ord(" "): pre_tokenize("a a")[1][:-1], **letter_map}


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the sorted byte offsets of all text boundaries and of the word boundaries implied by character class.

    Word boundaries fall between a visible character and a space or newline, between an ASCII letter and punctuation,
    and after a single newline between visible characters.
    """
    classes = translate(texts.values, _BYTE_CLASS_TABLE)
    is_visible = classes & (_VISIBLE | _LEAD) > 0
    is_visible[1:] |= classes[:-1] == _LEAD
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (classes[1:] == _BLANK) | (
        classes[:-1] & _LETTER > 0
    ) & (classes[1:] & _PUNCTUATION > 0)
    is_boundary[2:-1] |= (
        is_visible[:-2] & (texts.values[1:-1] == ord("\n")) & is_visible[2:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
