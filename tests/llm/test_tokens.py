from __future__ import annotations

import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from fareloom.llm import queries, simple8b, tokenizing
from fareloom.llm.ragged import RaggedArray
from fareloom.llm.token_files import (
    decode_frame,
    encode_frame,
    read_token_files,
    write_token_files,
)
from fareloom.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import (
    to_row_counter,
    make_docs_df,
    make_edge_case_docs,
    load_reference_tokenizer,
    make_random_text,
)
from tests.support import collect_rows

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [*"aZ7 \n\t.,'!é ́ ΣİßЖº×_<日🙂", "'s", "'ll", "  ", "the", "<|endoftext|>"]


@cache
def encoder_and_tokenizer(name: str):
    return Encoder(
        Path(tokenizer_path(name)).read_text(), end_id=1
    ), load_reference_tokenizer(name)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        token_ids.tolist()
        for token_ids in encoder.encode(
            RaggedArray.from_arrow(pa.array(texts, pa.string()))
        )
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
@settings(max_examples=1500, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    assert encoder._by_words
    assert encode_texts(encoder, texts) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@pytest.mark.parametrize("cuts_at_words", [True, False])
def test_encoding_handles_cache_overflow_and_different_pre_tokenizers(
    monkeypatch, cuts_at_words
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    tokenizer = load_reference_tokenizer(BYTE_LEVEL_TOKENIZER)
    rng = random.Random(1)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=not cuts_at_words
    )
    encoder = Encoder(tokenizer.to_str(), end_id=1)
    for _ in range(5):
        texts = [make_random_text(rng, 200, 500) + ".\nend", "", "x, y"]
        assert encode_texts(encoder, texts) == [
            [*tokenizer.encode(text).ids, 1] for text in texts
        ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 3, 8, 15, 16, 20, 21, 32]), st.integers(1, 700)
        ),
        max_size=6,
    )
)
@settings(max_examples=150, deadline=None)
def test_simple8b_packs_greedily_and_blocks_decode_independently(segments):
    rng = np.random.default_rng(len(segments))
    token_ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bits, size) for bits, size in segments)]
    ).astype(np.uint32)
    packed = simple8b.encode(token_ids)
    assert np.array_equal(simple8b.decode(packed), token_ids)
    expected_selectors = []
    for block_index, start in enumerate(range(0, len(token_ids), simple8b.BLOCK_SIZE)):
        remaining = token_ids[start : start + simple8b.BLOCK_SIZE]
        assert np.array_equal(
            simple8b.decode(packed, block_index, block_index + 1), remaining
        )
        remaining = np.minimum(remaining, simple8b.ESCAPE).tolist()
        while remaining:
            layouts = enumerate(
                zip(simple8b.SELECTOR_COUNTS, simple8b.SELECTOR_BIT_WIDTHS)
            )
            expected_selectors.append(
                next(
                    selector
                    for selector, (n, bits) in layouts
                    if n <= len(remaining) and max(remaining[:n]) < 1 << bits
                )
            )
            remaining = remaining[simple8b.SELECTOR_COUNTS[expected_selectors[-1]] :]
    assert (packed.words >> 60).tolist() == expected_selectors


def test_simple8b_escapes_sentinel_value_and_max_uint32():
    token_ids = np.array(
        [5, simple8b.ESCAPE, 2**32 - 1, simple8b.ESCAPE - 1], np.uint32
    )
    packed = simple8b.encode(token_ids)
    assert packed.escapes.tolist() == [simple8b.ESCAPE, 2**32 - 1]
    assert np.array_equal(simple8b.decode(packed), token_ids)


def test_decode_frame_rejects_truncated_frame():
    frame = encode_frame(
        pa.array([1]), RaggedArray.from_lengths(np.arange(9, dtype=np.uint32), [9])
    )
    with pytest.raises(ValueError, match="damaged"):
        decode_frame(frame[:-8])


def test_token_files_round_trip_preserves_rows_in_doc_id_order(any_spark, tmp_path):
    rng = random.Random(2)
    tokenizer = load_reference_tokenizer(BYTE_LEVEL_TOKENIZER)
    path = str(tmp_path / "token files %20")
    docs = make_edge_case_docs() + [
        (doc_id, make_random_text(rng, 30)) for doc_id in rng.sample(range(500), 200)
    ]
    write_token_files(
        make_docs_df(any_spark, docs),
        path,
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=0,
        frame_text_bytes=4000,
    )
    stored_rows = collect_rows(read_token_files(any_spark, path).orderBy("start"))
    expected = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 0], "<u4").tobytes())
        for doc_id, text in docs
    ]
    assert to_row_counter(
        (doc_id, token_ids) for doc_id, *_, token_ids in stored_rows
    ) == to_row_counter(expected)
    doc_ids, offsets, lengths, _ = zip(*stored_rows)
    assert list(doc_ids) == [None] * 3 + sorted(doc_ids[3:])
    assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
    with pytest.raises(FileExistsError):
        write_token_files(
            make_docs_df(any_spark, docs),
            path,
            tokenizer_path(BYTE_LEVEL_TOKENIZER),
            end_id=0,
        )


def test_token_files_round_trip_empty_input(spark, tmp_path):
    write_token_files(
        make_docs_df(spark, []),
        str(tmp_path / "none"),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=0,
    )
    assert collect_rows(read_token_files(spark, str(tmp_path / "none"))) == []


def test_stored_token_ids_query_matches_reference_checksums(spark, sample_dir):
    tokenizer = load_reference_tokenizer(BYTE_LEVEL_TOKENIZER)
    expected = []
    offset = 0
    for doc_id, text in sorted(
        collect_rows(
            queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
        )
    ):
        token_ids = np.array([*tokenizer.encode(text).ids, 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_row_counter(
        queries.stored_token_ids(spark, sample_dir)
    ) == to_row_counter(expected)
