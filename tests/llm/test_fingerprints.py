from __future__ import annotations

import random

import pytest

from fareloom.llm.fingerprints import (
    GEAR_TABLE,
    ChunkingSettings,
    containment,
    fingerprint,
    fingerprint_documents,
)
from fareloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    to_row_counter,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
)
from tests.support import collect_rows


def rolling_chunks(
    text: str | None, settings: ChunkingSettings = ChunkingSettings()
) -> set[bytes]:
    chunks, chunk, rolling_hash = set(), b"", 0
    for byte in (text or "").encode():
        chunk = chunk + bytes([byte])
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % (1 << 16)
        threshold = settings.limits[len(chunk) >= settings.usual]
        if len(chunk) == settings.largest or (
            len(chunk) >= settings.smallest and rolling_hash < threshold
        ):
            chunks.add(chunk)
            chunk, rolling_hash = b"", 0
    return (chunks | {chunk}) - {b""}


def compute_containment_scores(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = create_local_dataframe(spark, pairs, "own string, other string")
    return [
        score
        for (score,) in collect_rows(
            pairs_df.select(containment(fingerprint("own"), fingerprint("other")))
        )
    ]


def test_containment_matches_rolling_hash_reference(spark):
    pairs = [
        (text, f"lead {text[: 2 * len(text) // 3]} tail")
        for _, text in make_edge_case_docs()
        if text
    ]
    chunked_pairs = [
        (rolling_chunks(left), rolling_chunks(right)) for left, right in pairs
    ]
    expected = [
        sum(map(len, left & right)) / sum(map(len, left))
        for left, right in chunked_pairs
    ]
    assert compute_containment_scores(spark, pairs) == pytest.approx(expected)


def test_containment_is_shift_resistant_and_asymmetric(spark):
    rng = random.Random(1)
    text = make_random_text(rng, 1000)
    other = make_random_text(rng, 3000)
    identical, shifted, subset, superset, unrelated = compute_containment_scores(
        spark,
        [
            (text, text),
            (text, f"x{text}"),
            (text, other + text),
            (other + text, text),
            (text, other),
        ],
    )
    assert (
        identical == 1
        and shifted > 0.95
        and subset > 0.9
        and 0.2 < superset < 0.3
        and unrelated == 0
    )


def test_empty_text_matches_only_empty_text(spark):
    assert compute_containment_scores(
        spark, [(None, ""), ("", "word"), ("word", None)]
    ) == [1, 0, 0]


def test_fingerprint_depends_only_on_text(spark):
    docs = make_edge_case_docs()
    fingerprints_df = fingerprint_documents(make_docs_df(spark, docs))
    reordered_df = create_local_dataframe(
        spark, docs[::-1], "doc_id long, text string"
    ).coalesce(1)
    assert to_row_counter(fingerprints_df) == to_row_counter(
        reordered_df.select("doc_id", fingerprint("text"))
    )
    assert collect_rows(fingerprint_documents(make_docs_df(spark, []))) == []


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError, match="chunk sizes"):
        ChunkingSettings(smallest=8)
