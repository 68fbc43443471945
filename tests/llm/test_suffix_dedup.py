from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import queries
from fareloom.llm.anchors import select_sparse_anchors
from fareloom.llm.ragged import RaggedArray
from fareloom.llm.suffix_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from fareloom.llm.suffix_runs import front_code, merge_runs
from tests.llm.corpus import (
    Doc,
    to_row_counter,
    apply_random_edits,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
)
from tests.support import collect_rows


def brute_force_dedup(docs: list[Doc], window_size: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        text[i : i + window_size]
        for _, text in encoded_docs
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def collect_dedup_results(
    spark, docs: list[Doc], dedup_settings: SubstringDedupSettings
) -> Counter:
    rows = collect_rows(
        remove_duplicate_substrings(make_docs_df(spark, docs), dedup_settings)
    )
    return to_row_counter(
        (*fields, tuple(tuple(span.values()) for span in spans), deduped_text)
        for *fields, spans, deduped_text in rows
    )


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8).map(sorted),
        max_size=7,
    )
)
@settings(max_examples=500, deadline=None)
def test_merge_runs_matches_front_coding_of_sorted_input(runs):
    merged = list(merge_runs([front_code(run) for run in runs]))
    sorted_strings = sorted(string for run in runs for string in run)
    run_iterators = [iter(run) for run in runs]
    assert [entry[1:] for entry in merged] == list(front_code(sorted_strings))
    assert [
        next(run_iterators[run_index]) for run_index, *_ in merged
    ] == sorted_strings


def test_each_window_has_one_anchor_and_anchors_are_sparse():
    texts = RaggedArray.from_arrow(
        pa.array(["short", make_random_text(random.Random(1), 20_000), "", "x" * 200])
    )
    anchors = select_sparse_anchors(texts, 200)
    window_starts = [
        offset
        for start, end in zip(anchors.start, anchors.end)
        for offset in range(start, end - 199)
    ]
    assert window_starts == [*range(5, texts.offsets[2] - 199), texts.offsets[3]]
    assert len(anchors) < len(texts.values) / 50


@pytest.mark.parametrize("hot_count", [10_000, 3], ids=["sparse", "hot prefixes"])
def test_injected_duplicates_and_edge_cases_match_brute_force(spark, hot_count):
    rng = random.Random(2)
    passage = make_random_text(rng, 120)
    base_text = make_random_text(rng, 400)
    docs = make_edge_case_docs() + [
        (n, f"{make_random_text(rng, n)} {passage} {make_random_text(rng, 30)}")
        for n in range(25)
    ]
    docs += [(100 + n, apply_random_edits(rng, base_text, 6)) for n in range(10)]
    for size in (199, 200, 201):
        shared_text = make_random_text(rng, 60)[:size]
        docs += [
            (size, f"{make_random_text(rng, 50)}<{shared_text}>"),
            (size, f"[{shared_text}]{make_random_text(rng, 50)}"),
        ]
    full_text = make_random_text(rng, 50)
    docs += [
        (300, full_text[:150]),
        (301, full_text[150:]),
        (302, full_text),
        (303, f"{full_text[::-1]} | {full_text[::-1]}"),
    ]
    assert collect_dedup_results(
        spark, docs, SubstringDedupSettings(200, hot_count, bundle_bytes=6000)
    ) == to_row_counter(brute_force_dedup(docs, 200))


@pytest.mark.parametrize("hot_count", [10_000, 20], ids=["sparse", "hot prefixes"])
def test_random_text_over_binary_alphabet_matches_brute_force(large_spark, hot_count):
    rng = random.Random(3)
    docs = [
        (n, "".join(rng.choices("ab", [2, 1], k=rng.randrange(300))))
        for n in range(120)
    ]
    assert collect_dedup_results(
        large_spark, docs, SubstringDedupSettings(24, hot_count, bundle_bytes=3000)
    ) == to_row_counter(brute_force_dedup(docs, 24))


def test_adjacent_identical_documents_are_each_deduplicated(spark):
    docs = list(enumerate([make_random_text(random.Random(4), 100)] * 30))
    assert collect_dedup_results(
        spark, docs, SubstringDedupSettings()
    ) == to_row_counter(brute_force_dedup(docs, 200))


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "too short")]], ids=["no rows", "no windows"]
)
def test_handles_empty_input_and_documents_shorter_than_window(spark, docs):
    assert collect_dedup_results(
        spark, docs, SubstringDedupSettings()
    ) == to_row_counter(brute_force_dedup(docs, 200))


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    docs = collect_rows(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    assert to_row_counter(
        queries.repeated_passages(spark, sample_dir)
    ) == to_row_counter(
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force_dedup(docs, 200)
    )
