from __future__ import annotations

import random

import pytest

from fareloom.llm import queries
from fareloom.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    find_contamination,
)
from fareloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    Doc,
    to_row_counter,
    apply_random_edits,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    extract_shingles,
)
from tests.support import collect_rows

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = rb"[a-z0-9\x80-\xff]+"


def brute_force_contamination(
    docs: list[Doc], items: list[Doc], threshold: float
) -> list[tuple]:
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := extract_shingles(text, 5, WORD_PATTERN))
    ]
    return [
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text, 5, WORD_PATTERN)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]


@pytest.mark.parametrize(
    "settings",
    [ContainmentSettings(), ContainmentSettings(threshold=0.5, block_bytes=5000)],
    ids=str,
)
def test_detects_intact_edited_and_split_items_of_varying_length(any_spark, settings):
    rng = random.Random(1)
    items = [
        (n, make_random_text(rng, size))
        for n, size in enumerate([5, 6, 8, 13, 20, 37, 60, 100, 150, 700, 900])
    ]
    docs = make_edge_case_docs() + [(n, make_random_text(rng, 300)) for n in range(20)]
    for n, text in items:
        midpoint = text.index(" ", len(text) // 2)
        docs += [
            (
                100 + n,
                f"{make_random_text(rng, 5000)} {text.upper().replace(' ', ', ')}! {make_random_text(rng, 2000)}",
            ),
            (
                200 + n,
                f"{make_random_text(rng, 40)} {apply_random_edits(rng, text, 1 + len(text) // 150)}",
            ),
            (
                300 + n,
                f"{text[midpoint:]} {make_random_text(rng, 900)} {text[:midpoint]}",
            ),
        ]
    items += [
        items[3],
        (None, items[4][1]),
        (50, None),
        (51, ""),
        (52, "Two words?"),
        (53, "?!"),
    ]
    docs_df = make_docs_df(any_spark, docs)
    benchmark_df = create_local_dataframe(any_spark, items, ITEMS_SCHEMA)

    expected = brute_force_contamination(docs, items, settings.threshold)
    assert to_row_counter(
        find_contamination(docs_df, benchmark_df, settings)
    ) == to_row_counter(expected)
    clean_docs = [doc for doc in docs if doc[0] not in {match[0] for match in expected}]
    assert to_row_counter(
        drop_contaminated(docs_df, benchmark_df, settings)
    ) == to_row_counter(make_docs_df(any_spark, clean_docs))


def test_detects_long_item_among_many_short_documents(spark):
    long_text = make_random_text(random.Random(2), 300_000)
    docs_df = make_docs_df(
        spark, [(-1, long_text), *((n, f"short text {n}") for n in range(20_000))]
    )
    assert collect_rows(
        find_contamination(
            docs_df, create_local_dataframe(spark, [(7, long_text)], ITEMS_SCHEMA)
        ).select("doc_id")
    ) == [(-1,)]


def test_empty_input_returns_no_matches(spark):
    docs_df = make_docs_df(spark, make_edge_case_docs())
    empty_benchmark_df = create_local_dataframe(spark, [], ITEMS_SCHEMA)
    assert to_row_counter(
        drop_contaminated(docs_df, empty_benchmark_df)
    ) == to_row_counter(docs_df)
    assert (
        collect_rows(
            find_contamination(
                make_docs_df(spark, []),
                create_local_dataframe(spark, [(1, "a b c d e")], ITEMS_SCHEMA),
            )
        )
        == []
    )


def test_benchmark_leaks_query_matches_brute_force(spark, sample_dir):
    docs = collect_rows(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    expected = brute_force_contamination(
        docs,
        collect_rows(queries.read_corpus_table(spark, sample_dir, "benchmark")),
        0.8,
    )
    assert expected and to_row_counter(
        queries.benchmark_leaks(spark, sample_dir)
    ) == to_row_counter(expected)
