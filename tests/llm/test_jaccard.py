from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fareloom.llm import jaccard, queries
from fareloom.llm.components import connected_components
from fareloom.llm.count_tree import BoundingBoxes, CountTree, count_vector
from fareloom.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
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


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def brute_force_duplicate_groups(
    docs: list[Doc], settings: SimilaritySettings
) -> list[list[tuple]]:
    """Return the expected output rows for each near-duplicate group."""
    shingle_sets = [extract_shingles(text, settings.width) for _, text in docs]
    edges = []
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and n_shared >= settings.threshold * (
            len(left) + len(right) - n_shared
        ):
            edges.append((i, j))
    results = []
    for group in find_connected_components(range(len(docs)), edges):
        min_doc_id = min(
            (docs[idx][0] for idx in group if docs[idx][0] is not None), default=None
        )
        results.append(
            [(docs[idx][0], len(shingle_sets[idx]), min_doc_id) for idx in group]
        )
    return results


def make_near_duplicate_docs() -> list[Doc]:
    """Return the edge-case documents plus several kinds of near duplicates.

    Includes a high-similarity cluster, a cluster near the threshold, a chain of successive edits,
    exact duplicates, and documents that only share a passage.
    """
    rng = random.Random(1)
    similar_base, borderline_base, chain_text, passage = (
        make_random_text(rng, size) for size in (300, 120, 200, 80)
    )
    texts = [apply_random_edits(rng, similar_base, 1) for _ in range(70)] + [
        apply_random_edits(rng, borderline_base, rng.randrange(1, 4)) for _ in range(70)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(25)]
    texts += [
        f"{passage} {make_random_text(rng, rng.randrange(1, 30), 4)}" for _ in range(60)
    ] + [similar_base.upper()] * 30
    return make_edge_case_docs() + list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "settings",
    [
        SimilaritySettings(),
        SimilaritySettings(
            3, Fraction(9, 10), first_cell=2, cell=8, bundle_bytes=20_000
        ),
    ],
    ids=["usual", "tiny cells"],
)
def test_groups_match_brute_force(any_spark, settings):
    docs = make_near_duplicate_docs()
    expected = [
        row for group in brute_force_duplicate_groups(docs, settings) for row in group
    ]
    assert to_row_counter(
        find_near_duplicate_groups(make_docs_df(any_spark, docs), settings)
    ) == to_row_counter(expected)


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", SimilaritySettings()),
        (
            "large_spark",
            SimilaritySettings(3, Fraction(9, 10), cell=8, bundle_bytes=20_000),
        ),
    ],
    ids=["usual", "tiny cells"],
)
def test_join_pairs_and_link_counts_match_brute_force(request, session, settings):
    docs = make_near_duplicate_docs()
    docs += [(None, f"{docs[-1][1]} nameless"), (docs[-1][0], f"{docs[-1][1]} twin")]
    shingle_sets = [
        frozenset(extract_shingles(text, settings.width)) for _, text in docs
    ]
    class_ids = {
        shingles: min(
            (
                doc[0]
                for doc, other in zip(docs, shingle_sets)
                if other == shingles and doc[0] is not None
            ),
            default=None,
        )
        for shingles in shingle_sets
        if shingles
    }
    expected_pairs = []
    n_links = {shingles: shingle_sets.count(shingles) - 1 for shingles in class_ids}
    for shingles, other in combinations(class_ids, 2):
        n_shared = len(shingles & other)
        if n_shared >= settings.threshold * (
            union_size := len(shingles) + len(other) - n_shared
        ):
            ids = sorted(
                (class_ids[shingles], class_ids[other]),
                key=lambda doc_id: (doc_id is None, doc_id),
            )
            expected_pairs.append((*ids, n_shared, n_shared / union_size))
            n_links[shingles] += shingle_sets.count(other)
            n_links[other] += shingle_sets.count(shingles)

    result = jaccard_join(
        make_docs_df(request.getfixturevalue(session), docs), settings
    )
    assert len(expected_pairs) > 2000
    assert to_row_counter(
        result.pairs.select("class_id", "partner_id", "n_shared", "jaccard")
    ) == to_row_counter(expected_pairs)
    expected_counts = [
        (doc_id, class_ids.get(shingles, doc_id), n_links.get(shingles, 0))
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]
    assert to_row_counter(result.link_counts()) == to_row_counter(expected_counts)


def test_single_edge_at_threshold_merges_two_groups(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(110)]
    group_bases = [words[:100], words[10:]]
    texts = [
        " ".join([*base, f"own{rng.random()}", f"own{rng.random()}"])
        for base in group_bases
        for _ in range(60)
    ]
    docs = list(enumerate([*texts, *map(" ".join, group_bases)]))
    for threshold, n_groups in ((Fraction(90, 110), 1), (Fraction(91, 110), 2)):
        groups_df = find_near_duplicate_groups(
            make_docs_df(spark, docs), SimilaritySettings(1, threshold)
        )
        assert groups_df.select("component_id").distinct().count() == n_groups


def test_large_near_duplicate_group_needs_few_verifications_per_document(
    spark, monkeypatch
):
    def count_and_verify(pairs_df, *args, original_verify=jaccard._verified):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    rng, pair_counts = random.Random(5), []
    base_text = make_random_text(rng, 400)
    variants = [apply_random_edits(rng, base_text, 2) for _ in range(300)]
    docs = list(
        enumerate(
            f"{variant} end{rng.random()}" for variant in variants for _ in range(6)
        )
    )
    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert to_row_counter(
        find_near_duplicate_groups(make_docs_df(spark, docs)).select("component_id")
    ) == {(0,): len(docs)}
    assert sum(pair_counts) < 5 * len(docs)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_near_duplicate_docs()
    docs_df = make_docs_df(spark, docs)
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = to_row_counter(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and actual <= to_row_counter(
        docs_df
    )
    assert to_row_counter(row[0] for row in actual.elements()) == to_row_counter(
        g[0][2] for g in brute_force_duplicate_groups(docs, SimilaritySettings())
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, " "), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_has_no_near_duplicates(spark, docs):
    assert sorted(
        collect_rows(find_near_duplicate_groups(make_docs_df(spark, docs)))
    ) == [(doc_id, 0, doc_id) for doc_id, _ in docs]
    assert drop_near_duplicates(make_docs_df(spark, docs)).count() == len(docs)
    result = jaccard_join(make_docs_df(spark, docs))
    assert result.pairs.isEmpty() and sorted(collect_rows(result.link_counts())) == [
        (doc_id, doc_id, 0) for doc_id, _ in docs
    ]


@pytest.mark.parametrize(
    "size", [40, 80_000], ids=["small sets", "counts beyond a byte"]
)
def test_count_tree_finds_all_similar_pairs_within_cell(size):
    rng = np.random.default_rng(3)
    bases = rng.integers(0, 2**63, (5, size), dtype=np.uint64)
    sets = [bases[n % 5][rng.random(size) < rng.uniform(0.8, 1)] for n in range(40)]
    counts, excess = map(np.array, zip(*map(count_vector, sets)))
    sizes = np.array(list(map(len, sets)))
    nodes = np.arange(len(sets))
    boxes = BoundingBoxes.of_sets(counts, excess, sizes, nodes % 2, nodes, sizes)
    candidates = {
        pair
        for *pairs, _ in CountTree(boxes).search(boxes, Fraction(4, 5))
        for pair in zip(*pairs)
    }
    related_pairs = {
        (a, b) for a in nodes for b in nodes if a != b and a % 10 == b % 10
    }
    similar_pairs = {
        (a, b)
        for a, b in related_pairs
        if 9 * len(np.intersect1d(sets[a], sets[b], True)) >= 4 * sizes[[a, b]].sum()
    }
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and all(a % 2 == b % 2 for a, b in candidates)
    )
    assert size > 256 or candidates <= related_pairs


def test_connected_components_handles_path_and_star_graphs(spark):
    rng = random.Random(4)
    node_ids = rng.sample(range(10**6), 400)
    edges = [(node_ids[n], node_ids[n + 1]) for n in range(150)] + [
        (node_ids[200], node_ids[n]) for n in range(201, 330)
    ]
    edges += [(node_ids[n], node_ids[n + 1]) for n in range(340, 398, 2)] * 2
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node long, partner long"), finish_edges=40
    )
    actual = defaultdict(set)
    for node, component in collect_rows(components_df):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == find_connected_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    docs = collect_rows(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    expected = [
        row
        for group in brute_force_duplicate_groups(
            docs, SimilaritySettings(3, Fraction(9, 10))
        )
        for row in group
    ]
    assert to_row_counter(queries.near_duplicates(spark, sample_dir)) == to_row_counter(
        expected
    )
