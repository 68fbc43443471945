from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from fareloom.llm import queries
from fareloom.llm.context_tree import TreeLevel, compute_code_lengths
from fareloom.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    Doc,
    make_docs_df,
    to_lowercase_bytes,
    make_edge_case_docs,
    make_random_text,
)
from tests.support import as_pandas, assert_same_rows, collect_rows


class SequentialCTWModel:
    """Reference implementation of the original context-tree weighting, updating the context path one bit at a time."""

    def __init__(self, depth: int):
        self.depth = depth
        # Per node: counts of zeros and ones, then the estimated, children's and weighted log probabilities.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def bits(self, text: str | None) -> Iterator[tuple[bytes, str, int]]:
        symbols = b"\xff" * self.depth + to_lowercase_bytes(text) + b"\xff"
        for pos in range(self.depth, len(symbols)):
            bit_string = f"{symbols[pos]:08b}"
            yield from (
                (symbols[pos - self.depth : pos], bit_string[:i], int(bit_string[i]))
                for i in range(8)
            )

    def step(self, context: bytes, bit_prefix: str, bit: int, learn: bool) -> float:
        """Return the change in the root's weighted log probability after observing `bit`."""
        delta = 0.0
        for start in range(self.depth + 1):
            zeros, ones, log_estimate, log_children, prev_log_weighted = self.nodes[
                context[start:], bit_prefix
            ]
            log_estimate = log_estimate + math.log(
                ((zeros, ones)[bit] + 0.5) / (zeros + ones + 1)
            )
            log_children = log_children + delta
            log_weighted = (
                max(log_estimate, log_children)
                + math.log((1 + math.exp(-abs(log_estimate - log_children))) / 2)
                if start
                else log_estimate
            )
            delta = log_weighted - prev_log_weighted
            if learn:
                self.nodes[context[start:], bit_prefix] = (
                    zeros + 1 - bit,
                    ones + bit,
                    log_estimate,
                    log_children,
                    log_weighted,
                )
        return delta

    def score(self, text: str | None, learn: bool = False) -> float:
        return sum(
            self.step(*observation, learn) for observation in self.bits(text)
        ) / math.log(10)


def expected_unigram_rows(docs: list[Doc], held_out: list[bool]) -> list[tuple]:
    tokenized_docs = [[*to_lowercase_bytes(text).split(), None] for _, text in docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for (doc_id, _), is_held_out, tokens in zip(docs, held_out, tokenized_docs)
    ]


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_sequential_model(large_spark, depth):
    rng = random.Random(1)
    texts = [make_random_text(rng, rng.randrange(25), 40) for _ in range(45)] + [
        None,
        "",
        "Ünseen 🙂\0",
        "A",
        "a" * 200,
    ]
    model = SequentialCTWModel(depth)
    for doc_id, text in enumerate(texts):
        model.score(text, learn=doc_id % 4 != 3)
    scored_df = score_documents(
        make_docs_df(large_spark, enumerate(texts)),
        expr("doc_id % 4 = 3"),
        depth,
        bundle_bytes=600,
    )
    actual = as_pandas(scored_df.orderBy("doc_id"))
    assert list(actual.score) == pytest.approx(
        [model.score(text) for text in texts], rel=1e-6
    )
    assert list(actual.bits_per_byte * (actual.n_bytes + 1)) == pytest.approx(
        list(actual.score / -math.log10(2))
    )


def test_next_byte_probabilities_sum_to_one():
    ngrams = np.array(
        [
            context << 8 | byte
            for context in (0x6162, 0x6362, 0x6364)
            for byte in range(256)
        ],
        np.uint64,
    )
    counts = (
        np.random.default_rng(2).poisson(0.2, len(ngrams))
        * (np.arange(len(ngrams)) < 512)
        * 10**6
    )
    probabilities = 2 ** -compute_code_lengths(
        ngrams, TreeLevel.of_leaves(ngrams, counts, 2).up_to(0)
    )
    assert probabilities.reshape(3, 256).sum(axis=1) == pytest.approx(1)


def test_scores_edge_cases_and_treats_null_held_out_flag_as_training(spark):
    docs = make_edge_case_docs()
    scored_rows = collect_rows(
        score_documents(make_docs_df(spark, docs), expr("doc_id = 9002"))
    )
    assert_same_rows(
        [row[:6] for row in scored_rows],
        expected_unigram_rows(docs, [doc_id == 9002 for doc_id, _ in docs]),
    )
    assert all(-math.inf < row[6] < 0 for row in scored_rows)


@pytest.mark.parametrize(
    "docs", [[], [(1, "ab c"), (2, None)]], ids=["no rows", "no training rows"]
)
def test_untrained_model_scores_eight_bits_per_byte(spark, docs):
    scored_df = score_documents(make_docs_df(spark, docs), lit(True))
    assert collect_rows(scored_df.select("n_known", "base_score", "bits_per_byte")) == [
        (0, 0.0, 8.0)
    ] * len(docs)


def test_scores_query_matches_unigram_baseline_and_compresses_held_out_documents(
    spark, sample_dir
):
    docs = collect_rows(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs]
    scored_rows = collect_rows(queries.language_model_scores(spark, sample_dir))
    assert_same_rows(
        [row[:6] for row in scored_rows], expected_unigram_rows(docs, held_out)
    )
    assert np.median([row[-1] for row in scored_rows if row[1]]) < 3
