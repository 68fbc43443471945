from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import queries
from fareloom.llm.bm25 import CorpusStatistics, ShardIndex
from fareloom.llm.packing import PackingSettings, pack_documents
from fareloom.llm.ragged import RaggedArray
from fareloom.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    to_row_counter,
    make_docs_df,
    make_edge_case_docs,
    load_reference_tokenizer,
    make_random_text,
)
from tests.support import as_pandas, collect_rows, make_session

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def pack(spark, docs, **settings):
    return pack_documents(
        make_docs_df(spark, docs),
        tokenizer_path(WORD_LEVEL_TOKENIZER),
        1,
        PackingSettings(term_bits=18, **settings),
    )


def test_shard_index_scores_match_bm25_with_global_statistics(spark):
    rng = random.Random(1)
    texts = [
        f"{make_random_text(rng, rng.randrange(1, 200), 80)} {make_random_text(rng, 15, 400, 'rare')}"
        for _ in range(80)
    ]
    corpus_stats = CorpusStatistics.of(
        make_docs_df(spark, enumerate(texts)), term_bits=22
    )
    term_freqs = [Counter(text.split()) for text in texts]
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25_weight(term: str, tf: Counter) -> float:
        doc_freq = sum(term in other_tf for other_tf in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    index = ShardIndex(RaggedArray.from_arrow(pa.array(texts[:60])), corpus_stats)
    for query_idx in range(5):
        expected = [
            sum(bm25_weight(term, tf) for term in term_freqs[query_idx])
            for tf in term_freqs[:60]
        ]
        assert np.delete(index.scores(query_idx), query_idx) == pytest.approx(
            np.delete(expected, query_idx), rel=1e-5
        )


def test_packs_every_token_exactly_once_without_gaps(any_spark):
    rng = random.Random(2)
    tokenizer = load_reference_tokenizer(WORD_LEVEL_TOKENIZER)
    docs = make_edge_case_docs() + [
        (doc_id, make_random_text(rng, rng.randrange(60))) for doc_id in range(300)
    ]
    segments = (
        pack(any_spark, docs, window=256, shard_bytes=40_000)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    actual, sequence_lengths = Counter(), Counter()
    for segment in segments:
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length == len(ids) > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
        actual.update(
            (segment.doc_id, segment.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, segment.start)
        )
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in docs
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert max(
        sequence_lengths.values()
    ) == 256 and sequence_lengths.total() > 0.98 * 256 * len(sequence_lengths)


def test_adjacent_documents_share_topic_across_shards(spark):
    rng = random.Random(3)
    docs = [
        (
            n,
            f"{make_random_text(rng, 12, 6, f't{n % 20}x')} {make_random_text(rng, 12, 20)}",
        )
        for n in range(1200)
    ]
    segments = as_pandas(
        pack(spark, docs, window=512, shard_bytes=40_000).orderBy(
            "sequence_id", "offset"
        )
    )
    has_predecessor = segments.offset > 0
    assert (segments.sequence_id // 2**32).nunique() > 2
    assert ((segments.doc_id % 20).diff()[has_predecessor] == 0).mean() > 0.8
    assert to_row_counter(pack(spark, docs, shard_bytes=40_000)) == to_row_counter(
        pack(spark, docs[::-1], shard_bytes=40_000)
    )
    assert (
        segments.bm25[~has_predecessor].isna().all()
        and not (segments.bm25.diff() > 0).any()
    )


@pytest.mark.parametrize("doc_id", ["id", "7L"], ids=["own ids", "one id"])
def test_large_duplicate_group_does_not_skew_shards(spark, doc_id):
    session = make_session(spark, {"spark.sql.files.openCostInBytes": "1"})
    docs_df = session.range(0, 4000, 1, 40).selectExpr(
        f"{doc_id} AS doc_id", "repeat('the same short text ', 5) AS text"
    )
    segments = as_pandas(
        pack_documents(
            docs_df,
            tokenizer_path(WORD_LEVEL_TOKENIZER),
            1,
            PackingSettings(shard_bytes=100_000, term_bits=18),
        )
    )
    assert (segments.sequence_id // 2**32).value_counts(normalize=True).max() < 0.4


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_empty_text(spark, docs):
    assert sorted(collect_rows(pack(spark, docs).select("doc_id", "length"))) == [
        (doc_id, 1) for doc_id, _ in docs
    ]


def test_packed_sequences_query_checksums_match_reference_tokens(spark, sample_dir):
    tokenizer = load_reference_tokenizer(WORD_LEVEL_TOKENIZER)
    docs = collect_rows(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in docs
    }
    segments = queries.packed_sequences(spark, sample_dir).collect()
    assert all(
        zlib.crc32(token_ids[segment.doc_id][segment.start :][: segment.length])
        == segment.ids_crc32
        for segment in segments
    )
    assert len({segment.sequence_id for segment in segments}) == math.ceil(
        sum(map(len, token_ids.values())) / 2048
    )
