"""Score documents with a context-tree weighting model trained on the corpus, alongside a word unigram baseline.

Neither model is broadcast, since both grow with the corpus. Each bundle of documents sends lookup requests for its
words and byte n-grams (see `bundles`), and the same requests carry the training counts. The context tree is partitioned
into subtrees by the two most recent bytes. Only the two levels above them, at most 257 x 255 nodes, are collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright

from fareloom.llm.bundles import (
    BUNDLE_BYTES,
    REQUEST_SCHEMA,
    Bundles,
    BundleKeys,
    aggregate_key_counts,
    reply_from_lookup,
    reply_with_totals,
    scatter,
    assign_slices,
)
from fareloom.llm.context_tree import (
    MAX_DEPTH,
    TreeLevel,
    sum_by_key,
    extract_byte_ngrams,
    compute_code_lengths,
    truncate_context,
)
from fareloom.llm.ragged import RaggedArray
from fareloom.llm.tasks import (
    select_id_and_text,
    broadcast_with_worker_cache,
    rebatch_by_key,
)
from fareloom.llm.words import WHITESPACE_SPLIT_TABLE, translate, hash_words
from fareloom.runtime import materialize, materialize_result

SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "n_bytes long, bits_per_byte double"
)
_SUBTREE_DEPTH = 2
_LOWER_CASE = bytes(range(256)).lower()
_END_TOKEN = 0


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 4, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then return the `SCORE_SCHEMA` columns for every row.

    `score` is the log10 probability of the text's bytes and end marker under context-tree weighting with `depth` bytes
    of context, and `bits_per_byte` is that code length divided by `n_bytes` + 1. The baseline's tokens are words split
    on ASCII whitespace and identified by a 64-bit hash, plus one end token. `base_score` is their log10 probability
    with additive smoothing of 0.5, `n_known` counts those seen in training, and `train_tokens` is the total number of
    training tokens. Both models lowercase A-Z.

    Null text is treated as empty, so only its end marker is scored. Duplicate rows each count in training and scoring,
    and ids do not affect the result. With no training rows, every bit has probability 0.5.
    """
    if not _SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(
            f"the depth must be from {_SUBTREE_DEPTH} to {MAX_DEPTH} bytes"
        )
    bundles = Bundles.of(
        select_id_and_text(docs, held_out.eqNullSafe(True).alias("held_out")),
        bundle_bytes,
    )
    n_slices = bundles.n_slices

    def extract_ngrams(texts: RaggedArray) -> RaggedArray:
        return extract_byte_ngrams(
            texts.with_values(translate(texts.values, _LOWER_CASE)), depth
        )

    token_counts = materialize(
        reply_with_totals(_requests(bundles, _tokenize), lambda totals: totals)
    )
    n_train, vocab_size = token_counts.selectExpr(
        "coalesce(sum(n_counted), 0)", "coalesce(sum(n_distinct), 0)"
    ).first()
    ngram_requests = _requests(bundles, extract_ngrams)
    code_lengths = materialize_result(
        docs.sparkSession,
        lambda: _reply_with_code_lengths(ngram_requests, depth, n_slices),
    )

    def look_up(
        keys: RaggedArray, replies: pa.Table, reply_type: str, dtype: type
    ) -> RaggedArray:
        matching_replies = replies.filter(replies["about"].to_numpy() == reply_type)
        return keys.with_values(
            BundleKeys(keys.values, n_slices).answers(matching_replies, dtype)
        )

    def score_bundle(
        _: int, rows: pa.Table, replies: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        texts = RaggedArray.from_arrow(rows["text"])
        bits = look_up(extract_ngrams(texts), replies, "grams", np.float32).sums()
        train_counts = look_up(_tokenize(texts), replies, "tokens", np.int64)
        probabilities = (train_counts.values + 0.5) / (n_train + 0.5 * (vocab_size + 1))
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].combine_chunks(),
                "held_out": rows["held_out"].combine_chunks(),
                "n_tokens": train_counts.lengths,
                "n_known": train_counts.with_values(train_counts.values > 0).sums(),
                "train_tokens": np.full(len(texts), n_train),
                "base_score": train_counts.with_values(np.log10(probabilities)).sums(),
                "score": -bits * math.log10(2),
                "n_bytes": texts.lengths,
                "bits_per_byte": bits / (texts.lengths + 1),
            }
        )

    replies = token_counts.select(
        *code_lengths.columns, lit("tokens").alias("about")
    ).union(code_lengths.select("*", lit("grams")))
    return bundles.meet(replies, score_bundle, SCORE_SCHEMA)


def _tokenize(texts: RaggedArray) -> RaggedArray:
    words = hash_words(texts, WHITESPACE_SPLIT_TABLE)
    return RaggedArray.from_lengths(
        np.insert(words.values, words.offsets[1:], _END_TOKEN), words.lengths + 1
    )


def _requests(
    bundles: Bundles, extract_keys: Callable[[RaggedArray], RaggedArray]
) -> DataFrame:
    """Build lookup requests for all keys in each bundle, counting occurrences in training rows only."""
    n_slices = bundles.n_slices

    def build_request(bundle_id: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = extract_keys(RaggedArray.from_arrow(rows["text"]))
        yield BundleKeys(keys.values, n_slices).request(
            bundle_id, np.repeat(~rows["held_out"].to_numpy(), keys.lengths)
        )

    return bundles.map(build_request, REQUEST_SCHEMA)


def _reply_with_code_lengths(
    requests: DataFrame, depth: int, n_slices: int
) -> DataFrame:
    """Reply with the code length, in bits, of each requested n-gram's last byte.

    A subtree has at most 256 ** (depth - 1) n-grams.
    """
    requests = materialize(requests)
    ngram_counts = materialize(aggregate_key_counts(requests))
    subtree_key = shiftright("key", 8).bitwiseAND((1 << 8 * _SUBTREE_DEPTH) - 1)
    by_subtree = (
        ngram_counts.withColumn("subtree", subtree_key)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
    )

    def build_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, list[TreeLevel]]]:
        for table in rebatch_by_key(batches, "subtree"):
            ngrams = table["key"].to_numpy().view(np.uint64)
            yield ngrams, TreeLevel.of_leaves(
                ngrams, table["count"].to_numpy(), depth
            ).up_to(_SUBTREE_DEPTH)

    def aggregate_subtree_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, (*_, roots) in build_subtrees(batches):
            keys, tallies = sum_by_key(
                truncate_context(roots.keys, _SUBTREE_DEPTH - 1), roots.tallies
            )
            yield pa.record_batch(
                [keys.view(np.int64), *tallies], ["key", "zeros", "ones", "deeper"]
            )

    partial_sums = by_subtree.mapInArrow(
        aggregate_subtree_roots, "key long, zeros double, ones double, deeper double"
    )
    totals = partial_sums.groupBy("key").sum("zeros", "ones", "deeper").toArrow()
    get_top_levels = broadcast_with_worker_cache(
        requests.sparkSession,
        _build_top_levels,
        *(column.to_numpy() for column in totals.columns),
    )

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams, levels in build_subtrees(batches):
            bits = compute_code_lengths(ngrams, levels + get_top_levels()).astype(
                np.float32
            )
            yield scatter(
                "slice", assign_slices(ngrams, n_slices), keys=ngrams, answers=bits
            )

    code_length_lookup = by_subtree.mapInArrow(
        score_ngrams, "slice long, keys binary, answers binary"
    )
    return reply_from_lookup(requests, code_length_lookup, np.float32)


def _build_top_levels(keys: np.ndarray, *tallies: np.ndarray) -> list[TreeLevel]:
    return TreeLevel.of_parents(
        keys.view(np.uint64), np.stack(tallies), _SUBTREE_DEPTH - 1
    ).up_to(0)
