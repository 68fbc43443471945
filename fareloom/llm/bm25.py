"""BM25 over hashed terms: corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareloom.llm.ragged import RaggedArray, mark_run_starts, concat_ranges
from fareloom.llm.tasks import (
    BATCH_BYTES,
    slice_by_size,
    rebatch_by_bytes,
    sum_over_partitions,
)
from fareloom.llm.words import ALPHANUMERIC_SPLIT_TABLE, hash_words

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75
# Posting lists covering more than this fraction of a shard's documents are stored as dense rows, which sum faster.
DENSE_TERM_FRACTION = 1 / 12


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide counts. `frequencies` holds document frequencies and has a fixed size because terms are hashed."""

    frequencies: np.ndarray
    n_docs: int
    n_words: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, term_bits: int) -> CorpusStatistics:
        """Compute the statistics in a single pass over the corpus."""
        n_terms = 1 << term_bits

        def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(n_terms + 3, np.int64)
            for table in rebatch_by_bytes(batches):
                texts = RaggedArray.from_arrow(table["text"])
                terms, term_freqs = count_terms(texts, n_terms)
                np.add.at(counts, terms.values, 1)
                counts[n_terms:] += len(texts), term_freqs.sum(), len(texts.values)
            return counts

        counts = sum_over_partitions(
            docs.select("text"), count_partition, n_terms + 3, np.float32
        )
        return cls(counts[:n_terms], *map(int, counts[n_terms:]))

    def weigh(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's distinct terms and their BM25 weights."""
        terms, term_freqs = count_terms(texts, len(self.frequencies))
        relative_lengths = (
            terms.with_values(term_freqs).sums() * self.n_docs / max(self.n_words, 1)
        )
        length_norms = np.repeat(
            (K1 * (1 - B + B * relative_lengths)).astype(np.float32), terms.lengths
        )
        doc_freqs = self.frequencies[terms.values]
        term_freqs = term_freqs.astype(np.float32)
        idf = np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return terms, idf * term_freqs * (K1 + 1) / (term_freqs + length_norms)


class ShardIndex:
    """Inverted index for one shard, with postings weighted by corpus-wide statistics."""

    def __init__(self, texts: RaggedArray, corpus_stats: CorpusStatistics):
        terms, weights = corpus_stats.weigh(texts)
        by_term = np.sort(terms.values.astype(np.int64) << 32 | np.arange(len(weights)))
        order = by_term & 0xFFFFFFFF
        is_term_start = mark_run_starts(by_term >> 32)
        self._postings = RaggedArray(
            terms.owners[order],
            np.append(np.flatnonzero(is_term_start), len(is_term_start)),
        )
        self._posting_weights, self._list_lengths = (
            weights[order],
            self._postings.lengths,
        )
        list_ids = np.empty(len(order), np.int64)
        list_ids[order] = np.cumsum(is_term_start) - 1
        is_dense = self._list_lengths > max(DENSE_TERM_FRACTION * len(texts), 1)
        dense_rows = (np.cumsum(is_dense) - 1)[list_ids]
        in_dense = is_dense[list_ids]
        self._dense_of = terms.with_values(dense_rows).where(in_dense)
        self._dense = np.zeros((np.count_nonzero(is_dense), len(texts)), np.float32)
        self._dense[self._dense_of.values, self._dense_of.owners] = weights[in_dense]
        self._lists_of = terms.with_values(list_ids).where(
            ~in_dense & (self._list_lengths[list_ids] > 1)
        )

    def scores(self, query_index: int) -> np.ndarray:
        """Return every other document's BM25 score, using all terms of document `query_index` as the query."""
        list_ids = self._lists_of[query_index]
        hits = concat_ranges(
            self._postings.offsets[list_ids], self._list_lengths[list_ids]
        )
        scores = np.bincount(
            self._postings.values[hits],
            self._posting_weights[hits],
            len(self._lists_of),
        )
        return scores.astype(np.float64, copy=False) + self._dense[
            self._dense_of[query_index]
        ].sum(axis=0)


def count_terms(texts: RaggedArray, n_terms: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct terms, hashed into `n_terms` buckets (a power of two), and their frequencies."""
    terms = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    term_freqs = [np.empty(0, np.int64)]
    for batch_slice in slice_by_size(texts.lengths, BATCH_BYTES):
        words = hash_words(texts.rows(batch_slice), ALPHANUMERIC_SPLIT_TABLE)
        distinct, counts = words.with_values(
            (words.values & (n_terms - 1)).astype(np.int32)
        ).tally()
        terms.append(distinct.values)
        lengths.append(distinct.lengths)
        term_freqs.append(counts)
    return RaggedArray.from_lengths(
        np.concatenate(terms), np.concatenate(lengths)
    ), np.concatenate(term_freqs)
