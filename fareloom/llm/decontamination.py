"""Find benchmark items inside documents by size-partitioned MinHash containment search.

MinHash measures Jaccard similarity, which is tiny between a short item and a long document that contains it. As in
LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, here by powers of two. For each partition, a
document is split into segments of `s` shingles, the partition's minimum item size, and each segment gets a signature.
If a document contains a fraction `t` of an item's `q` shingles, in any positions, then a single hash function gives
the item and some segment the same MinHash value with probability at least `t * q / (q + s)`, which is `t / 2` or
more. Each partition uses enough hash functions to meet the configured false negative rate. Every candidate is then
verified against the document's full shingle set to eliminate false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, size, xxhash64

from fareloom.llm.ragged import (
    RaggedArray,
    count_common,
    lengths_to_offsets,
    concat_ranges,
)
from fareloom.llm.tasks import (
    select_id_and_text,
    limit_arrow_batch_size,
    broadcast_with_worker_cache,
    make_text_udf,
)
from fareloom.llm.words import (
    ALPHANUMERIC_SPLIT_TABLE,
    mix64,
    hash_shingles,
    hash_words,
)
from fareloom.operators.ordering import with_running_totals
from fareloom.runtime import materialize, scratch_scope, repartition_small_input

_MATCHES_SCHEMA = "array<struct<item_id: long, n_shared: long, n_shingles: long>>"


@dataclass(frozen=True)
class ContainmentSettings:
    """An item matches a document containing at least a `threshold` fraction of its distinct `width`-word shingles.

    `miss_rate` is the maximum false negative probability for a pair exactly at the threshold. The benchmark is
    broadcast in blocks of about `block_bytes` of text, and the corpus is searched once per block.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "the width must be positive, and the threshold and miss rate between 0 and 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return `doc_id`, `item_id`, `n_shared`, `n_shingles` and `containment` for each item found in a document.

    `benchmark` must have `item_id` and `text` columns. Words are runs of letters and digits, so matching ignores ASCII
    case, punctuation and whitespace. An item shorter than one shingle only matches a document of exactly those words.
    Null texts and texts without words never match. Duplicate documents and items are reported once per row, and null
    ids are preserved.
    """
    texts = repartition_small_input(select_id_and_text(docs))
    match_dfs = [
        texts.select("doc_id", inline(matches))
        for matches in _build_match_columns(benchmark, settings)
    ]
    return reduce(DataFrame.union, match_dfs).withColumn(
        "containment", expr("n_shared / n_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, without a shuffle. All columns are preserved."""
    for matches in _build_match_columns(benchmark, settings):
        docs = docs.where(size(matches) == 0)
    return limit_arrow_batch_size(docs)


class SizePartition:
    """MinHash index of the items whose shingle count is in the range `[segment_size, 2 * segment_size)`."""

    def __init__(
        self,
        item_indices: np.ndarray,
        shingle_sets: RaggedArray,
        segment_size: int,
        settings: ContainmentSettings,
    ):
        self._stretch = segment_size
        self._threshold = settings.threshold
        n_hashes = math.ceil(
            math.log(settings.miss_rate) / math.log1p(-settings.threshold / 2)
        )
        self._multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1
        minhashes = [
            shingle_sets.with_values(shingle_sets.values * factor).reduce(
                np.minimum, np.uint64
            )
            for factor in self._multipliers
        ]
        minhashes = np.concatenate(minhashes)
        order = np.argsort(minhashes)
        self._minima = minhashes[order]
        self._items = np.tile(item_indices, n_hashes)[order]
        self._occupied = np.zeros(32 << len(minhashes).bit_length(), bool)
        self._occupied[self._slots(minhashes)] = True

    def candidates(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document and item indices of pairs that share a MinHash value. May contain duplicates."""
        long_enough = shingles.lengths / self._stretch >= self._threshold
        n_segments = -(-shingles.lengths // self._stretch) * long_enough
        doc_indices = np.repeat(np.arange(len(shingles)), n_segments)
        starts = shingles.offsets[doc_indices] + self._stretch * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        last_positions = shingles.offsets[doc_indices + 1] - 1
        segments = shingles.values[
            np.minimum(starts + np.arange(self._stretch)[:, None], last_positions)
        ]
        minhashes = np.concatenate(
            [(segments * factor).min(axis=0) for factor in self._multipliers]
        )
        filter_hits = np.flatnonzero(self._occupied[self._slots(minhashes)])
        match_starts = self._minima.searchsorted(minhashes[filter_hits], "left")
        n_items = (
            self._minima.searchsorted(minhashes[filter_hits], "right") - match_starts
        )
        return (
            np.repeat(doc_indices[filter_hits % max(len(doc_indices), 1)], n_items),
            self._items[concat_ranges(match_starts, n_items)],
        )

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        """Map MinHash values to slots in the sparse prefilter that rejects most of them before the binary search."""
        return (minhashes & (len(self._occupied) - 1)).view(np.int64)


class ItemIndex:
    """Containment search index over one block of benchmark items."""

    def __init__(self, settings: ContainmentSettings, items: pa.Table):
        self._settings = settings
        self._item_ids = items["item_id"].combine_chunks()
        self._sets = self._shingles(RaggedArray.from_arrow(items["text"])).tally()[0]
        self._sizes = self._sets.lengths
        size_classes = np.frexp(self._sizes)[1]
        rows_by_size = {
            1 << int(bits) - 1: np.flatnonzero(size_classes == bits)
            for bits in set(size_classes) - {0}
        }
        self._partitions = [
            SizePartition(rows, self._sets.take(rows), segment_size, settings)
            for segment_size, rows in rows_by_size.items()
        ]

    def search(self, texts: RaggedArray) -> pa.Array:
        """Return the verified matches for each text."""
        shingles = self._shingles(texts)
        packed_pairs = [
            doc_indices << 32 | item_indices
            for doc_indices, item_indices in (
                part.candidates(shingles) for part in self._partitions
            )
        ]
        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate([np.empty(0, np.int64), *packed_pairs])), 1 << 32
        )
        candidate_docs, rows = np.unique(doc_indices, return_inverse=True)
        doc_sets = shingles.take(candidate_docs).tally()[0]
        n_shared = np.array(
            [
                count_common(self._sets[item], doc_sets[row])
                for item, row in zip(item_indices, rows)
            ],
            np.int64,
        )
        is_match = n_shared / self._sizes[item_indices] >= self._settings.threshold
        matches = pa.StructArray.from_arrays(
            [
                self._item_ids.take(item_indices[is_match]),
                n_shared[is_match],
                self._sizes[item_indices[is_match]],
            ],
            ["item_id", "n_shared", "n_shingles"],
        )
        offsets = lengths_to_offsets(
            np.bincount(doc_indices[is_match], minlength=len(texts))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), matches)

    def _shingles(self, texts: RaggedArray) -> RaggedArray:
        return hash_shingles(
            hash_words(texts, ALPHANUMERIC_SPLIT_TABLE), self._settings.width
        )


def _build_match_columns(
    benchmark: DataFrame, settings: ContainmentSettings
) -> list[Column]:
    """Build one column expression per benchmark block, listing that block's matches in the `text` column."""

    def build_match_column(items: pa.Table) -> Column:
        get_index = broadcast_with_worker_cache(
            benchmark.sparkSession, partial(ItemIndex, settings), items
        )
        return make_text_udf(lambda texts: get_index().search(texts), _MATCHES_SCHEMA)(
            "text"
        )

    with scratch_scope(benchmark.sparkSession):
        return [
            build_match_column(items)
            for items in _blocks(benchmark, settings.block_bytes)
        ]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into one or more blocks, each exceeding `block_bytes` by at most one item."""
    items = benchmark.where("text IS NOT NULL")
    items = items.selectExpr(
        "bigint(item_id) AS item_id", "text", "octet_length(text) + 16 AS size"
    )
    blocks_df = with_running_totals(items, [], [xxhash64("item_id", "text")], ["size"])
    blocks_df = materialize(
        blocks_df.selectExpr(
            "item_id", "text", f"(size_through - size) DIV {block_bytes} AS block"
        )
    )
    for block_id in range(
        blocks_df.selectExpr("coalesce(max(block), 0) + 1").first()[0]
    ):
        yield blocks_df.where(col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()
