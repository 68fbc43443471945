"""Exact substring deduplication: remove every repeated passage from a corpus using a distributed suffix merge sort.

The steps follow the string sorting algorithm of Bingmann, Sanders and Schimek (2020):

1. Each bundle of documents selects its sparse suffixes (see `anchors`).
2. Prefix hashes are counted across the corpus. Suffixes with a unique prefix cannot be duplicates and are filtered out
   before the shuffle.
3. Each bundle sorts its remaining suffixes and emits one front-coded run per slice. Prefixes are hash-partitioned into
   slices rather than range-partitioned, since only suffixes with equal prefixes need to be co-located.
4. Each slice merges its runs with a loser tree, producing its part of the suffix array and LCP array. A window is a
   duplicate if two suffixes in a sufficiently deep LCP interval also match on their preceding bytes.
5. The duplicate spans are shuffled back to their bundles and removed.

Hashes are used only for filtering and partitioning. Duplicates are confirmed by comparing bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fareloom.llm.anchors import (
    MIN_WINDOW,
    Anchors,
    expand_to_windows,
    select_sparse_anchors,
    deduplicate_anchors,
)
from fareloom.llm.bundles import (
    BUNDLE_BYTES,
    REQUEST_SCHEMA,
    Bundles,
    BundleKeys,
    gather,
    reply_with_totals,
    scatter,
    assign_slices,
)
from fareloom.llm.ragged import (
    RaggedArray,
    isin_sorted,
    merge_spans,
    lengths_to_offsets,
)
from fareloom.llm.suffix_runs import common_prefix_length, front_code, merge_runs
from fareloom.llm.tasks import rebatch_by_bytes, select_id_and_text
from fareloom.runtime import materialize, materialize_result

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
# Fraction of rows sampled to detect hot prefixes. Affects only load balancing, never the result.
SAMPLE_FRACTION = 0.01
MAX_HOT_PREFIXES = 1_000_000
MAX_RUN_SUFFIXES = 100_000

# Per-suffix metadata in a run. The front-coded bytes are stored in `rests` and the preceding bytes in `leads`.
_ENTRY_DTYPE = np.dtype(
    [("at", "<u4"), ("shared", "<u2"), ("rest", "<u2"), ("lead", "<u2")]
)
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])
_RUN_SCHEMA = "slice long, bundle long, entries binary, rests binary, leads binary, settled binary"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication. `window` is the minimum length of a duplicate, in bytes.

    A prefix shared by roughly `hot_count` or more suffixes would overload its slice. To avoid this skew, their windows
    are shuffled individually, partitioned by a hash of the full window, and deduplicated within each bundle first.
    """

    window: int = 200
    hot_count: int = 10_000
    bundle_bytes: int = BUNDLE_BYTES

    def __post_init__(self):
        if not MIN_WINDOW <= self.window < 1 << 16:
            raise ValueError(
                f"the window must have from {MIN_WINDOW} to {(1 << 16) - 1} bytes"
            )


def remove_duplicate_substrings(
    docs_df: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 length `n_bytes`, maximal `removed` byte spans and remaining `kept` bytes.

    A byte is removed if it lies in a window that also occurs at another position in any document, including
    overlapping positions in the same one. All occurrences are removed, so a duplicate row loses its entire text unless
    it is shorter than a window. Null text is treated as empty, and ids do not affect matching. `kept` is binary because
    a span may end inside a multi-byte character.
    """
    texts_df = select_id_and_text(docs_df)
    bundles = Bundles.of(texts_df, settings.bundle_bytes)
    hot_prefixes = docs_df.sparkSession.sparkContext.broadcast(
        _find_hot_prefixes(texts_df, settings)
    )
    window = settings.window
    n_slices = bundles.n_slices

    def request_prefix_counts(
        bundle_id: int, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        suffixes, _ = _select_distinct_suffixes(
            RaggedArray.from_arrow(rows["text"]), window, hot_prefixes.value
        )
        yield BundleKeys(suffixes.key, n_slices).request(bundle_id, sent=np.uint32)

    def emit_sorted_runs(
        bundle_id: int, rows: pa.Table, replies: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        texts = RaggedArray.from_arrow(rows["text"])
        suffixes, local_duplicates = _select_distinct_suffixes(
            texts, window, hot_prefixes.value
        )
        suffixes = suffixes[BundleKeys(suffixes.key, n_slices).answers(replies, bool)]
        for start in range(0, len(suffixes), MAX_RUN_SUFFIXES):
            yield _build_sorted_runs(
                bundle_id,
                texts.values.tobytes(),
                suffixes[start : start + MAX_RUN_SUFFIXES],
                n_slices,
            )
        if len(local_duplicates):
            empty_run = dict.fromkeys(["entries", "rests", "leads"], [b""])
            # Merge on window starts: spans of adjacent documents may touch, but their window starts never do.
            range_starts, range_ends = merge_spans(
                local_duplicates.start, local_duplicates.end - window + 1
            )
            local_spans = _to_span_array(
                range_starts, range_ends - 1 + window
            ).tobytes()
            slice_ids = assign_slices(np.array([bundle_id], np.uint64), n_slices)
            yield pa.record_batch(
                {
                    "slice": slice_ids,
                    "bundle": [bundle_id],
                    **empty_run,
                    "settled": [local_spans],
                }
            )

    def compute_duplicate_spans() -> DataFrame:
        replies_df = materialize(
            reply_with_totals(
                bundles.map(request_prefix_counts, REQUEST_SCHEMA),
                lambda totals: totals > 1,
                np.uint32,
            )
        )
        runs_by_slice = bundles.meet(replies_df, emit_sorted_runs, _RUN_SCHEMA).groupBy(
            "slice"
        )
        return runs_by_slice.applyInArrow(
            lambda runs: _find_duplicate_spans(runs, window),
            "bundle long, spans binary",
        )

    return bundles.meet(
        materialize_result(docs_df.sparkSession, compute_duplicate_spans),
        _remove_spans,
        RESULT_SCHEMA,
    )


def _find_hot_prefixes(
    texts_df: DataFrame, settings: SubstringDedupSettings
) -> np.ndarray:
    fraction = min(1.0, max(SAMPLE_FRACTION, 100 / settings.hot_count))

    def extract_prefix_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_bytes(batches, settings.bundle_bytes):
            texts = RaggedArray.from_arrow(table["text"])
            distinct_anchors, _ = deduplicate_anchors(
                texts.values, select_sparse_anchors(texts, settings.window)
            )
            yield pa.record_batch({"key": distinct_anchors.key.view(np.int64)})

    counts_df = (
        texts_df.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(extract_prefix_hashes, "key long")
        .groupBy("key")
        .count()
    )
    hot_prefixes_df = (
        counts_df.where(col("count") >= settings.hot_count * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_PREFIXES)
    )
    return np.sort(hot_prefixes_df.toArrow()["key"].to_numpy().view(np.uint64))


def _select_distinct_suffixes(
    texts: RaggedArray, window: int, hot_prefixes: np.ndarray
) -> tuple[Anchors, Anchors]:
    """Return a bundle's distinct suffixes and the anchors whose windows are known duplicates within the bundle."""
    sparse_anchors, sparse_duplicates = deduplicate_anchors(
        texts.values, select_sparse_anchors(texts, window)
    )
    is_hot = isin_sorted(sparse_anchors.key, hot_prefixes)
    dense_anchors, dense_duplicates = deduplicate_anchors(
        texts.values, expand_to_windows(texts.values, sparse_anchors[is_hot], window)
    )
    return sparse_anchors[~is_hot].followed_by(
        dense_anchors
    ), sparse_duplicates.followed_by(dense_duplicates)


def _build_sorted_runs(
    bundle_id: int, text_bytes: bytes, suffixes: Anchors, n_slices: int
) -> pa.RecordBatch:
    """Build one sorted, front-coded run per slice. Each suffix is truncated at the end of its last window."""
    columns = (
        assign_slices(suffixes.key, n_slices),
        suffixes.start,
        suffixes.at,
        suffixes.end,
    )
    suffixes_by_slice = {}
    for slice_id, start, position, end in zip(*(column.tolist() for column in columns)):
        suffixes_by_slice.setdefault(slice_id, []).append(
            (text_bytes[position:end], text_bytes[start:position], position)
        )
    runs = []
    for slice_id, slice_suffixes in suffixes_by_slice.items():
        strings, left_contexts, positions = zip(*sorted(slice_suffixes))
        lcps, remainders = zip(*front_code(strings))
        entries = np.array(
            list(zip(positions, lcps, map(len, remainders), map(len, left_contexts))),
            _ENTRY_DTYPE,
        ).tobytes()
        run_fields = {
            "entries": entries,
            "rests": b"".join(remainders),
            "leads": b"".join(left_contexts),
            "settled": b"",
        }
        runs.append({"slice": slice_id, "bundle": bundle_id, **run_fields})
    return pa.RecordBatch.from_pylist(runs)


def _find_duplicate_spans(runs: pa.Table, window: int) -> pa.Table:
    """Merge one slice's runs and return the spans of its duplicate windows, grouped by source bundle."""
    entries = RaggedArray.from_arrow(runs["entries"], _ENTRY_DTYPE)
    bundle_ids = runs["bundle"].to_numpy()
    fields = {
        name: entries.values[name].astype(np.int64) for name in _ENTRY_DTYPE.names
    }
    remainders, left_contexts = (
        RaggedArray.from_lengths(gather(runs, f"{name}s", np.uint8), fields[name])
        .to_arrow()
        .to_numpy(zero_copy_only=False)
        for name in ("rest", "lead")
    )
    encoded_runs = [
        zip(fields["shared"][start:end].tolist(), remainders[start:end])
        for start, end in pairwise(entries.offsets)
    ]
    run_indices, lcps = (
        np.array([merged[:2] for merged in merge_runs(encoded_runs)], np.int64)
        .reshape(-1, 2)
        .T
    )
    # The merge preserves order within each run, so a stable sort by run index gives each suffix's rank.
    ranks = np.argsort(run_indices, kind="stable")
    suffix_lengths = fields["shared"] + fields["rest"]
    suffix_indices, min_distances, max_distances = _find_duplicate_windows(
        ranks,
        lcps,
        suffix_lengths,
        [context[::-1] for context in left_contexts],
        window,
    )

    local_spans = RaggedArray.from_arrow(runs["settled"], _SPAN_DTYPE)
    matched_spans = _to_span_array(
        fields["at"][suffix_indices] - max_distances,
        fields["at"][suffix_indices] - min_distances + window,
    )
    span_run_indices = np.concatenate(
        [entries.owners[suffix_indices], local_spans.owners]
    )
    return pa.table(
        scatter(
            "bundle",
            bundle_ids[span_run_indices],
            spans=np.concatenate([matched_spans, local_spans.values]),
        )
    )


def _find_duplicate_windows(
    ranks: np.ndarray,
    lcps: np.ndarray,
    suffix_lengths: np.ndarray,
    reversed_contexts: list[bytes],
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ranges of consecutive duplicate windows as (suffix indices, minimum distances, maximum distances).

    Two windows that start `distance` bytes before their suffixes are equal if the suffixes share a prefix of
    `window - distance` bytes and their reversed left contexts share a prefix of `distance` bytes.
    """
    n_suffixes = len(ranks)
    context_lengths = np.array(list(map(len, reversed_contexts)), np.int64)
    context_order = sorted(range(n_suffixes), key=reversed_contexts.__getitem__)
    context_lcps = np.array(
        [
            common_prefix_length(*pair)
            for pair in pairwise(
                [b"", *(reversed_contexts[index] for index in context_order)]
            )
        ]
    )
    context_ranks = np.argsort(context_order)
    is_duplicate = np.zeros((context_lengths.max(initial=0) + 3, n_suffixes), bool)
    for distance in range(len(is_duplicate) - 2):
        candidates = np.flatnonzero(
            (context_lengths >= distance) & (suffix_lengths >= window - distance)
        )
        suffix_intervals = np.cumsum(lcps < window - distance)[ranks[candidates]]
        context_intervals = np.cumsum(context_lcps < distance)[
            context_ranks[candidates]
        ]
        _, group_ids, counts = np.unique(
            suffix_intervals * (n_suffixes + 1) + context_intervals,
            return_inverse=True,
            return_counts=True,
        )
        is_duplicate[distance + 1, candidates] = counts[group_ids] > 1
    suffix_indices, boundaries = np.nonzero((is_duplicate[1:] != is_duplicate[:-1]).T)
    return suffix_indices[::2], boundaries[::2], boundaries[1::2] - 1


def _remove_spans(
    _: int, rows: pa.Table, replies: pa.Table
) -> Iterator[pa.RecordBatch]:
    texts = RaggedArray.from_arrow(rows["text"])
    spans = gather(replies, "spans", _SPAN_DTYPE)
    # Shift each text by its row index so that spans touching at a document boundary are not merged.
    shifted_offsets = texts.offsets + np.arange(len(texts) + 1)
    row_indices = texts.offsets.searchsorted(spans["start"], "right") - 1
    starts, ends = merge_spans(spans["start"] + row_indices, spans["end"] + row_indices)
    row_indices = shifted_offsets.searchsorted(starts, "right") - 1
    removed_lengths = RaggedArray(
        ends - starts,
        lengths_to_offsets(np.bincount(row_indices, minlength=len(texts))),
    )
    segment_lengths = np.diff(
        np.column_stack([starts - row_indices, ends - row_indices]).ravel(),
        prepend=0,
        append=len(texts.values),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    relative_spans = pa.StructArray.from_arrays(
        [starts - shifted_offsets[row_indices], ends - shifted_offsets[row_indices]],
        ["start", "end"],
    )
    yield pa.record_batch(
        {
            "doc_id": rows["doc_id"].combine_chunks(),
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(
                removed_lengths.offsets.astype(np.int32), relative_spans
            ),
            "kept": RaggedArray.from_lengths(
                texts.values[keep_mask], texts.lengths - removed_lengths.sums()
            ).to_arrow(),
        }
    )


def _to_span_array(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.column_stack([starts, ends]).astype("<u4").view(_SPAN_DTYPE).ravel()
