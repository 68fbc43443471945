"""Corpus-wide lookups for operators that need a statistic for every word, shingle or byte context in each document.

Exploding documents into one row per key would shuffle many times the corpus size and cause skew on hot keys.
Instead, documents are materialized in bundles of a few megabytes. A bundle requests each of its distinct keys once,
in one packed row per slice (hash partition) of the key space, and receives only the values, in request order. Even a
key that occurs in every document therefore costs one entry per bundle. Because the bundles are materialized, a task
retried after executor loss produces identical requests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.llm.ragged import RaggedArray, mark_run_starts
from fareloom.llm.tasks import rebatch_by_bytes, limit_arrow_batch_size
from fareloom.llm.words import mix64
from fareloom.runtime import materialize, repartition_small_input

BUNDLE_BYTES = 4 << 20
REQUEST_SCHEMA = "slice long, bundle long, keys binary, counts binary"
REPLY_SCHEMA = "bundle long, slice long, answers binary"


@dataclass(frozen=True)
class Bundles:
    """A materialized table with columns `bundle` (a unique id) and `content` (the bundle's compressed rows)."""

    table: DataFrame
    n_slices: int

    @classmethod
    def of(cls, df: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> Bundles:
        """Bundle rows with a `text` column within each partition, allocating one key slice per two bundles."""

        def serialize_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(
                compression=pa.Codec("zstd", 3), use_threads=False
            )
            for table in rebatch_by_bytes(batches, bundle_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                    writer.write_table(table.combine_chunks())
                yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

        serialized_df = repartition_small_input(limit_arrow_batch_size(df)).mapInArrow(
            serialize_bundles, "content binary"
        )
        table = materialize(
            serialized_df.withColumn("bundle", monotonically_increasing_id())
        )
        return cls(table, table.count() // 2 + 1)

    def map(
        self, func: Callable[[int, pa.Table], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `func(bundle_id, rows)` to each bundle and return the yielded batches as a DataFrame."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle_id, content in zip(
                    batch["bundle"].to_pylist(), batch["content"]
                ):
                    yield from func(bundle_id, _deserialize_bundle(content))

        return self.table.mapInArrow(process_partition, schema)

    def meet(
        self,
        replies: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each bundle with its replies and return the output of `func(bundle_id, rows, replies)`."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        empty_table = to_arrow_schema(schema).empty_table()

        def process_bundle(
            bundle_table: pa.Table, bundle_replies: pa.Table
        ) -> pa.Table:
            batches = list(
                func(
                    bundle_table["bundle"][0].as_py(),
                    _deserialize_bundle(bundle_table["content"][0]),
                    bundle_replies,
                )
            )
            return pa.Table.from_batches(batches) if batches else empty_table

        return (
            self.table.groupBy("bundle")
            .cogroup(replies.groupBy("bundle"))
            .applyInArrow(process_bundle, schema)
        )


class BundleKeys:
    """Tracks the occurrences of 64-bit keys in one bundle and the request order of the distinct keys."""

    def __init__(self, occurrences: np.ndarray, n_slices: int):
        self._distinct, self._codes = factorize(occurrences)
        self._slices = assign_slices(self._distinct, n_slices)

    def request(
        self,
        bundle_id: int,
        count_filter: np.ndarray | None = None,
        sent: DTypeLike = np.uint64,
    ) -> pa.RecordBatch:
        """Build `REQUEST_SCHEMA` rows with each distinct key, downcast to dtype `sent`, and its count in this bundle.

        If `count_filter` is given, only the occurrences it selects are counted.
        """
        codes = self._codes if count_filter is None else self._codes[count_filter]
        counts = np.bincount(codes, minlength=len(self._distinct)).astype(np.uint32)
        batch = scatter(
            "slice", self._slices, keys=self._distinct.astype(sent), counts=counts
        )
        return batch.add_column(
            1, "bundle", pa.array(np.full(batch.num_rows, bundle_id))
        )

    def answers(self, replies: pa.Table, dtype: DTypeLike) -> np.ndarray:
        """Return the value for each key occurrence from the bundle's `REPLY_SCHEMA` rows."""
        values = np.empty(len(self._distinct), dtype)
        values[_stable_argsort(self._slices)] = gather(
            replies.sort_by("slice"), "answers", dtype
        )
        return values[self._codes]


def reply_with_totals(
    requests: DataFrame,
    transform: Callable[[np.ndarray], np.ndarray],
    sent: DTypeLike = np.uint64,
) -> DataFrame:
    """Build `REPLY_SCHEMA` rows by applying `transform` to each key's corpus-wide count.

    One row per slice also holds the slice's total count in `n_counted` and its number of keys with a nonzero count
    in `n_distinct`.
    """

    def process_slice(slice_requests: pa.Table) -> pa.Table:
        keys = RaggedArray.from_arrow(slice_requests["keys"], sent)
        _, codes = factorize(keys.values)
        totals = np.bincount(codes, gather(slice_requests, "counts", np.uint32)).astype(
            np.int64
        )
        is_first_row = np.arange(len(keys)) == 0
        replies = _build_replies(
            slice_requests, keys.with_values(transform(totals)[codes])
        )
        replies = replies.append_column(
            "n_counted", pa.array(is_first_row * totals.sum())
        )
        return replies.append_column(
            "n_distinct", pa.array(is_first_row * np.count_nonzero(totals))
        )

    return requests.groupBy("slice").applyInArrow(
        process_slice, f"{REPLY_SCHEMA}, n_counted long, n_distinct long"
    )


def aggregate_key_counts(requests: DataFrame) -> DataFrame:
    """Return one row per requested `key` with its corpus-wide `count`."""

    def sum_counts(slice_requests: pa.Table) -> pa.Table:
        keys, codes = factorize(gather(slice_requests, "keys", np.int64))
        return pa.table(
            {
                "key": keys,
                "count": np.bincount(
                    codes, gather(slice_requests, "counts", np.uint32)
                ).astype(np.int64),
            }
        )

    return requests.groupBy("slice").applyInArrow(sum_counts, "key long, count long")


def reply_from_lookup(
    requests: DataFrame, lookup_df: DataFrame, dtype: DTypeLike
) -> DataFrame:
    """Build `REPLY_SCHEMA` rows from a lookup table.

    `lookup_df` has `slice`, `keys` and `answers` columns produced by `scatter` and must contain every requested key.
    """

    def process_slice(slice_requests: pa.Table, slice_lookup: pa.Table) -> pa.Table:
        keys = RaggedArray.from_arrow(slice_requests["keys"], np.uint64)
        indices = pc.index_in(
            keys.values, pa.array(gather(slice_lookup, "keys", np.uint64))
        ).to_numpy()
        return _build_replies(
            slice_requests,
            keys.with_values(gather(slice_lookup, "answers", dtype)[indices]),
        )

    return (
        requests.groupBy("slice")
        .cogroup(lookup_df.groupBy("slice"))
        .applyInArrow(process_slice, REPLY_SCHEMA)
    )


def assign_slices(keys: np.ndarray, n_slices: int) -> np.ndarray:
    return (((mix64(keys) >> 32) * np.uint64(n_slices)) >> 32).astype(np.int64)


def scatter(
    destination_col: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack each column's values into one row per destination, preserving their relative order."""
    order = _stable_argsort(destinations)
    sorted_destinations = destinations[order]
    starts = np.flatnonzero(mark_run_starts(sorted_destinations))
    offsets = np.append(starts, len(order))
    packed = {
        column: RaggedArray(values[order], offsets).to_arrow()
        for column, values in columns.items()
    }
    return pa.record_batch({destination_col: sorted_destinations[starts], **packed})


def gather(table: pa.Table, column: str, dtype: DTypeLike) -> np.ndarray:
    """Unpack a packed column into a flat array in row order."""
    return RaggedArray.from_arrow(table[column], dtype).values


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    codes, distinct = pd.factorize(values)
    return distinct, codes.astype(np.int32)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting first because radix sort on narrow integers is several times faster."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _build_replies(requests: pa.Table, values: RaggedArray) -> pa.Table:
    return pa.table(
        {
            "bundle": requests["bundle"],
            "slice": requests["slice"],
            "answers": values.to_arrow(),
        }
    )


def _deserialize_bundle(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
