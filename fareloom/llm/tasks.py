"""Shared helpers for the operators' Arrow tasks: input projection, size-bounded batching and per-worker state."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from fareloom.llm.ragged import RaggedArray, lengths_to_offsets

# Bytes of text per batch. Kept small because array operations use tens of bytes of memory per byte of text.
BATCH_BYTES = 1 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STRIPES = 256


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already configured, and return `df` unchanged.

    By default a task receives up to 64 MB of text per batch, and several copies of it are held off-heap. The setting
    cannot be restored afterwards because Spark reads it each time an action runs. It does not affect results.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, str(4 * BATCH_BYTES))
    return df


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` (null becomes empty) and `extra_cols`, dropping the rest to avoid name collisions."""
    text = coalesce("text", lit("")).alias("text")
    return limit_arrow_batch_size(docs_df).select(
        col("doc_id").cast("long"), text, *extra_cols
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.Table]:
    """Greedily rebatch rows into tables with up to `limit` bytes of `text`, preserving row order."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            table = pa.concat_tables([*pending, pa.Table.from_batches([batch])])
            *full_slices, last_slice = slice_by_size(
                _estimate_row_bytes(table["text"]), limit
            )
            yield from (table[row_slice] for row_slice in full_slices)
            pending = [table[last_slice]]
    yield from pending


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Rebatch rows so that no key is split across tables. The input must be sorted by `key_col`."""
    pending = []
    for batch in batches:
        keys = batch[key_col].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_key_start:
            yield pa.Table.from_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending)


def make_text_udf(
    batch_fn: Callable[[RaggedArray], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `batch_fn`, which maps a size-bounded batch of texts to one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        row_slices = list(slice_by_size(_estimate_row_bytes(texts), BATCH_BYTES)) or [
            slice(0, 0)
        ]
        return pa.concat_arrays(
            [
                batch_fn(RaggedArray.from_arrow(texts[row_slice]))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(process_batch, return_type)


def broadcast_with_worker_cache[T](
    spark: SparkSession, factory: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """Broadcast plain, size-bounded `data` and return a getter that caches `factory(*data)` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        # A worker reuses its copy of a broadcast value across tasks, so anything stored in it stays cached.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_build


def sum_over_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: DTypeLike = np.float64,
) -> np.ndarray:
    """Sum the length-`size` vectors that `aggregate_fn` returns for each partition, casting the total to `dtype`.

    Non-zero entries are shuffled in stripes and summed on the executors, so the driver collects only the total.
    """
    stripe_size = max(-(-size // _STRIPES), 1024)

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = aggregate_fn(batches)
        nonzero_indices = np.flatnonzero(partial_sums)
        starts = np.arange(0, size, stripe_size)
        indices = RaggedArray(
            (nonzero_indices % stripe_size).astype(np.int32),
            nonzero_indices.searchsorted(np.append(starts, size)),
        )
        values = indices.with_values(partial_sums[nonzero_indices].astype(np.float64))
        stripes = pa.record_batch(
            {
                "start": starts,
                "places": indices.to_arrow(),
                "amounts": values.to_arrow(),
            }
        )
        yield stripes.filter(indices.lengths > 0)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_stripe = defaultdict(lambda: np.zeros(stripe_size))
        for batch in batches:
            indices = RaggedArray.from_arrow(batch["places"], np.int32)
            values = RaggedArray.from_arrow(batch["amounts"], float)
            for start, stripe_indices, stripe_values in zip(
                batch["start"].to_pylist(), indices, values
            ):
                sums_by_stripe[start][stripe_indices] += stripe_values
        for start, stripe_sums in sums_by_stripe.items():
            yield pa.record_batch(
                {"start": [start], "sums": [stripe_sums.astype(dtype).tobytes()]}
            )

    partial_sums_df = df.mapInArrow(
        emit_partial_sums, "start long, places binary, amounts binary"
    ).repartition("start")
    total = np.zeros(size + stripe_size, dtype)
    for start, sums in partial_sums_df.mapInArrow(
        merge_partial_sums, "start long, sums binary"
    ).collect():
        total[start : start + stripe_size] = np.frombuffer(sums, dtype)
    return total[:size]


def _estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each text's byte length plus a per-row overhead, so that empty texts count toward the batch limit."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
