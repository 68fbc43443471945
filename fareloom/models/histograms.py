"""Distributed histogram aggregation for tree training: bin rows once, then sum residuals by leaf, feature and bin.

Rows are stored as compact blocks of bin indices and labels. Each pass aggregates within partitions, so only
fixed-size partial sums are shuffled or collected. Multiple models share each pass and one copy of the binned data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, StructField, StructType

from fareloom.models.leaves import MISSING_BIN, LeafFinder, to_float_array, bin_columns
from fareloom.operators.features import unpivot_features
from fareloom.operators.ordering import with_running_totals
from fareloom.runtime import checkpoint, session_settings, repartition_small_input

TRAINING, WATCHED, UNUSED = 0, 1, 2
BLOCK_SCHEMA = "bins binary, roles binary, residuals binary"
VECTOR_SCHEMA = StructType([StructField("vector", BinaryType())])
# Maximum number of partial sums that any task, or the driver, merges during tree aggregation.
FAN_IN = 32
# Default Arrow batches hold tens of megabytes of blocks. Smaller batches let tasks reuse memory while streaming.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# Candidate split thresholds for one model: an ascending array per feature.
BinEdges = list[np.ndarray]


class HistogramRequest(NamedTuple):
    """One model's inputs to a histogram pass.

    `recent` holds the trees not yet subtracted from the cached residuals, if any. `growing` is the tree being built,
    or None before its first split. `slots` maps each of its leaves to a histogram index, or to -1 to skip the leaf.
    """

    recent: LeafFinder | None
    growing: LeafFinder | None
    slots: np.ndarray
    base: float


class HistogramTotals(NamedTuple):
    """One model's row counts and residual sums, indexed by slot, feature and bin.

    A pass before a tree's first split also fills `errors` with each role's row count and its sums of absolute and
    squared residuals.
    """

    errors: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def compute_quantile_edges(
    df: DataFrame, features: Sequence[str], subsets: Sequence[Column], max_bins: int
) -> list[BinEdges]:
    """Compute up to `max_bins` bin edges per feature for each row subset, using that subset's exact value counts.

    Edge spacing weights row counts and distinct values equally, so that a sparse tail, where squared errors are
    largest, does not collapse into a single bin.
    """
    subset_flags = {f"_in_{index}": subset for index, subset in enumerate(subsets)}
    counts_sql = ", ".join(f"count_if({name})" for name in subset_flags)
    values_df = unpivot_features(
        df.withColumns(subset_flags), features, list(subset_flags)
    )
    counts_df = (
        values_df.where("feature_value IS NOT NULL")
        .groupBy("feature_no", "feature_value")
        .agg(expr(f"array({counts_sql}) AS counts"))
        .selectExpr(
            "feature_no",
            "feature_value",
            "posexplode(counts) AS (subset, n)",
            "1L AS distinct",
        )
        .where("n > 0")
    )
    ranked_df = with_running_totals(
        counts_df, ["subset", "feature_no"], ["feature_value"], ["n", "distinct"]
    )
    quantile_after = f"floor({max_bins} * (n_through / n_total + distinct_through / distinct_total) / 2)"
    quantile_before = f"floor({max_bins} * ((n_through - n) / n_total + (distinct_through - 1) / distinct_total) / 2)"
    is_edge = f"distinct_total <= {max_bins} OR {quantile_after} > {quantile_before}"
    edges_df = ranked_df.where(is_edge).select("subset", "feature_no", "feature_value")
    subset, feature, value = (
        column.to_numpy() for column in edges_df.toArrow().columns
    )
    return [
        [
            np.sort(value[(subset == subset_idx) & (feature == feature_idx)])
            for feature_idx in range(len(features))
        ]
        for subset_idx in range(len(subsets))
    ]


class BlockLayout:
    """Binary layout of blocks binned on the union of all models' edges, with a mapping to each model's own bins."""

    def __init__(self, edges: Sequence[BinEdges]):
        self.cuts = [
            np.unique(np.concatenate(feature_edges)) for feature_edges in zip(*edges)
        ]
        self.bin_type = np.min_scalar_type(max(map(len, self.cuts)) + 1)
        self.n_bins = [max(map(len, model_edges)) + 2 for model_edges in edges]
        self._coarser = [
            list(map(self._translation, model_edges, self.cuts))
            for model_edges in edges
        ]

    def pack(
        self, bins: np.ndarray, roles: np.ndarray, residuals: np.ndarray
    ) -> pa.RecordBatch:
        arrays = {
            "bins": bins.astype(self.bin_type),
            "roles": roles.astype(np.uint8),
            "residuals": residuals,
        }
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

    def unpack(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Deserialize each block into per-feature bins and per-model roles and residuals (initially the labels)."""
        for batch in batches:
            for block in zip(*batch.columns):
                bins, roles, residuals = (field.as_buffer() for field in block)
                roles = np.frombuffer(roles, np.uint8).reshape(len(self.n_bins), -1)
                residuals = np.broadcast_to(
                    np.frombuffer(residuals).reshape(-1, roles.shape[1]), roles.shape
                )
                yield np.frombuffer(bins, self.bin_type).reshape(
                    len(self.cuts), -1
                ), roles, residuals

    def own_bins(self, model_idx: int, bins: np.ndarray) -> np.ndarray:
        return np.array(
            [
                row if lut is None else lut.take(row)
                for lut, row in zip(self._coarser[model_idx], bins)
            ]
        )

    def _translation(
        self, model_edges: np.ndarray, shared: np.ndarray
    ) -> np.ndarray | None:
        if len(model_edges) == len(shared):
            return None
        return np.append(
            MISSING_BIN, model_edges.searchsorted(np.append(shared, np.inf)) + 1
        ).astype(self.bin_type)


class BinnedDataset:
    """Binned rows shared by multiple models, checkpointed once and cached until `close` is called."""

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        roles: Sequence[Column],
        edges: Sequence[BinEdges],
    ):
        """`roles` has one column per model, marking each row `TRAINING`, `WATCHED` (evaluation) or null (unused)."""
        n_features = len(features)
        layout = BlockLayout(edges)

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                role_ids = np.array(
                    [
                        column.fill_null(UNUSED).to_numpy()
                        for column in batch.columns[n_features + 1 :]
                    ]
                )
                yield layout.pack(
                    bin_columns(batch.columns[:n_features], layout.cuts),
                    role_ids,
                    to_float_array(batch[n_features]),
                )

        role_cols = [
            role.alias(f"_role_{model_idx}") for model_idx, role in enumerate(roles)
        ]
        blocks_df = df.select(*features, label, *role_cols).mapInArrow(
            to_blocks, BLOCK_SCHEMA
        )
        self._layout = layout
        self._labelled = checkpoint(
            repartition_small_input(blocks_df, at_most=2 * len(roles))
        )
        self._blocks = self._labelled.persist()
        self._n_tasks = self._blocks.rdd.getNumPartitions()

    def close(self) -> None:
        self._blocks.unpersist()

    def totals(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, HistogramTotals]:
        """Compute histograms for the requested models in a single pass over the data."""
        layout = self._layout

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector, totals = _allocate_totals(requests, layout)
            for bins, roles, residuals in layout.unpack(batches):
                for idx, request in requests.items():
                    _accumulate_block(
                        totals[idx],
                        request,
                        layout.own_bins(idx, bins),
                        roles[idx],
                        residuals[idx],
                    )
            yield pa.record_batch({"vector": [vector.tobytes()]})

        partial_sums_df = self._blocks.mapInArrow(aggregate_partition, VECTOR_SCHEMA)
        n_partitions = self._n_tasks
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partial_sums_df = partial_sums_df.repartition(n_partitions).mapInArrow(
                _sum_vectors, VECTOR_SCHEMA
            )
        vector, totals = _allocate_totals(requests, layout)
        with session_settings(partial_sums_df.sparkSession, SMALL_ARROW_BATCH_CONF):
            for row in partial_sums_df.collect():
                vector += np.frombuffer(row.vector)
        return totals

    def subtract(self, finders: Mapping[int, LeafFinder]) -> None:
        """Cache the residuals after all trees fitted so far, so that later passes can skip those trees.

        Residuals are always derived from the original checkpoint, so nothing is rewritten and recovering from a lost
        executor recomputes only one step of lineage.
        """
        layout = self._layout

        def update_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bins, roles, labels in layout.unpack(batches):
                residuals = labels.copy()
                for model_idx, finder in finders.items():
                    residuals[model_idx] -= finder.predict(
                        layout.own_bins(model_idx, bins)
                    )
                yield layout.pack(bins, roles, residuals)

        self.close()
        self._blocks = self._labelled.mapInArrow(
            update_residuals, BLOCK_SCHEMA
        ).persist()


def _allocate_totals(
    requests: Mapping[int, HistogramRequest], layout: BlockLayout
) -> tuple[np.ndarray, dict[int, HistogramTotals]]:
    """Allocate a flat vector of zeros and return it along with each model's totals as views into it."""
    shapes = []
    for model_idx, request in requests.items():
        histogram_shape = (
            request.slots.max() + 1,
            len(layout.cuts),
            layout.n_bins[model_idx],
        )
        shapes += [(2, 3), histogram_shape, histogram_shape]
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    vector = np.zeros(end_offsets[-1])
    views = [
        segment.reshape(shape)
        for segment, shape in zip(np.split(vector, end_offsets[:-1]), shapes)
    ]
    return vector, {
        model_idx: HistogramTotals(*views[3 * i : 3 * i + 3])
        for i, model_idx in enumerate(requests)
    }


def _accumulate_block(
    totals: HistogramTotals,
    request: HistogramRequest,
    bins: np.ndarray,
    roles: np.ndarray,
    cached_residuals: np.ndarray,
) -> None:
    """Add a block's current residuals to the histograms, skipping rows whose leaf has no histogram slot."""
    slots = (
        request.slots[request.growing.leaves(bins)[:, 0]]
        if request.growing
        else np.zeros(len(roles), np.intp)
    )
    for role in (TRAINING,) if request.growing else (TRAINING, WATCHED):
        rows = np.flatnonzero((roles == role) & (slots >= 0))
        row_bins = bins.take(rows, axis=1)
        residuals = (
            cached_residuals[rows]
            - request.base
            - (request.recent.predict(row_bins) if request.recent else 0)
        )
        if not request.growing:
            totals.errors[role] += (
                len(rows),
                np.abs(residuals).sum(),
                np.square(residuals).sum(),
            )
        if role == TRAINING:
            n_slots, _, n_bins = totals.counts.shape
            for feature, cell_ids in enumerate(slots[rows] * n_bins + row_bins):
                totals.counts[:, feature] += np.bincount(
                    cell_ids, None, n_slots * n_bins
                ).reshape(n_slots, n_bins)
                totals.sums[:, feature] += np.bincount(
                    cell_ids, residuals, n_slots * n_bins
                ).reshape(n_slots, n_bins)


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(vector.as_buffer())
        for batch in batches
        for vector in batch.column(0)
    )
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"vector": [total.tobytes()]})
