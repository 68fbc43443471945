"""Exact per-row SHAP values for tree models (Lundberg, Erion and Lee, 2018) on batch or streaming DataFrames.

The value of a feature subset is the prediction obtained when splits on those features follow the row and all other
splits take the cover-weighted average of their children. A leaf's contribution then depends only on which of its
per-feature split conditions the row satisfies. These few cases are precomputed once per model as lookup tables, so
tasks only perform lookups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, lit

from fareloom.models.ensemble import TreeEnsemble
from fareloom.models.leaves import LeafBounds, bin_columns, iter_row_chunks
from fareloom.models.scoring import prediction
from fareloom.operators.conform import require_columns
from fareloom.operators.features import feature_name, feature_vector

# A Python worker holds all lookup tables for one chunk of trees in memory, so cap their total size.
MAX_TABLE_ENTRIES = 32_000_000
# Leaves whose paths split on the same features share a lookup table, subject to both limits.
MAX_GROUP_TABLE_ROWS = 1_024
MAX_LEAVES_PER_GROUP = 62
ADDITIVITY_TOLERANCE = 1e-6


class TablesTooLargeError(ValueError):
    """Raised when the lookup tables for a set of trees would exceed `MAX_TABLE_ENTRIES`."""


class ShapleyTables(NamedTuple):
    """A model's SHAP lookup tables. The index into each table is the sum of the offsets for each feature's bin."""

    base_value: float
    cuts: list[np.ndarray]
    offsets: list[np.ndarray]
    tables: list[tuple[list[int], np.ndarray]]

    def explain(self, bins: np.ndarray) -> np.ndarray:
        """Return a (rows, features) matrix of SHAP values."""
        table_indices = np.empty(
            (len(self.tables), bins.shape[1]), self.offsets[0].dtype
        )
        for chunk in iter_row_chunks(bins.shape[1], len(self.tables)):
            table_indices[:, chunk] = sum(
                offsets.take(bin_ids, axis=0)
                for offsets, bin_ids in zip(self.offsets, bins[:, chunk])
            ).T
        values = np.zeros(bins.shape)
        for (features, table), indices in zip(self.tables, table_indices):
            indices = indices.astype(np.intp)
            for feature, column in zip(features, table):
                values[feature] += column.take(indices)
        return values.T


def build_shapley_tables(model: TreeEnsemble) -> ShapleyTables:
    """Precompute a model's SHAP lookup tables. The cost depends only on the model, not on the data."""
    bounds = LeafBounds(model)
    edges = bounds.thresholds()
    leaf_masks = [
        bounds.admits(feature, feature_edges)
        for feature, feature_edges in enumerate(edges)
    ]
    leaf_features = [np.flatnonzero(is_used).tolist() for is_used in bounds.tested]
    leaves_by_features = groupby(
        sorted(range(len(leaf_features)), key=leaf_features.__getitem__),
        key=leaf_features.__getitem__,
    )
    groups = [
        group
        for features, leaves in leaves_by_features
        if features
        for group in _split_leaf_groups(leaf_masks, features, [*leaves])
    ]
    if sum(group.n_rows * len(group.features) for group in groups) > MAX_TABLE_ENTRIES:
        raise TablesTooLargeError(
            "the paths test too many different features to tabulate their Shapley values"
        )
    offset_dtype = np.min_scalar_type(
        max((group.n_rows for group in groups), default=0)
    )
    offsets = [np.zeros((len(mask), len(groups)), offset_dtype) for mask in leaf_masks]
    for index, group in enumerate(groups):
        stride = group.n_rows
        for feature, outcomes, outcome_of_bin in zip(
            group.features, group.outcomes, group.outcome_of_bin
        ):
            stride //= len(outcomes)
            offsets[feature][:, index] = outcome_of_bin * stride
    base_value = float(bounds.values @ bounds.cover_share.prod(axis=1))
    return ShapleyTables(
        base_value,
        edges,
        offsets,
        [(group.features, group.table(bounds)) for group in groups],
    )


class _LeafGroup(NamedTuple):
    """Leaves with the same split features. Each outcome is a bitmask of the leaves that a feature value can reach."""

    features: list[int]
    leaves: list[int]
    outcomes: Sequence[np.ndarray]
    outcome_of_bin: Sequence[np.ndarray]

    @property
    def n_rows(self) -> int:
        return math.prod(map(len, self.outcomes))

    def table(self, bounds: LeafBounds) -> np.ndarray:
        """Return each feature's contribution, summed over the leaves, for every combination of outcomes."""
        leaf_idx = np.arange(len(self.leaves))[:, None]
        combinations = np.meshgrid(*self.outcomes, indexing="ij", copy=False)
        patterns = sum(
            (masks.ravel() >> leaf_idx & 1) << bit
            for bit, masks in enumerate(combinations)
        )
        contributions = _compute_leaf_contributions(
            bounds.values[self.leaves],
            bounds.cover_share[self.leaves][:, self.features],
        )
        return np.ascontiguousarray(contributions[leaf_idx, patterns].sum(axis=0).T)


def _split_leaf_groups(
    leaf_masks: Sequence[np.ndarray], features: list[int], leaves: list[int]
) -> list[_LeafGroup]:
    """Group the leaves, recursively halving any group that exceeds the leaf count or table size limit."""
    if len(leaves) <= MAX_LEAVES_PER_GROUP:
        bitmasks = [
            leaf_masks[feature][:, leaves] @ (1 << np.arange(len(leaves)))
            for feature in features
        ]
        group = _LeafGroup(
            features,
            leaves,
            *zip(*(np.unique(masks, return_inverse=True) for masks in bitmasks)),
        )
        if len(leaves) == 1 or group.n_rows <= MAX_GROUP_TABLE_ROWS:
            return [group]
    mid = len(leaves) // 2
    return _split_leaf_groups(leaf_masks, features, leaves[:mid]) + _split_leaf_groups(
        leaf_masks, features, leaves[mid:]
    )


@cache
def _quadrature(n_points: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre quadrature points and weights on [0, 1]."""
    return [
        ((point + 1) / 2, weight / 2)
        for point, weight in zip(*np.polynomial.legendre.leggauss(n_points))
    ]


def _compute_leaf_contributions(
    leaf_values: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Compute contributions by leaf, pattern of satisfied conditions and feature, for leaves with `d` split features.

    The Shapley weight of a subset of size s is the integral of t^s (1-t)^(d-1-s) over [0, 1]. The sum over
    subsets is therefore the integral of a polynomial, which quadrature evaluates exactly.
    """
    n_features = cover_fractions.shape[1]
    zero_fractions = cover_fractions[:, None, :]
    deltas = (
        np.arange(2**n_features)[:, None] >> np.arange(n_features) & 1
    ) - zero_fractions
    integrals = np.zeros_like(deltas)
    for point, weight in _quadrature((n_features + 1) // 2):
        factors = zero_fractions + deltas * point
        integrals += weight * factors.prod(axis=2, keepdims=True) / factors
    return leaf_values[:, None, None] * deltas * integrals


def explain(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `base_value` and a `shap_values` array in model feature order. Together they sum to the prediction.

    SHAP values are additive across trees, so a model whose lookup tables are too large is processed in chunks of trees.
    """
    require_columns(df, model.features)
    base_value, prev_shap_cols = 0.0, []
    for tables in _build_tables_in_chunks(model):
        df = df.withColumn(
            "_shap_values", _make_shap_udf(tables)(*model.features, *prev_shap_cols)
        )
        base_value = base_value + tables.base_value
        prev_shap_cols = ["_shap_values"]
    shap_df = df.withColumns(
        {"base_value": lit(base_value), "shap_values": col("_shap_values")}
    )
    return shap_df.drop("_shap_values")


def _build_tables_in_chunks(model: TreeEnsemble) -> Iterator[ShapleyTables]:
    try:
        yield build_shapley_tables(model)
    except TablesTooLargeError:
        first_tree_id = model.nodes[0].tree_id
        last_tree_id = model.nodes[-1].tree_id
        if first_tree_id == last_tree_id:
            raise
        for _, chunk_nodes in groupby(
            model.nodes, lambda node: 2 * node.tree_id > first_tree_id + last_tree_id
        ):
            yield from _build_tables_in_chunks(
                TreeEnsemble(model.features, tuple(chunk_nodes))
            )


def _make_shap_udf(tables: ShapleyTables) -> Callable[..., Column]:
    """Build an Arrow UDF that computes SHAP values from the feature columns and adds any from previous chunks."""
    n_features = len(tables.cuts)

    def shapley_values(*columns: pa.Array) -> pa.Array:
        values = tables.explain(bin_columns(columns[:n_features], tables.cuts))
        for prev_values in columns[n_features:]:
            values += prev_values.flatten().to_numpy().reshape(-1, n_features)
        return to_list_array(values)

    return arrow_udf(shapley_values, "array<double>")


def require_additivity(shap_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add a check that fails the job if a row's base and SHAP values do not sum to the recomputed prediction."""
    sum_sql = " + ".join(
        [
            "base_value",
            *[f"shap_values[{index}]" for index in range(len(model.features))],
        ]
    )
    check_sql = f"""if(abs({sum_sql} - _predicted) <= {ADDITIVITY_TOLERANCE} * (1 + abs(_predicted)), shap_values,
                     raise_error('attributions do not add up to the prediction'))"""
    scored_df = shap_df.withColumn("_predicted", prediction(model))
    return scored_df.withColumn("shap_values", expr(check_sql)).drop("_predicted")


def to_long_format(
    shap_df: DataFrame, features: Sequence[str], keep: Sequence[str | Column]
) -> DataFrame:
    """Explode to long format with the `keep` columns, `feature`, `feature_value`, `shap_value` and `base_value`."""
    # A plain `posexplode` makes Spark infer a filter on the array, which would evaluate the SHAP UDF twice.
    long_df = shap_df.withColumn("_inputs", feature_vector(features)).selectExpr(
        "*", "posexplode_outer(shap_values) AS (feature_no, shap_value)"
    )
    feature_value = expr("_inputs[feature_no] AS feature_value")
    return long_df.select(
        *keep, feature_name(features), feature_value, "shap_value", "base_value"
    )


def to_array_format(
    shap_df: DataFrame, features: Sequence[str], keep: Sequence[str | Column]
) -> DataFrame:
    """Return the same data as `to_long_format`, as per-row `features`, `feature_values` and `shap_values` arrays."""
    sorted_features = sorted(features)
    return shap_df.select(
        *keep,
        lit(sorted_features).alias("features"),
        feature_vector(sorted_features).alias("feature_values"),
        array(
            *[col("shap_values")[features.index(name)] for name in sorted_features]
        ).alias("shap_values"),
        "base_value",
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
