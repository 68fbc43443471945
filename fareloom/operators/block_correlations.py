"""Correlate a feature's attributions with the other features, within blocks of instances sorted by its value.

Sorting once per feature would shuffle each instance as many times as it has features. Instead, instances are
range-partitioned once by ID into slices. IDs break ties, so the instances in a slice that share a value have
consecutive ranks, which can be derived from counts alone. Only blocks that span several slices are shuffled again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, count, expr, xxhash64

from fareloom.operators.ordering import with_running_totals

# The block size is a tenth of the instance count, clamped between 1 and this value.
MAX_BLOCK_ROWS = 50
# Approximate number of rows a task holds in memory at once. Affects partitioning only, not the results.
ROWS_PER_SLICE = 250_000
SAMPLES_PER_SLICE = 50


def compute_block_correlations(instances: DataFrame) -> DataFrame:
    """Sum the absolute per-block correlations into a `partner_score` per `model`, `feature_no` and `sibling_no`.

    `instances` has `model`, `instance_id` and three arrays with one element per model feature: `siblings` (feature
    values), `shap_values` (attributions) and `included` (whether to include the instance for that feature).
    """
    double_columns = {
        name: col(name).cast("array<double>") for name in ("siblings", "shap_values")
    }
    sliced = instances.withColumns(
        {**double_columns, "slice": _build_slice_id(instances)}
    )
    counts = (
        sliced.selectExpr(
            "model",
            "slice",
            "included",
            "posexplode_outer(siblings) AS (feature_no, value)",
        )
        .where("included[feature_no]")
        .groupBy("model", "feature_no", "value", "slice")
        .agg(count("*").alias("n"))
    )
    runs = with_running_totals(
        counts, ["model", "feature_no"], [asc_nulls_last("value"), "slice"], ["n"]
    )
    runs = runs.drop("value").withColumnsRenamed(
        {"model": "run_model", "slice": "run_slice"}
    )
    key_schema = (
        f"model {instances.schema['model'].dataType.simpleString()}, feature_no int"
    )
    return (
        sliced.groupBy("model", "slice")
        .cogroup(runs.groupBy("run_model", "run_slice"))
        .applyInArrow(
            _score_slice,
            f"{key_schema}, entries array<double>, rank long, block long, shap_value double",
        )
        .withColumn(
            "part", expr(f"block div {max(1, ROWS_PER_SLICE // MAX_BLOCK_ROWS)}")
        )
        .groupBy("model", "feature_no", "part")
        .applyInArrow(_merge_partial_scores, f"{key_schema}, entries array<double>")
        .selectExpr("model", "feature_no", "posexplode(entries) AS (sibling_no, score)")
        .groupBy("model", "feature_no", "sibling_no")
        .agg(F.sum("score").alias("partner_score"))
    )


def _build_slice_id(instances: DataFrame) -> Column:
    """Build a slice ID column that is non-decreasing in `instance_id`.

    The range bounds are computed eagerly so that every pass partitions the rows identically.
    """
    is_sampled = (
        xxhash64("model", "instance_id") % max(1, ROWS_PER_SLICE // SAMPLES_PER_SLICE)
        == 0
    )
    sampled_ids = (
        instances.where(is_sampled)
        .select("instance_id")
        .dropna()
        .toArrow()[0]
        .to_numpy()
    )
    bounds = np.sort(sampled_ids)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]

    def assign_slices(ids: pa.Array) -> pa.Array:
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False)
        slice_ids = np.zeros(len(ids), np.int32)
        slice_ids[is_valid] = bounds.searchsorted(
            ids.drop_null().to_numpy(zero_copy_only=False)
        )
        return pa.array(slice_ids)

    return arrow_udf(assign_slices, "int")("instance_id")


def _score_slice(instances: pa.Table, runs: pa.Table) -> pa.Table:
    """Score a slice's complete blocks and pass through the rows of its partial blocks.

    The scores are returned as one row per feature with a null `block`. `runs` provides the ranks of the slice's
    instances for each feature and value.
    """
    id_order = pc.array_sort_indices(
        instances["instance_id"], null_placement="at_start"
    ).to_numpy()
    values, shap_values, included = (
        _to_matrix(instances[name]) for name in ("siblings", "shap_values", "included")
    )
    model = instances["model"][0]
    empty_ints = np.empty(0, np.int64)
    tables = [
        _build_arrow_table(
            model,
            0,
            values[:0],
            rank=empty_ints,
            block=empty_ints,
            shap_value=np.empty(0),
        )
    ]
    for feature in runs["feature_no"].unique().to_pylist():
        feature_runs = runs.filter(pc.equal(runs["feature_no"], feature)).sort_by(
            "n_through"
        )
        n, cum_counts, n_total = (
            feature_runs[name].to_numpy() for name in ("n", "n_through", "n_total")
        )
        row_indices = id_order[included[id_order, feature]]
        row_indices = row_indices[values[row_indices, feature].argsort(kind="stable")]
        ranks = np.repeat(cum_counts - n.cumsum(), n) + np.arange(len(row_indices))
        block_size = max(1, min(MAX_BLOCK_ROWS, n_total[0] // 10))
        block_ids = ranks // block_size
        shap = shap_values[row_indices, feature]
        _, sizes = np.unique(block_ids, return_counts=True)
        is_partial = np.repeat(sizes < block_size, sizes)
        tables.append(
            _build_arrow_table(
                model,
                feature,
                _sum_abs_correlations(
                    block_ids[~is_partial],
                    shap[~is_partial],
                    values[row_indices[~is_partial]],
                ),
            )
        )
        position_columns = {"rank": ranks[is_partial], "block": block_ids[is_partial]}
        tables.append(
            _build_arrow_table(
                model,
                feature,
                values[row_indices[is_partial]],
                **position_columns,
                shap_value=shap[is_partial],
            )
        )
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _merge_partial_scores(rows: pa.Table) -> pa.Table:
    """Return one row of scores: sum the per-slice scores if `block` is null, otherwise score the reassembled blocks."""
    rows = rows.sort_by("rank")
    entries = _to_matrix(rows["entries"])
    if rows["block"].null_count:
        scores = entries.sum(axis=0, keepdims=True)
    else:
        scores = _sum_abs_correlations(
            rows["block"].to_numpy(), rows["shap_value"].to_numpy(), entries
        )
    return _build_arrow_table(rows["model"][0], rows["feature_no"][0].as_py(), scores)


def _sum_abs_correlations(
    block_ids: np.ndarray, shap: np.ndarray, feature_matrix: np.ndarray
) -> np.ndarray:
    """Return one row with each feature's absolute correlation with `shap`, summed over blocks.

    The input must be sorted by block. A block in which either variable is constant contributes 0.
    """
    _, starts, sizes = np.unique(block_ids, return_index=True, return_counts=True)

    def compute_block_means(values: np.ndarray) -> np.ndarray:
        is_valid = ~np.isnan(values)
        return np.add.reduceat(np.where(is_valid, values, 0), starts) / np.add.reduceat(
            is_valid, starts, dtype=int
        ).clip(1)

    def centre_by_block(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant block is exactly zero despite rounding error in its mean.
        values = values - np.repeat(np.fmin.reduceat(values, starts), sizes)
        return values - np.repeat(compute_block_means(values), sizes)

    scores = []
    for feature_values in feature_matrix.T:
        x = centre_by_block(feature_values)
        y = centre_by_block(np.where(np.isnan(feature_values), np.nan, shap))
        std_products = np.sqrt(compute_block_means(x * x)) * np.sqrt(
            compute_block_means(y * y)
        )
        scores.append(
            (
                np.abs(compute_block_means(x * y))[std_products > 0]
                / std_products[std_products > 0]
            ).sum()
        )
    return np.array([scores])


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _build_arrow_table(
    model: pa.Scalar, feature: int, entries: np.ndarray, **extra_columns: np.ndarray
) -> pa.Table:
    n_rows, n_columns = entries.shape
    list_array = pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, entries.ravel()
    )
    key_columns = {
        "model": pa.repeat(model, n_rows),
        "feature_no": np.full(n_rows, feature, np.int32),
    }
    return pa.table({**key_columns, "entries": list_array, **extra_columns})
