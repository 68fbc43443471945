"""Detect and cluster redundant features, which carry the same information about the label.

A univariate model of the label is fitted for each feature. The distance to another feature is the fraction of that
model's prediction variance that the other feature cannot explain. Counts and label sums per pair of bins are
sufficient statistics for these models, so Spark aggregates all rows into joint histograms in a single pass. The size
of each histogram depends only on the number of bins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from fareloom.functions.numeric import finite_sql
from fareloom.models.boosting import MAX_BINS, BoostingSettings, find_best_split
from fareloom.models.histograms import BinEdges, compute_quantile_edges
from fareloom.models.leaves import MISSING_BIN, to_float_array, bin_columns
from fareloom.operators.features import unpivot_features, filter_labelled
from fareloom.operators.ordering import compute_value_ranks
from fareloom.runtime import create_local_dataframe

DISTANCE_CUTOFF = 0.5
FITTED, HELD_OUT = 0, 1
UNIVARIATE_BOOSTING_PARAMS = BoostingSettings(
    n_trees=20, max_depth=3, learning_rate=0.6
)
# Predictions whose standard deviation is at most this fraction of their mean are constant up to rounding error.
ZERO_VARIANCE_TOLERANCE = 1e-12

# Pairwise feature distances, keyed by the two feature names in sorted order.
Distances = Mapping[tuple[str, str], float]
# Fits one prediction per bin from the per-bin row counts and target sums.
Learner = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ClusterMerge(NamedTuple):
    """One merge in the dendrogram: the features in the merged cluster and the linkage distance."""

    members: frozenset[str]
    distance: float


def compute_binned_distances(
    df: DataFrame, features: Sequence[str], label: str, bins: int = 32
) -> Distances:
    """Compute pairwise distances from bin means, using only rows where the label and all features are finite."""
    complete_df = df.where(
        " AND ".join(f"{finite_sql(name)} IS NOT NULL" for name in (*features, label))
    )
    features = sorted(features)
    histograms = _compute_pair_histograms(
        complete_df,
        features,
        label,
        _compute_bin_edges(complete_df, features, bins),
        held_out=lit(False),
    )
    return _compute_pairwise_distances(histograms, _fit_bin_means, test_on=FITTED)


def compute_learned_distances(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    held_out: Column,
    bins: int = MAX_BINS,
) -> Distances:
    """Compute pairwise distances from boosted trees with the trainer's binning, evaluated on unseen `held_out` rows."""
    df = filter_labelled(df, label)
    features = sorted(features)
    (edges,) = compute_quantile_edges(df, features, [~held_out], bins)
    return _compute_pairwise_distances(
        _compute_pair_histograms(df, features, label, edges, held_out),
        _fit_boosted_trees,
        test_on=HELD_OUT,
    )


def single_linkage(distances: Distances, cutoff: float) -> list[ClusterMerge]:
    """Return the single-linkage cluster merges up to `cutoff`, in ascending order of distance."""
    clusters = {name: frozenset([name]) for pair in distances for name in pair}
    merges = []
    for (a, b), distance in sorted(
        distances.items(), key=lambda item: (item[1], item[0])
    ):
        if distance <= cutoff and clusters[a] != clusters[b]:
            merges.append(ClusterMerge(clusters[a] | clusters[b], distance))
            clusters.update(dict.fromkeys(merges[-1].members, merges[-1].members))
    return merges


def build_cluster_table(
    spark: SparkSession, distances: Distances, cutoff: float = DISTANCE_CUTOFF
) -> DataFrame:
    """Return each feature pair's distance and clusters. A cluster is named after its first member in sorted order."""
    cluster_names = {
        name: min(merge.members)
        for merge in single_linkage(distances, cutoff)
        for name in merge.members
    }
    return create_local_dataframe(
        spark,
        [
            (a, b, distance, cluster_names.get(a, a), cluster_names.get(b, b))
            for (a, b), distance in distances.items()
        ],
        "feature_a string, feature_b string, distance double, cluster_a string, cluster_b string",
    )


def compute_clustered_importance(
    importance_df: DataFrame,
    distances: Distances,
    cutoff: float = DISTANCE_CUTOFF,
    max_bars: int = 10,
) -> DataFrame:
    """Return the bars of each model's feature importance chart, ordered so that redundant features are adjacent.

    `importance_df` comes from `global_importance`. Each dendrogram branch is ranked by its most important feature.
    `join_distance` is the distance at which a feature first merges into its `cluster`, or null for singletons. If
    there are more than `max_bars` features, the least important are summed into a final, unnamed bar.
    """
    merges = single_linkage(distances, cutoff)
    model_window = Window.partitionBy("model")
    # A feature's sort key lists the best rank in each branch containing it, from its top-level cluster down to itself.
    branch_ranks = []
    cluster_names = []
    merge_distances = []
    for merge in merges:
        is_member = col("feature").isin(*merge.members)
        branch_ranks.insert(
            0,
            when(
                is_member,
                F.min(when(is_member, col("importance_rank"))).over(model_window),
            ),
        )
        cluster_names.insert(0, when(is_member, min(merge.members)))
        merge_distances.append(when(is_member, merge.distance))
    bar = struct(
        array_compact(array(*branch_ranks, "importance_rank")).alias("path"),
        "feature",
        coalesce(*cluster_names, "feature").alias("cluster"),
        coalesce(*merge_distances, lit(None).cast("double")).alias("join_distance"),
    )
    has_own_bar = (col("importance_rank") < max_bars) | (
        count("*").over(model_window) <= max_bars
    )
    bars_df = (
        importance_df.withColumn("bar", when(has_own_bar, bar))
        .groupBy("model", "bar")
        .agg(
            expr("int(count(*)) AS n_features"),
            F.sum("mean_abs_shap").alias("mean_abs_shap"),
        )
    )
    bar_no = (
        row_number()
        .over(model_window.orderBy(asc_nulls_last("bar.path")))
        .alias("bar_no")
    )
    return bars_df.select(
        "model",
        bar_no,
        "bar.feature",
        "n_features",
        "mean_abs_shap",
        "bar.cluster",
        "bar.join_distance",
    )


def _compute_pair_histograms(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    edges: BinEdges,
    held_out: Column,
) -> dict[tuple[str, str], np.ndarray]:
    """Return a histogram per feature pair, indexed by (row count or label sum, holdout flag, first bin, second bin)."""
    pairs = list(combinations(range(len(features)), 2))
    n_bins = max(map(len, edges)) + 2
    shape = (2, n_bins, n_bins)
    size = math.prod(shape)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((2, len(pairs), size))
        for batch in batches:
            *columns, labels, holdout_flags = batch.columns
            binned = bin_columns(columns, edges)
            label_values = to_float_array(labels)
            row_offsets = (holdout_flags.to_numpy() * shape[1] + binned) * shape[2]
            for pair_idx, (a, b) in enumerate(pairs):
                cell_ids = row_offsets[a] + binned[b]
                np.add.at(counts[pair_idx], cell_ids, 1.0)
                np.add.at(sums[pair_idx], cell_ids, label_values)
        nonzero_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": nonzero_ids,
                "n": counts.take(nonzero_ids),
                "total": sums.take(nonzero_ids),
            }
        )

    partials_df = df.select(*features, label, held_out.cast("int").alias("_side"))
    partials_df = partials_df.mapInArrow(
        aggregate_partition, "cell long, n double, total double"
    )
    indices, *totals = (
        column.to_numpy()
        for column in partials_df.groupBy("cell").sum("n", "total").toArrow().columns
    )
    dense = np.zeros((2, len(pairs) * size))
    dense[:, indices] = totals
    dense = dense.reshape(2, len(pairs), *shape)
    return {
        (features[a], features[b]): dense[:, pair_idx]
        for pair_idx, (a, b) in enumerate(pairs)
    }


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Return the upper edges of each feature's equal-frequency bins, excluding the last. Tied values share a bin."""
    ranked_df = compute_value_ranks(
        unpivot_features(df, features), ["feature_no"], "feature_value"
    )
    bin_idx = expr(f"{bins} * (n_through - n) div n_total")
    maxima = (
        ranked_df.groupBy("feature_no", bin_idx).agg(F.max("feature_value")).collect()
    )
    return [
        np.sort([edge for feature, _, edge in maxima if feature == index])[:-1]
        for index in range(len(features))
    ]


def _compute_pairwise_distances(
    histograms: Mapping[tuple, np.ndarray], learner: Learner, test_on: int
) -> Distances:
    return {
        pair: min(
            _unexplained_variance_ratio(*totals, learner, test_on),
            _unexplained_variance_ratio(*totals.swapaxes(2, 3), learner, test_on),
        )
        for pair, totals in histograms.items()
    }


def _unexplained_variance_ratio(
    counts: np.ndarray, sums: np.ndarray, learner: Learner, test_on: int
) -> float:
    """Return 1 - R^2 for predicting the first feature's model output from the second feature, capped at 1."""
    predictions = learner(counts[FITTED].sum(axis=1), sums[FITTED].sum(axis=1))
    surrogate_predictions = learner(
        counts[FITTED].sum(axis=0), predictions @ counts[FITTED]
    )
    weights = counts[test_on] / max(counts[test_on].sum(), 1)
    mean = weights.sum(axis=1) @ predictions
    variance = weights.sum(axis=1) @ (predictions - mean) ** 2
    if variance <= (ZERO_VARIANCE_TOLERANCE * mean) ** 2:
        return 1.0
    return min(
        1.0,
        float(
            (weights * (predictions[:, None] - surrogate_predictions) ** 2).sum()
            / variance
        ),
    )


def _fit_bin_means(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(counts, 1)


def _fit_boosted_trees(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    predictions = np.full(len(counts), sums.sum() / max(counts.sum(), 1))
    for _ in range(UNIVARIATE_BOOSTING_PARAMS.n_trees):
        predictions += _fit_residual_tree(
            counts, sums - counts * predictions, UNIVARIATE_BOOSTING_PARAMS.max_depth
        )
    return predictions


def _fit_residual_tree(
    counts: np.ndarray, residuals: np.ndarray, depth: int
) -> np.ndarray | float:
    """Fit one tree to the residuals and return its per-bin update. Each branch masks out the bins of other branches."""
    settings = UNIVARIATE_BOOSTING_PARAMS
    split = (
        find_best_split(counts[None], residuals[None], [len(counts) - 1], settings)
        if depth
        else None
    )
    if split is None:
        return settings.learning_rate * residuals.sum() / (counts.sum() + settings.l2)
    left_mask = np.arange(len(counts)) <= split.edge + 1
    left_mask[MISSING_BIN] = split.missing_left
    left, right = (
        _fit_residual_tree(counts * mask, residuals * mask, depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return np.where(left_mask, left, right)
