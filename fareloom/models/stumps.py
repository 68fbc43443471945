"""Exact greedy split finding over all distinct feature values, and gradient-boosted decision stumps built on it."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, expr, lit, var_pop

from fareloom.functions.numeric import double_sql, finite_sql, quoted
from fareloom.models.boosting import (
    TIE_TOLERANCE,
    BoostingSettings,
    FitSpec,
    fit_together,
)
from fareloom.models.histograms import BinEdges, compute_quantile_edges
from fareloom.models.leaves import to_float_array
from fareloom.operators.features import feature_name, unpivot_features, filter_labelled
from fareloom.operators.joins import join_group_summary
from fareloom.operators.ordering import top_n_per_group, with_running_totals
from fareloom.runtime import in_scratch_scope, create_local_dataframe, materialize

# Maximum number of distinct values, across all features, for which each value gets its own histogram bin.
MAX_HISTOGRAM_VALUES = 60_000
# Above that limit, each feature is split into this many ranges, most of which can be pruned in each boosting round.
N_RANGES = 1_024
# Reduction in the sum of squared errors when each side of the split predicts its mean.
SPLIT_GAIN_SQL = (
    "n_left / (n_left + n_right) * n_right * pow(left_mean - right_mean, 2)"
)


class Stump(NamedTuple):
    """A decision stump with its left and right prediction updates and the training RMSE after applying it."""

    feature: str
    threshold: float
    n_left: int
    left_value: float
    right_value: float
    train_rmse: float


STUMPS_SCHEMA = """round_no int, feature string, threshold double, n_left long,
                   left_value double, right_value double, train_rmse double"""


def compute_split_candidates(
    rows: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute the left and right row counts and target sums for every candidate split.

    Each distinct value of a feature, except its maximum, is a candidate threshold. Values less than or equal to the
    threshold go left; greater and missing values go right.
    """
    value_stats = (
        unpivot_features(rows, features, [target])
        .groupBy("feature_no", col("feature_value").alias("threshold"))
        .agg(count("*").alias("n"), F.sum(target).alias("sum"))
    )
    return _with_split_totals(value_stats)


def _with_split_totals(value_stats: DataFrame) -> DataFrame:
    value_stats = value_stats.withColumn(
        "present", expr("bigint(threshold IS NOT NULL)")
    )
    running_totals = with_running_totals(
        value_stats,
        ["feature_no"],
        [asc_nulls_last("threshold")],
        ["n", "sum", "present"],
    )
    return running_totals.where("present_through < present_total").selectExpr(
        "feature_no",
        "threshold",
        "n_through AS n_left",
        "n_total - n_through AS n_right",
        "sum_through AS sum_left",
        "sum_total - sum_through AS sum_right",
    )


def find_best_splits(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return each feature's best split by `gain` (squared error reduction), breaking ties by lowest threshold."""
    candidates = compute_split_candidates(
        filter_labelled(rows, label), features, label
    ).selectExpr(
        "*",
        "sum_left / n_left AS left_mean",
        "try_divide(sum_right, n_right) AS right_mean",
    )
    scored = candidates.withColumn("gain", expr(SPLIT_GAIN_SQL))
    max_gains = scored.groupBy("feature_no").agg(F.max("gain").alias("greatest_gain"))
    tied_splits = join_group_summary(scored, max_gains, ["feature_no"]).where(
        f"gain >= greatest_gain * (1 - {TIE_TOLERANCE})"
    )
    best_splits = top_n_per_group(
        tied_splits, ["feature_no"], ["threshold"], 1, "place"
    )
    return best_splits.select(
        feature_name(features),
        "threshold",
        "n_left",
        "n_right",
        "left_mean",
        "right_mean",
        "gain",
    )


@in_scratch_scope
def fit_stumps(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    n_stumps: int = 20,
    learning_rate: float = 0.3,
) -> DataFrame:
    """Fit boosted stumps with exact split finding, starting from the label mean. Return one row per stump, in order.

    Uses the histogram trainer when every distinct value can have its own bin. Otherwise, each round prunes ranges
    of thresholds and evaluates the remaining candidates in a DataFrame. Both paths produce the same stumps.
    """
    rows = filter_labelled(rows, label).select(*features, label)
    settings = BoostingSettings(
        n_stumps, 1, learning_rate, min_gain=-math.inf, learn_missing=False
    )
    distinct_values = (
        unpivot_features(rows, features)
        .dropna()
        .distinct()
        .limit(MAX_HISTOGRAM_VALUES + 1)
        .toArrow()
    )
    feature_nos, values = (column.to_numpy() for column in distinct_values.columns)
    if len(values) > MAX_HISTOGRAM_VALUES:
        stumps = _fit_from_candidate_table(materialize(rows), features, label, settings)
    else:
        edges = [
            np.sort(values[feature_nos == index])[:-1] for index in range(len(features))
        ]
        stumps = (
            _fit_from_histograms(rows, features, label, settings, edges)
            if any(map(len, edges))
            else ()
        )
    return create_local_dataframe(
        rows.sparkSession,
        [(round_no, *stump) for round_no, stump in enumerate(stumps, 1)],
        STUMPS_SCHEMA,
    )


def _fit_from_histograms(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    edges: BinEdges,
) -> Iterator[Stump]:
    (fitted,) = fit_together(rows, features, label, [FitSpec(settings)], edges=[edges])
    for (root, left, right), stage in zip(fitted.trees, fitted.stages):
        updates = (settings.learning_rate * leaf.leaf_value for leaf in (left, right))
        yield Stump(
            root.feature, root.threshold, left.cover, *updates, stage.train_rmse
        )


def _fit_from_candidate_table(
    rows: DataFrame, features: Sequence[str], label: str, settings: BoostingSettings
) -> Iterator[Stump]:
    l2 = double_sql(settings.l2)
    score = expr(
        f"pow(sum_left, 2) / (n_left + {l2}) + pow(sum_right, 2) / (n_right + {l2})"
    )
    (edges,) = compute_quantile_edges(rows, features, [lit(True)], N_RANGES)
    n_rows, mean, variance = rows.select(count("*"), avg(label), var_pop(label)).first()
    residual_terms = [quoted(label), double_sql(mean)]
    squared_error = n_rows * variance
    for _ in range(settings.n_trees):
        residuals = rows.selectExpr(
            *map(quoted, features), f"{' - '.join(residual_terms)} AS _residual"
        )
        value_stats = materialize(
            _sum_by_threshold(
                residuals, edges, _find_candidate_ranges(residuals, edges, settings.l2)
            )
        )
        scored = _with_split_totals(value_stats).withColumn("score", score)
        score_cutoff = scored.select(F.max("score")).first()[0] * (1 - TIE_TOLERANCE)
        best = (
            scored.where(col("score") >= score_cutoff)
            .orderBy("feature_no", "threshold")
            .first()
        )
        feature, leaf_stats = features[best.feature_no], (
            (best.n_left, best.sum_left),
            (best.n_right, best.sum_right),
        )
        left, right = updates = [
            settings.learning_rate * total / (n + settings.l2)
            for n, total in leaf_stats
        ]
        left_condition = f"{finite_sql(feature)} <= {double_sql(best.threshold)}"
        residual_terms.append(
            f"if({left_condition}, {double_sql(left)}, {double_sql(right)})"
        )
        squared_error += sum(
            update * (n * update - 2 * total)
            for update, (n, total) in zip(updates, leaf_stats)
        )
        yield Stump(
            feature,
            best.threshold,
            best.n_left,
            left,
            right,
            math.sqrt(max(squared_error, 0) / n_rows),
        )


def _find_candidate_ranges(
    rows: DataFrame, edges: BinEdges, l2: float
) -> list[np.ndarray]:
    """Return a mask per feature of the ranges that may contain a threshold scoring higher than every bin edge.

    Ranges are indexed by their upper edge. Within a range, the left count is bounded by the counts at the endpoints,
    and the left sum by including only the range's negative or only its positive residuals. The score is convex in
    both, so its maximum over the four corners is an upper bound.
    """
    totals = _sum_by_threshold(
        rows, edges, [np.zeros(len(feature_edges), bool) for feature_edges in edges]
    ).toArrow()
    best_score, upper_bounds = 0.0, []
    for feature_no, feature_edges in enumerate(edges):
        feature_totals = totals.filter(
            totals["feature_no"].to_numpy() == feature_no
        ).sort_by("threshold")
        n_total, sum_total = (
            feature_totals[name].to_numpy().sum() for name in ("n", "sum")
        )
        n, sums, positive_sums = (
            feature_totals[name].to_numpy()[: len(feature_edges)]
            for name in ("n", "sum", "positive")
        )

        def score_split(n_left: np.ndarray, sum_left: np.ndarray) -> np.ndarray:
            return sum_left**2 / (n_left + l2) + (sum_total - sum_left) ** 2 / (
                n_total - n_left + l2
            )

        cum_counts, cum_sums = n.cumsum(), sums.cumsum()
        best_score = score_split(cum_counts, cum_sums)[:-1].max(initial=best_score)
        corners = product(
            (cum_counts - n, cum_counts),
            (cum_sums - positive_sums, cum_sums - sums + positive_sums),
        )
        upper_bounds.append(
            np.max([score_split(*corner) for corner in corners], axis=0)
        )
    return [bound >= best_score * (1 - 10 * TIE_TOLERANCE) for bound in upper_bounds]


def _sum_by_threshold(
    rows: DataFrame, edges: BinEdges, exact_masks: Sequence[np.ndarray]
) -> DataFrame:
    """Aggregate the residuals (the last column) by feature and threshold.

    Returns their count `n`, their `sum` and the sum of the `positive` ones. Feature values are rounded up to a bin
    edge, except in the ranges selected by `exact_masks`.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            residuals = to_float_array(batch.columns[-1])
            for feature_no, (feature_edges, exact_mask) in enumerate(
                zip(edges, exact_masks)
            ):
                values = to_float_array(batch[feature_no])
                range_ids = np.where(
                    np.isfinite(values),
                    feature_edges.searchsorted(values),
                    len(feature_edges),
                )
                rounded = np.where(
                    np.append(exact_mask, False)[range_ids],
                    values,
                    np.append(feature_edges, np.nan)[range_ids],
                )
                thresholds, threshold_indices = np.unique(rounded, return_inverse=True)
                sums = [
                    np.bincount(threshold_indices, weights)
                    for weights in (None, residuals, np.maximum(residuals, 0))
                ]
                key_columns = [
                    np.full(len(thresholds), feature_no),
                    pa.array(thresholds, from_pandas=True),
                ]
                yield pa.record_batch(
                    [*key_columns, *sums],
                    ["feature_no", "threshold", "n", "sum", "positive"],
                )

    partial_sums = rows.mapInArrow(
        aggregate_batches,
        "feature_no long, threshold double, n long, sum double, positive double",
    )
    return partial_sums.groupBy("feature_no", "threshold").agg(
        *[F.sum(name).alias(name) for name in partial_sums.columns[2:]]
    )
