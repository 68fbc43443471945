"""Prediction error analysis: pairwise model comparison and per-segment metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from fareloom.functions.numeric import quoted
from fareloom.operators.joins import join_group_summary
from fareloom.operators.keys import add_placeholder_keys
from fareloom.operators.metrics import error_metric
from fareloom.operators.ordering import value_at_rank, compute_value_ranks

# Log-scale buckets for absolute errors, 16 per power of two. The full double range needs fewer than 34,000 buckets.
ERROR_BUCKET_SQL = "floor(16 * log2(greatest(abs(residual), 1e-300D))) AS band"


def compare_predictions(
    scored: DataFrame, label: str, prediction_a: str, prediction_b: str, period: str
) -> DataFrame:
    """Compute error metrics and win counts for two prediction columns, per `period` and in an `all` total row.

    `period` must be a string column. A model wins a row if its absolute error is strictly smaller.
    """
    error_exprs = {
        name: f"abs({quoted(label)} - {quoted(name)})"
        for name in (prediction_a, prediction_b)
    }
    metrics = [
        error_metric(metric, label, name).alias(f"{name}_{metric}")
        for metric in ("mae", "rmse")
        for name in error_exprs
    ]
    win_counts = [
        expr(f"count_if({error_exprs[winner]} < {error_exprs[loser]})").alias(
            f"{winner}_wins"
        )
        for winner, loser in (
            (prediction_a, prediction_b),
            (prediction_b, prediction_a),
        )
    ]
    return (
        add_placeholder_keys(
            scored.select(period, label, prediction_a, prediction_b), period, [""]
        )
        .rollup(period)
        .agg(
            grouping(period).alias("is_total"),
            count(label).alias("n"),
            *metrics,
            *win_counts,
        )
        .where("n > 0 OR is_total = 1")
        .withColumn(period, expr(f"if(is_total = 1, 'all', {quoted(period)})"))
        .drop("is_total")
    )


def error_by_segment(
    residuals: DataFrame, segments: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute `n`, `mean_residual`, `mae`, `rmse` and the exact `median_abs_error` for each group of each segment.

    `segments` maps a name to its grouping columns; columns that a segment does not use are null in its rows.
    `residuals` is scanned twice and never fully sorted. The first pass aggregates errors by bucket to get the sums
    and locate each median's bucket. The second ranks only the few percent of rows in those buckets.
    """
    columns = list(dict.fromkeys(name for names in segments.values() for name in names))
    group_keys = ["segment", *columns]
    segment_expr = _explode_segments(segments, columns)
    errors = residuals.select(
        segment_expr, expr(ERROR_BUCKET_SQL), F.abs("residual").alias("error")
    )
    summaries = _summarize_groups(residuals, columns, segment_expr)
    median_candidates = join_group_summary(errors, summaries, group_keys).where(
        "band = summary.band"
    )
    return (
        compute_value_ranks(median_candidates, [*group_keys, "summary"], "error")
        .groupBy(*group_keys, "summary")
        .agg(
            value_at_rank("error", col("summary.rank_in_band")).alias(
                "median_abs_error"
            )
        )
        .select(
            *group_keys,
            "summary.n",
            "summary.mean_residual",
            "summary.mae",
            "summary.rmse",
            "median_abs_error",
        )
    )


def _explode_segments(
    segments: Mapping[str, Sequence[str]], columns: Sequence[str]
) -> Column:
    """Explode each row into one row per `segment`, setting the `columns` that the segment does not use to null."""
    segment_structs = []
    for segment, segment_columns in segments.items():
        values = [
            when(lit(name in segment_columns), col(name)).alias(name)
            for name in columns
        ]
        segment_structs.append(struct(lit(segment).alias("segment"), *values))
    return inline(array(*segment_structs))


def _summarize_groups(
    residuals: DataFrame, columns: Sequence[str], segment_expr: Column
) -> DataFrame:
    """Build a `summary` struct per group: row count, error metrics, and the median's bucket and rank within it."""
    group_keys = ["segment", *columns]
    sum_terms = {
        "n": "1",
        "signed": "residual",
        "absolute": "abs(residual)",
        "squared": "residual * residual",
    }
    bucket_stats = (
        residuals.groupBy(*columns, expr(ERROR_BUCKET_SQL))
        .agg(*[expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()])
        .select(segment_expr, "band", *sum_terms)
        .groupBy(*group_keys, "band")
        .agg(*[F.sum(name).alias(name) for name in sum_terms])
    )
    group_window = Window.partitionBy(*group_keys)
    with_totals = bucket_stats.select(
        *group_keys,
        "band",
        col("n").alias("in_band"),
        F.sum("n").over(group_window.orderBy("band")).alias("through"),
        *[F.sum(name).over(group_window).alias(name) for name in sum_terms],
    )
    metrics_sql = (
        "signed / n AS mean_residual, absolute / n AS mae, sqrt(squared / n) AS rmse"
    )
    return (
        with_totals.withColumn(
            "rank_in_band", expr("(n + 1) div 2 - (through - in_band)")
        )
        .where("rank_in_band BETWEEN 1 AND in_band")
        .select(
            *group_keys,
            expr(f"struct(band, rank_in_band, n, {metrics_sql}) AS summary"),
        )
    )
