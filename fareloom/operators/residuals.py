"""Per-group data for residual plots: residual vs. predicted, histogram and normal Q-Q plot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from fareloom.functions.normal import with_normal_quantile
from fareloom.functions.numeric import (
    equal_width_bin,
    point_in_bin,
    quoted,
    value_range,
)
from fareloom.operators.joins import join_group_summary
from fareloom.operators.ordering import with_rank
from fareloom.operators.sketches import approximate_quantiles

DEFAULT_BINS = 50


def with_residuals(
    df: DataFrame, actual_col: str = "actual", predicted_col: str = "predicted"
) -> DataFrame:
    """Keep rows with finite actual and predicted values, and add `residual` = actual - predicted."""
    finite_df = df.where(
        " AND ".join(
            f"abs({quoted(name)}) < double('inf')"
            for name in (actual_col, predicted_col)
        )
    )
    return finite_df.withColumn(
        "residual", expr(f"{quoted(actual_col)} - {quoted(predicted_col)}")
    )


def residual_grid(
    df: DataFrame,
    group_cols: Sequence[str],
    predicted_col: str = "predicted",
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Bin residuals against predictions on a `bins` by `bins` grid.

    Returns the row count, midpoint and mean coordinates of each non-empty cell.
    """
    ranges_df = df.groupBy(*group_cols).agg(
        value_range(predicted_col).alias("x_span"),
        value_range("residual").alias("y_span"),
    )
    cells_df = (
        join_group_summary(df, ranges_df, group_cols)
        .groupBy(
            *group_cols,
            "x_span",
            "y_span",
            equal_width_bin(predicted_col, "x_span", bins).alias("predicted_bin"),
            equal_width_bin("residual", "y_span", bins).alias("residual_bin"),
        )
        .agg(
            count("*").alias("n"),
            avg(predicted_col).alias("mean_predicted"),
            avg("residual").alias("mean_residual"),
        )
    )
    return cells_df.select(
        *group_cols,
        "predicted_bin",
        "residual_bin",
        point_in_bin("predicted_bin", "x_span", bins, 0.5).alias("predicted_mid"),
        point_in_bin("residual_bin", "y_span", bins, 0.5).alias("residual_mid"),
        "n",
        "mean_predicted",
        "mean_residual",
    )


def residual_histogram(
    df: DataFrame, group_cols: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count residuals in equal-width bins between each group's minimum and maximum, including empty bins."""
    ranges_df = df.groupBy(*group_cols).agg(value_range("residual").alias("span"))
    bin_no = equal_width_bin("residual", "span", bins).alias("bin_no")
    bin_counts_df = (
        join_group_summary(df, ranges_df, group_cols)
        .groupBy(*group_cols, "span", bin_no)
        .count()
    )
    histograms_df = bin_counts_df.groupBy(*group_cols, "span").agg(
        expr("map_from_entries(collect_list(struct(bin_no, count))) AS counts")
    )
    return histograms_df.selectExpr(
        "*", f"explode(sequence(1, {bins:d})) AS bin_no"
    ).select(
        *group_cols,
        "bin_no",
        point_in_bin("bin_no", "span", bins, 0).alias("bin_low"),
        point_in_bin("bin_no", "span", bins, 1).alias("bin_high"),
        expr("coalesce(counts[bin_no], 0) AS n"),
    )


def residual_qq(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Return each residual with its rank within the group and its theoretical normal quantile.

    Plotting positions follow Filliben (1975). They are computed from the nearer tail to preserve precision in both.
    """
    ranked_df = with_rank(
        df.select(*group_cols, "residual", id_col), group_cols, ["residual", id_col]
    )
    tail_ranks_df = ranked_df.selectExpr(
        "*", "least(rank, group_size + 1 - rank) AS from_end"
    )
    position = expr(
        "if(from_end = 1, -expm1(-ln(2D) / group_size), (from_end - 0.3175D) / (group_size + 0.365D))"
    )
    return with_normal_quantile(tail_ranks_df, position, "lower_quantile").select(
        *group_cols,
        expr("rank AS residual_rank"),
        expr("sign(2 * rank - group_size - 1) * abs(lower_quantile) AS theoretical"),
        "residual",
    )


def residual_qq_approx(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute 99 normal Q-Q points per group, using a mergeable sketch to avoid a sort."""
    quantiles_df = approximate_quantiles(
        df, group_cols, {"residual": "residual"}, range(1, 100), 100, "percent_no"
    )
    qq_df = with_normal_quantile(quantiles_df, expr("percent_no / 100D"), "theoretical")
    return qq_df.select(*group_cols, "percent_no", "n", "theoretical", "residual")
