"""Single-pass approximate aggregations using mergeable sketches whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from fareloom.functions.numeric import double_array, quoted
from fareloom.operators.features import feature_name, unpivot_features
from fareloom.operators.keys import add_placeholder_keys

# The relative rank error of a quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# Distinct counts are exact up to 2**DISTINCT_SKETCH_BITS values; above that, the standard error is 0.8%.
DISTINCT_SKETCH_BITS = 14


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    output_cols: Mapping[str, str],
    steps: Sequence[int],
    denominator: int,
    step_col: str,
) -> DataFrame:
    """Return one row per group and step with the exact row count `n` and each column's `step / denominator` quantile.

    `output_cols` maps input columns to their quantile column names. Quantiles are observed values, never interpolated.
    """
    probabilities = double_array(step / denominator for step in steps)
    aggregated_df = df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        *[
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(alias)
            for name, alias in output_cols.items()
        ],
    )
    steps_expr = f"posexplode(array({', '.join(map(str, steps))})) AS (_index, {quoted(step_col)})"
    quantiles = [
        expr(f"{quoted(alias)}[_index] AS {quoted(alias)}")
        for alias in output_cols.values()
    ]
    return aggregated_df.selectExpr("*", steps_expr).select(
        *group_cols, step_col, "n", *quantiles
    )


def approximate_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int = 256
) -> DataFrame:
    """Estimate the `bins - 1` inner edges of equal-frequency bins for each feature with non-null values."""
    values_df = unpivot_features(df, features).where("feature_value IS NOT NULL")
    edges_df = approximate_quantiles(
        values_df,
        ["feature_no"],
        {"feature_value": "edge"},
        range(1, bins),
        bins,
        "edge_no",
    )
    return edges_df.select(
        feature_name(features), "edge_no", expr("n AS n_values"), "edge"
    )


def approximate_key_counts(
    df: DataFrame, key_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Return the exact row count `n_rows` and approximate distinct key count `approx_keys` per group.

    Includes a grand total row flagged by `is_total`. A theta sketch retains the smallest hashes, so the
    estimate is unaffected by duplicates or row order.
    """
    sketches_df = df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(xxhash64(*key_cols), DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    exploded_df = sketches_df.selectExpr("*", "explode(array(false, true)) AS is_total")
    estimate = theta_sketch_estimate(theta_union_agg("sketch", DISTINCT_SKETCH_BITS))
    return (
        add_placeholder_keys(exploded_df, "is_total", [True])
        .groupBy("is_total", when(~col("is_total"), col(group_col)).alias(group_col))
        .agg(expr("coalesce(sum(n_rows), 0) AS n_rows"), estimate.alias("approx_keys"))
    )
