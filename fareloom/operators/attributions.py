"""Transformations that prepare the data for standard SHAP attribution plots.

Every view takes attributions in long format: one row per `model`, `instance_id` and `feature`, with `feature_value`,
`shap_value` and `base_value`. Window partitions are limited to one instance's features or one model's per-feature
aggregates. Views that need an instance's features together also accept `group_by_instance` output to avoid a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, when

from fareloom.functions.numeric import equal_width_bin, point_in_bin, value_range
from fareloom.operators.joins import join_group_summary
from fareloom.operators.ordering import interpolated_percentile, compute_value_ranks
from fareloom.operators.sketches import approximate_quantiles

MODEL_FEATURE_KEYS = ("model", "feature")
INSTANCE_KEYS = ("model", "instance_id")
SPREAD_PERCENTILES = (5, 25, 50, 75, 95)

Limits = tuple[float, float]


def union_model_attributions(attributions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the attributions of several models, adding a `model` column so that every view can compare them."""
    model_dfs = [
        df.select(lit(name).alias("model"), "*") for name, df in attributions.items()
    ]
    return reduce(DataFrame.unionByName, model_dfs)


def is_per_instance(attributions: DataFrame) -> bool:
    return "feature" not in attributions.columns


def group_by_instance(attributions: DataFrame) -> DataFrame:
    """Return one row per model and instance, with `features`, `feature_values` and `shap_values` arrays.

    The arrays are sorted by feature name. Input that is already grouped is returned unchanged.
    """
    if is_per_instance(attributions):
        return attributions
    instance_columns = [name for name in attributions.columns if name == "base_value"]
    feature_structs = expr(
        "sort_array(collect_list(struct(feature, feature_value, shap_value))) AS cells"
    )
    array_exprs = [
        f"cells.{name} AS {name}s"
        for name in ("feature", "feature_value", "shap_value")
    ]
    instances = attributions.groupBy(*INSTANCE_KEYS).agg(
        feature_structs, *[F.max(name).alias(name) for name in instance_columns]
    )
    return instances.selectExpr(*INSTANCE_KEYS, *array_exprs, *instance_columns)


def filter_features(
    attributions: DataFrame, features: Sequence[str] | None
) -> DataFrame:
    """Filter to the given features, or return all rows if `features` is None."""
    return (
        attributions
        if features is None
        else attributions.where(col("feature").isin(*features))
    )


def filter_by_limits(
    attributions: DataFrame, value_limits: Limits | None, shap_limits: Limits | None
) -> DataFrame:
    """Filter rows by optional inclusive bounds on `feature_value` and `shap_value`."""
    for name, limits in (("feature_value", value_limits), ("shap_value", shap_limits)):
        if limits is not None:
            attributions = attributions.where(col(name).between(*limits))
    return attributions


def aggregate_attributions(
    attributions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, mean absolute value, min and max of attributions per group, in batch or streaming."""
    return attributions.groupBy(*group_keys).agg(
        expr("count(*) AS n"),
        expr("avg(shap_value) AS mean_shap"),
        expr("avg(abs(shap_value)) AS mean_abs_shap"),
        expr("min(shap_value) AS min_shap"),
        expr("max(shap_value) AS max_shap"),
    )


def global_importance(
    attributions: DataFrame, group_keys: Sequence[str] = ("model",)
) -> DataFrame:
    """Aggregate attributions per feature and add an `importance_rank` within each group by mean absolute value."""
    feature_stats = aggregate_attributions(attributions, [*group_keys, "feature"])
    return feature_stats.withColumn("importance_rank", _importance_rank(group_keys))


def importance_by_cohort(attributions: DataFrame, cohort_feature: str) -> DataFrame:
    """Compute `global_importance` per model and `cohort` (the instance's `cohort_feature` value, null if missing)."""
    cohort_value = when(col("feature") == cohort_feature, col("feature_value"))
    with_cohort = attributions.withColumn(
        "cohort", F.max(cohort_value).over(Window.partitionBy(*INSTANCE_KEYS))
    )
    return global_importance(with_cohort, ["model", "cohort"])


def dependence(
    attributions: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate attributions by model, feature and distinct feature value for a dependence plot."""
    filtered = filter_features(attributions, features)
    return aggregate_attributions(
        filtered, [*MODEL_FEATURE_KEYS, "feature_value"]
    ).drop("mean_abs_shap")


def waterfall(
    attributions: DataFrame,
    instances: Sequence[int | str] | None = None,
    max_steps: int = 10,
) -> DataFrame:
    """Compute the waterfall steps from each instance's base value to its prediction, by descending magnitude.

    If there are more than `max_steps` features, the last step sums the smallest contributions and has a null `feature`.
    """
    if instances is not None:
        attributions = attributions.where(col("instance_id").isin(*instances))
    sort_keys = "transform(shap_values, shap -> coalesce(-abs(shap), 1D)) AS places"
    feature_structs = (
        "sort_array(arrays_zip(places, features, feature_values, shap_values)) AS cells"
    )
    ordered = (
        group_by_instance(attributions)
        .selectExpr("*", sort_keys)
        .selectExpr(*INSTANCE_KEYS, "base_value", feature_structs)
    )
    sum_args_sql = "double(null), (total, shap) -> coalesce(total + shap, total, shap)"
    with_prefix_sums = ordered.selectExpr("*", "cells.shap_values AS shaps").selectExpr(
        "*",
        f"transform(slice(shaps, 1, {max_steps:d}), (own, i) -> aggregate(slice(shaps, 1, i), {sum_args_sql})) AS sums",
        f"aggregate(slice(shaps, {max_steps:d}, size(shaps)), {sum_args_sql}) AS rest",
    )
    steps = with_prefix_sums.selectExpr(
        "*", "posexplode_outer(sums) AS (place, earlier)"
    ).withColumn(
        "n_features", expr(f"if(place + 1 < {max_steps:d}, 1, size(cells) - place)")
    )
    return steps.selectExpr(
        *INSTANCE_KEYS,
        "place + 1 AS step_no",
        "if(n_features = 1, cells[place].features, null) AS feature",
        "if(n_features = 1, cells[place].feature_values, null) AS feature_value",
        "n_features",
        "if(n_features = 1, shaps[place], rest) AS contribution",
        "base_value + coalesce(earlier, 0D) AS start_value",
    ).selectExpr("*", "start_value + contribution AS end_value")


def beeswarm(attributions: DataFrame, bins: int = 100) -> DataFrame:
    """Group each feature's attributions into equal-width bins, with the mean normalized feature value per bin.

    Feature values are scaled from 0 at the 5th percentile to 1 at the 95th. If those percentiles are equal, the min
    and max are used instead. `mean_level` is null for a constant feature.
    """
    shap_stats = attributions.groupBy(*MODEL_FEATURE_KEYS).agg(
        value_range("shap_value").alias("span"),
        expr("avg(abs(shap_value)) AS mean_abs_shap"),
    )
    shap_stats = shap_stats.withColumn("importance_rank", _importance_rank(["model"]))
    scale_bounds = (
        compute_value_ranks(attributions, MODEL_FEATURE_KEYS, "feature_value")
        .groupBy(*MODEL_FEATURE_KEYS)
        .agg(
            interpolated_percentile("feature_value", 0.05).alias("p5"),
            interpolated_percentile("feature_value", 0.95).alias("p95"),
            expr("min(feature_value) AS least"),
            expr("max(feature_value) AS greatest"),
        )
        .selectExpr(
            *MODEL_FEATURE_KEYS,
            "if(p5 = p95, least, p5) AS bottom",
            "if(p5 = p95, greatest, p95) AS top",
        )
    )
    points = (
        join_group_summary(
            join_group_summary(attributions, shap_stats, MODEL_FEATURE_KEYS),
            scale_bounds,
            MODEL_FEATURE_KEYS,
        )
        .withColumn("bin_no", equal_width_bin("shap_value", "span", bins))
        .withColumn("level", expr("try_divide(feature_value - bottom, top - bottom)"))
    )
    bin_stats = points.groupBy(
        *MODEL_FEATURE_KEYS, "bin_no", "importance_rank", "span"
    ).agg(
        expr("count(*) AS n"),
        expr(
            "avg(CASE WHEN level < 0 THEN 0 WHEN level > 1 THEN 1 ELSE level END) AS mean_level"
        ),
    )
    bin_midpoint = point_in_bin("bin_no", "span", bins, 0.5).alias("bin_mid")
    return bin_stats.select(
        *MODEL_FEATURE_KEYS,
        "bin_no",
        "importance_rank",
        bin_midpoint,
        "n",
        "mean_level",
    )


def approximate_spread(
    attributions: DataFrame, percentiles: Sequence[int] = SPREAD_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each feature's attributions and, independently, of its values."""
    output_columns = {"shap_value": "shap_quantile", "feature_value": "value_quantile"}
    return approximate_quantiles(
        attributions, MODEL_FEATURE_KEYS, output_columns, percentiles, 100, "percent_no"
    )


def get_feature_dependence(
    attributions: DataFrame,
    model: str,
    feature: str,
    value_limits: Limits | None = None,
    shap_limits: Limits | None = None,
    colour_feature: str | None = None,
) -> DataFrame:
    """Return one feature's dependence points within optional inclusive bounds, with the `colour_feature` value if set."""
    model_attributions = attributions.where(col("model") == model)
    points = filter_by_limits(
        filter_features(model_attributions, [feature]), value_limits, shap_limits
    )
    points = points.select("instance_id", "feature_value", "shap_value")
    if colour_feature is None:
        return points.withColumn("colour_value", lit(None).cast("double"))
    colour_values = filter_features(model_attributions, [colour_feature]).selectExpr(
        "instance_id", "feature_value AS colour_value"
    )
    return points.join(colour_values, "instance_id", "left")


def compute_model_disagreement(attributions: DataFrame) -> DataFrame:
    """Compare attributions for each model pair and feature, over the instances that both models explain.

    Each join key has one row per model regardless of table size, so the self-join is not skewed. With a sort-merge
    join, both sides reuse the same scan and shuffle.
    """
    left = attributions.selectExpr(
        "instance_id", "feature", "model AS model_a", "shap_value AS a"
    )
    right = attributions.selectExpr(
        "instance_id", "feature", "model AS model_b", "shap_value AS b"
    )
    return (
        left.join(right.hint("merge"), ["instance_id", "feature"])
        .where("model_a < model_b")
        .groupBy("model_a", "model_b", "feature")
        .agg(
            expr("count(*) AS n"),
            expr("avg(abs(a)) AS mean_abs_a"),
            expr("avg(abs(b)) AS mean_abs_b"),
            expr("avg(abs(a - b)) AS mean_abs_gap"),
            expr("count_if(sign(a) * sign(b) < 0) AS n_opposite"),
        )
    )


def _importance_rank(group_keys: Sequence[str]) -> Column:
    return row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("mean_abs_shap"), "feature")
    )
