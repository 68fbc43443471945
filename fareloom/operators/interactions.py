"""Find each feature's strongest interaction partner.

Instances with similar values of a feature should have similar attributions for it. Any residual variation is due
to other features, and the feature most correlated with that variation is the interaction partner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, transform, when

from fareloom.operators.attributions import (
    INSTANCE_KEYS,
    MODEL_FEATURE_KEYS,
    Limits,
    is_per_instance,
    group_by_instance,
    filter_by_limits,
)
from fareloom.operators.block_correlations import compute_block_correlations
from fareloom.operators.joins import join_group_summary
from fareloom.operators.ordering import top_n_per_group
from fareloom.runtime import materialize

SCORE_DECIMALS = 6


def with_interaction_partner(
    attributions: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Return the attributions of `features` (default: all) with `partner`, `partner_score` and `partner_value`.

    All instances are used, without sampling. The three columns are null for a single-feature model.
    """
    instances_df = group_by_instance(attributions).withColumnRenamed(
        "feature_values", "siblings"
    )
    if not is_per_instance(attributions):
        instances_df = materialize(instances_df)
    names_df = (
        instances_df.select("model", "features")
        .distinct()
        .selectExpr("model", "explode(features) AS feature")
    )
    names_df = materialize(
        names_df.groupBy("model").agg(expr("array_sort(collect_set(feature)) AS names"))
    )
    aligned_df = _align_feature_arrays(
        join_group_summary(instances_df, names_df, ["model"]), features
    )
    exploded_df = (
        aligned_df.selectExpr("*", "posexplode_outer(names) AS (feature_no, feature)")
        .where("included[feature_no]")
        .selectExpr(
            *INSTANCE_KEYS,
            "feature",
            "siblings[feature_no] AS feature_value",
            "shap_values[feature_no] AS shap_value",
            "siblings",
        )
    )
    scores_df = join_group_summary(
        compute_block_correlations(aligned_df.drop("names")), names_df, ["model"]
    ).selectExpr(
        "model",
        "names[feature_no] AS feature",
        "sibling_no",
        "names[sibling_no] AS partner",
        "partner_score",
    )
    order_by = [F.round("partner_score", SCORE_DECIMALS).desc(), "partner"]
    partners_df = top_n_per_group(
        scores_df.where("partner != feature"), MODEL_FEATURE_KEYS, order_by, 1, "place"
    )
    return join_group_summary(exploded_df, partners_df, MODEL_FEATURE_KEYS).selectExpr(
        *MODEL_FEATURE_KEYS,
        "instance_id",
        "feature_value",
        "shap_value",
        "partner",
        "partner_score",
        "siblings[sibling_no] AS partner_value",
    )


def get_dependence_with_partner(
    attributions: DataFrame,
    model: str,
    feature: str,
    value_limits: Limits | None = None,
    shap_limits: Limits | None = None,
) -> DataFrame:
    """Like `get_feature_dependence`, but coloured by the interaction partner, which is selected using all instances."""
    with_partner_df = with_interaction_partner(
        attributions.where(col("model") == model), [feature]
    )
    return filter_by_limits(with_partner_df, value_limits, shap_limits).selectExpr(
        "instance_id",
        "feature_value",
        "shap_value",
        "partner AS colour_feature",
        "partner_value AS colour_value",
    )


def _align_feature_arrays(
    instances: DataFrame, features: Sequence[str] | None
) -> DataFrame:
    """Align each instance's arrays with its model's `names`, filling missing features with null.

    `included` is a boolean mask of the features that are both present in the instance and selected.
    """
    array_exprs = [
        f"if(features = names, {column}, transform(names, name -> map_from_arrays(features, {column})[name])) AS {column}"
        for column in ("siblings", "shap_values")
    ]
    selected = col("features")
    if features is not None:
        selected = F.filter(selected, lambda name: name.isin(*features))
    included = when(
        selected == col("names"), expr("array_repeat(true, size(names))")
    ).otherwise(transform("names", lambda name: array_contains(selected, name)))
    return instances.select(
        *INSTANCE_KEYS, "names", *map(expr, array_exprs), included.alias("included")
    )
