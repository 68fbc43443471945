"""Residual and feature attribution reports for registered models."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from fareloom.models.assessment import score_residuals
from fareloom.models.custom import CustomModel
from fareloom.models.ensemble import TreeEnsemble
from fareloom.models.redundancy import (
    compute_binned_distances,
    compute_clustered_importance,
)
from fareloom.models.shapley import (
    explain,
    to_array_format,
    to_long_format,
    require_additivity,
)
from fareloom.operators.attributions import (
    beeswarm,
    dependence,
    global_importance,
    union_model_attributions,
    waterfall,
)
from fareloom.operators.interactions import with_interaction_partner
from fareloom.operators.monitoring import feature_ranges
from fareloom.operators.residuals import (
    DEFAULT_BINS,
    residual_grid,
    residual_histogram,
    residual_qq,
)
from fareloom.runtime import (
    materialize,
    scratch_scope,
    repartition_small_input,
    run_concurrently,
)
from fareloom.schemas import FEATURES, KEY, LABEL, PREDICTION
from fareloom.sources.registry import CHALLENGER, CHAMPION, ModelRegistry
from fareloom.sources.warehouse import Warehouse

# SQL expressions for each residual plot panel: point number, x, y and row count.
PANELS = {
    "scatter": (
        f"{DEFAULT_BINS}L * (predicted_bin - 1) + residual_bin",
        "mean_predicted",
        "mean_residual",
        "n",
    ),
    "histogram": ("bigint(bin_no)", "bin_low", "bin_high", "n"),
    "qq": ("residual_rank", "theoretical", "residual", "1L"),
}


def materialize_residuals(
    df: DataFrame, model: TreeEnsemble | CustomModel, run_id: str
) -> DataFrame:
    """Materialize each labelled row's label, prediction and residual so downstream tables share one scoring pass."""
    scored = score_residuals(df, model, LABEL)
    row_id = monotonically_increasing_id().alias("row_id")
    return materialize(
        scored.select(
            lit(run_id).alias("run_id"), row_id, LABEL, PREDICTION, "residual"
        )
    )


def build_residual_tables(residuals: DataFrame) -> dict[str, DataFrame]:
    """Build the scatter, histogram and Q-Q tables, keyed by name, from the output of `materialize_residuals`."""
    return {
        "residual_scatter": residual_grid(residuals, ["run_id"], PREDICTION),
        "residual_histogram": residual_histogram(residuals, ["run_id"]),
        "residual_qq": residual_qq(residuals, ["run_id"], "row_id"),
    }


def report_residuals(
    df: DataFrame, registry: ModelRegistry, warehouse: Warehouse
) -> DataFrame:
    """Write the champion's residual tables under its run id and return the plot points for all panels."""
    champion = registry.load(warehouse.settings.model_name, CHAMPION)
    run_id = champion.version.run_id
    with scratch_scope(warehouse.spark):
        report_dfs = build_residual_tables(
            materialize_residuals(df, champion.model, run_id)
        )
        tables = _publish(report_dfs, f"residuals-{quote(run_id, safe='')}", warehouse)
    scatter, histogram, qq = (
        tables[f"residual_{panel}"]
        .selectExpr(f"'{panel}'", *columns)
        .toDF("panel", "point_no", "x", "y", "n")
        for panel, columns in PANELS.items()
    )
    return scatter.union(histogram).union(qq)


def attribute_models(
    features: DataFrame, registry: ModelRegistry, model_name: str
) -> DataFrame:
    """Return long-format champion and challenger attributions for each keyed row, validated for additivity."""
    features = repartition_small_input(features)
    attributions = {}
    for alias in (CHAMPION, CHALLENGER):
        model = registry.load(model_name, alias).trees
        attributions[alias] = to_long_format(
            require_additivity(explain(features, model), model), model.features, [KEY]
        )
    return union_model_attributions(attributions)


def explain_instances(
    features: DataFrame, registry: ModelRegistry, model_name: str
) -> DataFrame:
    """Return the same attributions as `attribute_models`, with one row per model and `instance_id`.

    They are recomputed within each feature partition, since regrouping the long table would require a full shuffle.
    """
    features = repartition_small_input(features)
    instances = {}
    for alias in (CHAMPION, CHALLENGER):
        model = registry.load(model_name, alias).trees
        instances[alias] = to_array_format(
            explain(features, model), model.features, [col(KEY).alias("instance_id")]
        )
    return union_model_attributions(instances)


def report_explanations(
    features: DataFrame, registry: ModelRegistry, warehouse: Warehouse
) -> DataFrame:
    """Write attributions and feature importance for both models and return the feature importance."""
    attributions = warehouse.table("attributions")
    importance = warehouse.table("feature_importance")
    attributions.replace(
        attribute_models(features, registry, warehouse.settings.model_name)
    )
    importance.replace(global_importance(attributions.read(), ["model", "base_value"]))
    return importance.read()


def report_explanation_plots(
    features: DataFrame, trips: DataFrame, registry: ModelRegistry, warehouse: Warehouse
) -> DataFrame:
    """Run `report_explanations`, write the tables for the other attribution plots, and return the beeswarm table.

    `trips` provides the features and fares used to measure feature redundancy for the clustered bar plot.
    """
    importance = report_explanations(features, registry, warehouse)
    attributions = (
        warehouse.table("attributions").read().withColumnRenamed(KEY, "instance_id")
    )
    instances = explain_instances(features, registry, warehouse.settings.model_name)
    builders = {
        "beeswarm": partial(beeswarm, attributions),
        "dependence": partial(dependence, attributions),
        "interaction": partial(with_interaction_partner, instances),
        "waterfall": partial(waterfall, instances),
        "clustered_bars": lambda: compute_clustered_importance(
            importance, compute_binned_distances(trips, FEATURES, LABEL)
        ),
        "feature_ranges": partial(feature_ranges, features, FEATURES),
    }
    with scratch_scope(warehouse.spark):
        plot_dfs = run_concurrently(warehouse.spark, *builders.values())
        return _publish(dict(zip(builders, plot_dfs)), "explanation_plots", warehouse)[
            "beeswarm"
        ]


def _publish(
    report_dfs: dict[str, DataFrame], report_name: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite a report's tables concurrently and read them back."""

    def overwrite_table(name: str) -> DataFrame:
        table = warehouse.table(f"{report_name}/{name}")
        table.replace(report_dfs[name])
        return table.read()

    return dict(
        zip(
            report_dfs,
            run_concurrently(
                warehouse.spark,
                *[partial(overwrite_table, name) for name in report_dfs],
            ),
        )
    )
