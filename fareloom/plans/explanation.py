"""Queries that explain predictions and summarise precomputed SHAP values."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.hashing import SEED, random_fraction
from fareloom.jobs.reports import (
    attribute_models,
    report_explanation_plots,
    report_explanations,
)
from fareloom.models import assessment, redundancy
from fareloom.models.custom_shapley import explain_custom
from fareloom.models.shapley import explain, to_long_format
from fareloom.operators import attributions as views
from fareloom.operators.features import has_key, filter_labelled
from fareloom.operators.interactions import (
    with_interaction_partner,
    get_dependence_with_partner,
)
from fareloom.plans.common import (
    MODEL_NAME,
    load_trips_with_features,
    load_champion,
    create_scratch_warehouse,
    build_tariff_model,
)
from fareloom.runtime import repartition_small_input
from fareloom.schemas import FEATURES, KEY, KEY_PARTS, LABEL, PREDICTION
from fareloom.sources.readers import read_table
from fareloom.sources.registry import ModelRegistry


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's exact SHAP values for every trip in the feature table."""
    champion = load_champion(spark, data_dir).trees
    explained_df = explain(
        repartition_small_input(read_table(spark, data_dir, "stored_features")),
        champion,
    )
    return to_long_format(explained_df, champion.features, [KEY])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of champion and challenger SHAP values for every trip in the feature table."""
    features_df = read_table(spark, data_dir, "stored_features")
    return attribute_models(
        features_df, ModelRegistry.from_tables(spark, data_dir), MODEL_NAME
    )


def explanation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write champion and challenger SHAP values and return both feature importance rankings."""
    features_df = read_table(spark, data_dir, "stored_features")
    importance_df = report_explanations(
        features_df,
        ModelRegistry.from_tables(spark, data_dir),
        create_scratch_warehouse(spark),
    )
    metric_cols = [
        "n",
        "mean_abs_shap",
        "min_shap",
        "max_shap",
        "importance_rank",
        "base_value",
    ]
    return importance_df.select(
        col("model").alias("alias_name"), "feature", *metric_cols
    )


def explanation_plots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all SHAP plot tables for the champion and challenger, and return the beeswarm table."""
    features_df = read_table(spark, data_dir, "stored_features")
    trips_df = load_trips_with_features(spark, data_dir)
    return report_explanation_plots(
        features_df,
        trips_df,
        ModelRegistry.from_tables(spark, data_dir),
        create_scratch_warehouse(spark),
    )


def explain_worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values for the champion's 100 largest errors, excluding trips without a key."""
    candidates_df = (
        filter_labelled(load_trips_with_features(spark, data_dir))
        .where(has_key())
        .select(KEY, *FEATURES, LABEL)
    )
    tie_breakers = [KEY, LABEL, "trip_duration", "trip_distance"]
    explained_df = assessment.explain_worst_errors(
        candidates_df, load_champion(spark, data_dir).trees, LABEL, tie_breakers
    )
    attribution_cols = ["feature_value", "shap_value", "base_value"]
    return explained_df.select(
        "error_rank", "feature", KEY, LABEL, PREDICTION, *attribution_cols
    )


def custom_predictor_shapley_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rule-based tariff's Shapley values for the feature table, using only its predict method."""
    model = replace(build_tariff_model(), features=FEATURES)
    explained_df = explain_custom(
        read_table(spark, data_dir, "stored_features"), model, KEY
    )
    attributions_df = to_long_format(explained_df, FEATURES, [KEY, PREDICTION])
    return attributions_df.select(
        KEY, "feature", PREDICTION, "shap_value", "base_value"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the champion's error on labelled trips when each feature is resampled in turn."""
    champion = load_champion(spark, data_dir).trees
    return assessment.permutation_importance(
        load_trips_with_features(spark, data_dir), champion, LABEL
    )


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dependence plot data (SHAP value vs. feature value) for every model and feature."""
    return views.dependence(_read_attributions(spark, data_dir))


def shap_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SHAP value with the name and value of the most strongly interacting feature."""
    return with_interaction_partner(_read_attributions(spark, data_dir))


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10 waterfall steps from the base value to the prediction for each explained instance."""
    return views.waterfall(_read_attributions(spark, data_dir))


def shap_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by mean absolute SHAP value."""
    importance_df = views.global_importance(_read_attributions(spark, data_dir))
    return importance_df.select(
        "model", "feature", "n", "mean_abs_shap", "importance_rank"
    )


def shap_importance_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by importance within each pickup ZIP code."""
    importance_df = views.importance_by_cohort(
        _read_attributions(spark, data_dir), "pickup_zip"
    )
    return importance_df.withColumnRenamed("cohort", "pickup_zip").drop(
        "min_shap", "max_shap"
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beeswarm plot data: 100 SHAP value bins per feature, each with its feature value level."""
    return views.beeswarm(_read_attributions(spark, data_dir))


def shap_spread_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each feature's SHAP values and input values."""
    return views.approximate_spread(_read_attributions(spark, data_dir))


def shap_feature_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `forest` model's SHAP dependence on distances up to five miles, coloured by pickup hour."""
    return views.get_feature_dependence(
        _read_attributions(spark, data_dir),
        model="forest",
        feature="trip_distance",
        value_limits=(0, 5),
        shap_limits=(-4, 2),
        colour_feature="trip_pickup_hour",
    )


def shap_partner_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `forest` model's SHAP dependence on distances up to five miles, coloured by strongest interaction."""
    return get_dependence_with_partner(
        _read_attributions(spark, data_dir),
        "forest",
        "trip_distance",
        value_limits=(0, 5),
    )


def shap_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-feature SHAP values between each pair of models on the same instances."""
    return views.compute_model_disagreement(_read_attributions(spark, data_dir))


def feature_redundancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature redundancy distances and clusters with respect to the fare, using bin means."""
    return redundancy.build_cluster_table(
        spark, _compute_binned_distances(spark, data_dir)
    )


def feature_redundancy_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature redundancy distances and clusters from univariate models, tested on 20% of trip keys."""
    is_holdout = random_fraction(SEED, *KEY_PARTS) < 0.2
    distances = redundancy.compute_learned_distances(
        load_trips_with_features(spark, data_dir), FEATURES, LABEL, is_holdout
    )
    return redundancy.build_cluster_table(spark, distances)


def clustered_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature importance per model, clustering redundant features and merging the least important ones."""
    importance_df = views.global_importance(_read_attributions(spark, data_dir))
    return redundancy.compute_clustered_importance(
        importance_df, _compute_binned_distances(spark, data_dir)
    )


def _read_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attributions")


def _compute_binned_distances(
    spark: SparkSession, data_dir: str
) -> redundancy.Distances:
    return redundancy.compute_binned_distances(
        load_trips_with_features(spark, data_dir), FEATURES, LABEL
    )
