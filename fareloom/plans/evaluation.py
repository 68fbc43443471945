"""Queries that evaluate past training runs and measure the errors of registered models on trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from fareloom.jobs.reports import report_residuals
from fareloom.models import assessment
from fareloom.models.scoring import prediction, compute_staged_errors
from fareloom.operators import evaluation, metrics
from fareloom.operators import residuals as residual_views
from fareloom.operators.bootstrap import bootstrap_mae_interval
from fareloom.operators.features import has_key, filter_labelled, with_features
from fareloom.operators.ordering import top_n_per_group
from fareloom.operators.splits import is_test, split_by_key
from fareloom.plans.common import (
    MODEL_NAME,
    load_trips_with_features,
    load_champion,
    create_scratch_warehouse,
)
from fareloom.runtime import materialize, repartition_small_input
from fareloom.schemas import FEATURES, KEY, LABEL, PICKUP_TIME, PREDICTION
from fareloom.sources.readers import read_table
from fareloom.sources.registry import CHALLENGER, CHAMPION, ModelRegistry

RUN_KEYS = ["run_id"]
SEGMENTS = {
    "zip_hour": ["pickup_zip", "trip_pickup_hour"],
    "zip": ["pickup_zip"],
    "hour": ["trip_pickup_hour"],
    "all": [],
}


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite evaluation pair with its residual (actual minus predicted)."""
    return residual_views.with_residuals(read_table(spark, data_dir, "eval_pairs"))


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of determination (R-squared) per run."""
    return _compute_run_metrics(spark, data_dir, "r2")


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error (MAE) per run."""
    return _compute_run_metrics(spark, data_dir, "mae")


def metric_mse_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error (MSE) and root mean squared error (RMSE) per run."""
    return _compute_run_metrics(spark, data_dir, "mse", "rmse")


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's four regression metrics to a table, one row each, and read it back."""
    table = create_scratch_warehouse(spark).table("run_metrics")
    table.replace(
        metrics.build_metric_report(read_table(spark, data_dir, "eval_pairs"), RUN_KEYS)
    )
    return table.read()


def metric_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's MAE with a 95% bootstrap confidence interval to distinguish improvements from noise."""
    return bootstrap_mae_interval(residuals(spark, data_dir), RUN_KEYS, "pair_id")


def residual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50 by 50 histogram of residuals against predictions per run."""
    return residual_views.residual_grid(residuals(spark, data_dir), RUN_KEYS).drop(
        "mean_predicted", "mean_residual"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's residuals in 50 equal-width bins."""
    return residual_views.residual_histogram(residuals(spark, data_dir), RUN_KEYS)


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each run's sorted residuals with their theoretical normal quantiles for a Q-Q plot."""
    return residual_views.residual_qq(residuals(spark, data_dir), RUN_KEYS, "pair_id")


def residual_qq_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's normal Q-Q plot at 99 percentiles without sorting."""
    return residual_views.residual_qq_approx(residuals(spark, data_dir), RUN_KEYS)


def holdout_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion on the holdout set of the key-based split."""
    champion = load_champion(spark, data_dir)
    holdout_df = split_by_key(load_trips_with_features(spark, data_dir), KEY).where(
        is_test()
    )
    return assessment.score_residuals(holdout_df, champion.trees, LABEL).select(
        lit(champion.version.run_id).alias("model_run_id"),
        *metrics.error_metrics(LABEL, PREDICTION, "n", "r2", "mae", "mse", "rmse"),
    )


def residual_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the champion's three residual plot tables for all labelled trips and return their data points."""
    return report_residuals(
        load_trips_with_features(spark, data_dir),
        ModelRegistry.from_tables(spark, data_dir),
        create_scratch_warehouse(spark),
    )


def champion_challenger_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion and challenger on the same labelled trips, by month and overall."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    prediction_cols = {
        alias: prediction(registry.load(MODEL_NAME, alias).trees)
        for alias in (CHAMPION, CHALLENGER)
    }
    month = expr(f"coalesce(left(string(date({PICKUP_TIME})), 7), 'unknown')")
    scored_df = filter_labelled(load_trips_with_features(spark, data_dir)).withColumns(
        {**prediction_cols, "pickup_month": month}
    )
    return evaluation.compare_predictions(
        scored_df, LABEL, CHAMPION, CHALLENGER, "pickup_month"
    )


def model_version_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every loadable model version on all labelled trips."""
    trips_df = load_trips_with_features(spark, data_dir).select(*FEATURES, LABEL)
    return assessment.backtest_versions(
        trips_df, ModelRegistry.from_tables(spark, data_dir), LABEL
    ).drop("mse")


def staged_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion and challenger errors after each tree, to help choose the ensemble size."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    trips_df = filter_labelled(load_trips_with_features(spark, data_dir))
    champion_df, challenger_df = (
        compute_staged_errors(
            trips_df, registry.load(MODEL_NAME, alias).trees, LABEL
        ).selectExpr(f"'{alias}' AS alias_name", "*")
        for alias in (CHAMPION, CHALLENGER)
    )
    return champion_df.unionByName(challenger_df)


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the champion's errors by pickup ZIP code and hour, by each separately, and overall."""
    scored_df = assessment.score_residuals(
        load_trips_with_features(spark, data_dir),
        load_champion(spark, data_dir).trees,
        LABEL,
    )
    return evaluation.error_by_segment(
        materialize(scored_df.select(*SEGMENTS["zip_hour"], "residual")), SEGMENTS
    )


def worst_errors_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's 10 largest absolute errors per pickup ZIP code, excluding trips without a key."""
    trips_df = with_features(
        repartition_small_input(read_table(spark, data_dir, "trips").where(has_key()))
    )
    scored_df = assessment.score_residuals(
        trips_df, load_champion(spark, data_dir).trees, LABEL
    )
    top_errors_df = top_n_per_group(
        scored_df,
        ["pickup_zip"],
        [F.abs("residual").desc(), KEY, LABEL, PREDICTION],
        10,
        "error_rank",
    )
    return top_errors_df.select(
        "pickup_zip", "error_rank", KEY, LABEL, PREDICTION, "residual"
    )


def _compute_run_metrics(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    pairs_df = read_table(spark, data_dir, "eval_pairs")
    return pairs_df.groupBy(*RUN_KEYS).agg(
        *metrics.error_metrics("actual", "predicted", "n", *names)
    )
