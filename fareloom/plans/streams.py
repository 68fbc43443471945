"""Queries that replay tables through a streaming job and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans.common import load_champion, create_scratch_warehouse
from fareloom.schemas import SCHEMAS_BY_TABLE, FEATURES, KEY, PREDICTION
from fareloom.sources.readers import read_table, table_path
from fareloom.streaming import features, quality, scoring
from fareloom.streaming.replay import replay_tables


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the trip stream into a copy of the feature table and return it with the trip count per key."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.feature_table.replace(read_table(spark, data_dir, "stored_features"))
    _replay_tables(
        spark,
        data_dir,
        ["trips"],
        partial(features.upsert_features, warehouse=warehouse),
    )
    return warehouse.feature_table.read().selectExpr(
        KEY, *FEATURES, "coalesce(n_trips, 0) AS n_trips"
    )


def stream_daily_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's range and missing value count per pickup date, aggregated from the trip stream."""
    warehouse = create_scratch_warehouse(spark)
    _replay_tables(
        spark,
        data_dir,
        ["trips"],
        partial(features.track_daily_ranges, warehouse=warehouse),
    )
    ranges_df = warehouse.daily_feature_ranges.read()
    return ranges_df.select(
        "pickup_date", "feature", "n_values", "n_missing", "min_value", "max_value"
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the champion and return a new log containing each prediction exactly once."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(
        scoring.score_request_stream,
        model=load_champion(spark, data_dir),
        warehouse=warehouse,
    )
    _replay_tables(spark, data_dir, ["scoring_requests"], job)
    return warehouse.prediction_log.read().select(
        "request_id", "requested_at", PREDICTION, "model_uri", "model_run_id"
    )


def stream_lookup_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed trip from its stored features, falling back to derived features on a lookup miss."""
    warehouse = create_scratch_warehouse(spark)
    champion = load_champion(spark, data_dir).trees
    features_df = read_table(spark, data_dir, "stored_features")
    _replay_tables(
        spark,
        data_dir,
        ["trips"],
        lambda df: scoring.score_trip_stream(df, features_df, champion, warehouse),
    )
    return warehouse.scored_trips.read()


def stream_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log into the serving table and return the latest prediction for each trip."""
    warehouse = create_scratch_warehouse(spark)
    _replay_tables(
        spark,
        data_dir,
        ["prediction_log"],
        partial(scoring.serve_latest_predictions, warehouse=warehouse),
    )
    return warehouse.latest_predictions.read()


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression metrics per run, updated incrementally from the stream of evaluation pairs."""
    warehouse = create_scratch_warehouse(spark)
    _replay_tables(
        spark,
        data_dir,
        ["eval_pairs"],
        partial(quality.track_run_metrics, warehouse=warehouse),
    )
    return warehouse.live_run_metrics.read()


def stream_prediction_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction stream with the stream of completed trips and return the live residuals."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(
        quality.match_predictions_to_fares,
        warehouse=warehouse,
        history=read_table(spark, data_dir, "trips"),
    )
    _replay_tables(spark, data_dir, ["prediction_log", "trips"], job)
    return warehouse.live_residuals.read()


def stream_daily_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's daily feature importance, aggregated from the SHAP values of streamed requests."""
    warehouse = create_scratch_warehouse(spark)
    job = partial(
        quality.track_daily_importance,
        model=load_champion(spark, data_dir).trees,
        warehouse=warehouse,
    )
    _replay_tables(spark, data_dir, ["scoring_requests"], job)
    return warehouse.daily_importance.read().drop("min_shap", "max_shap")


def _replay_tables(
    spark: SparkSession, data_dir: str, tables: list[str], job: Callable
) -> None:
    replay_tables(
        spark,
        {table_path(data_dir, name): SCHEMAS_BY_TABLE[name] for name in tables},
        job,
    )
