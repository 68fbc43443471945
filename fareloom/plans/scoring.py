"""Queries that prepare model input and predict fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.schedule import timestamp_ntz_literal
from fareloom.jobs.inference import score_with_metadata, score_with_all_models
from fareloom.models.custom import CustomModel, score_custom
from fareloom.models.scoring import score
from fareloom.operators.conform import conform, downcast_integers, select_inputs
from fareloom.plans.common import (
    MODEL_NAME,
    RUN_TIME,
    load_trips_with_features,
    load_champion,
    create_scratch_warehouse,
    build_tariff_model,
)
from fareloom.runtime import create_scratch_folder
from fareloom.schemas import FEATURES, KEY, LABEL, PREDICTION
from fareloom.sources.readers import read_table
from fareloom.sources.registry import CHALLENGER, CHAMPION, ModelRegistry


def model_feature_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion's input columns from the requests, in the order the model expects."""
    version = ModelRegistry.from_tables(spark, data_dir).resolve(MODEL_NAME, CHAMPION)
    return select_inputs(
        read_table(spark, data_dir, "scoring_requests"),
        version.feature_names,
        ["request_id"],
    )


def int_downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with integer features downcast to 32 bits."""
    return downcast_integers(read_table(spark, data_dir, "stored_features"), FEATURES)


def model_input_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform requests to the `fare_lite` challenger's input schema, quarantining rows that would overflow."""
    version = ModelRegistry.from_tables(spark, data_dir).resolve(
        "fare_lite", CHALLENGER
    )
    requests_df = read_table(spark, data_dir, "scoring_requests")
    valid_df, rejected_df = conform(requests_df, version.feature_names, ["request_id"])
    create_scratch_warehouse(spark).quarantine("oversized_requests").replace(
        rejected_df
    )
    return valid_df


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all trips with the champion and return the key, fare and prediction."""
    return score(
        load_trips_with_features(spark, data_dir), load_champion(spark, data_dir).trees
    ).select(KEY, LABEL, PREDICTION)


def prediction_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature table with the champion and add lineage columns: run timestamp, model URI and run ID."""
    features_df = read_table(spark, data_dir, "stored_features")
    return score_with_metadata(
        features_df, load_champion(spark, data_dir), timestamp_ntz_literal(RUN_TIME)
    )


def champion_fallback_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature table with each registered model's champion, falling back to its challenger if unusable."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    return score_with_all_models(
        read_table(spark, data_dir, "stored_features"), registry, RUN_TIME
    )


def custom_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all trips with the rule-based tariff and return the key, fare and prediction."""
    return score_custom(
        load_trips_with_features(spark, data_dir), build_tariff_model()
    ).select(KEY, LABEL, PREDICTION)


def custom_predictor_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rule-based tariff as a black-box predictor, reload it and score every request."""
    model_dir = create_scratch_folder(spark, "predictor")
    build_tariff_model().save(model_dir)
    requests_df = read_table(spark, data_dir, "scoring_requests")
    return score_custom(requests_df, CustomModel.load(model_dir)).select(
        "request_id", PREDICTION
    )
