"""Queries that write to or analyse the prediction log."""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.schedule import timestamp_ntz_literal
from fareloom.jobs import inference, ingest
from fareloom.models.custom import CustomModel
from fareloom.models.scoring import prediction
from fareloom.models.tariff import SurchargedModel
from fareloom.operators import predictions
from fareloom.operators.conform import downcast_integers
from fareloom.plans.common import (
    MODEL_NAME,
    RUN_TIME,
    load_champion,
    read_tables,
    create_scratch_warehouse,
)
from fareloom.runtime import (
    create_local_dataframe,
    materialize,
    create_scratch_folder,
    run_concurrently,
)
from fareloom.schemas import FEATURES, KEY, LINEAGE_COLUMNS, PREDICTION
from fareloom.sources.catalog import (
    append_to_catalog,
    run_in_scratch_database,
    scratch_database,
)
from fareloom.sources.readers import read_table
from fareloom.sources.registry import CHAMPION, ModelRegistry
from fareloom.sources.runs import RunStore
from fareloom.sources.warehouse import Warehouse

WEEK = dt.timedelta(days=7)
BACKFILL_SCHEMA = "request_id long, prediction_timestamp timestamp_ntz, predicted_fare double, model_run_id string"


def mock_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job on one mock trip per feature table row and return the rows appended to a copy of the log."""
    features_df, registry, warehouse = _prepare_scoring_inputs(
        spark, data_dir, "stored_features"
    )
    appended_df = inference.score_mock_trips(
        features_df, registry, warehouse, RUN_TIME, n_trips=features_df.count()
    )
    return appended_df.select(*FEATURES, PREDICTION, *LINEAGE_COLUMNS)


def request_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated requests with valid model inputs and return the rows appended to a copy of the log."""
    appended_df = inference.score_requests(
        *_prepare_scoring_inputs(spark, data_dir, "scoring_requests"), RUN_TIME
    )
    return appended_df.select("request_id", *FEATURES, PREDICTION, *LINEAGE_COLUMNS)


def score_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feature table rows with no prediction yet and return the rows appended to a copy of the log."""
    appended_df = inference.score_new_feature_rows(
        *_prepare_scoring_inputs(spark, data_dir, "stored_features"), RUN_TIME
    )
    return appended_df.select(KEY, PREDICTION, *LINEAGE_COLUMNS)


def weekly_scoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each request's prediction under its scheduled Monday run, exercising failure recovery.

    The first attempt is interrupted after publishing a week but before recording it; the retry completes the backfill.
    """

    def simulate_interruption(batch: str) -> None:
        raise InterruptedError(f"stopped after {batch}")

    requests_df = read_table(spark, data_dir, "scoring_requests")
    warehouse = create_scratch_warehouse(spark)
    registry = ModelRegistry.from_tables(spark, data_dir)
    with suppress(InterruptedError):
        inference.backfill_weeks(
            requests_df, registry, warehouse, announce=simulate_interruption
        )
    inference.backfill_weeks(requests_df, registry, warehouse)
    empty_df = create_local_dataframe(spark, [], BACKFILL_SCHEMA)
    return (
        warehouse.prediction_log.read().select(*empty_df.columns)
        if warehouse.prediction_log.exists()
        else empty_df
    )


def predictions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table from the log, append the champion's predictions for the feature table, and return it."""
    log_df, features_df = read_tables(
        spark, data_dir, "prediction_log", "stored_features"
    )
    input_df = downcast_integers(features_df, FEATURES)
    champion = load_champion(spark, data_dir)
    with scratch_database(spark) as database:
        table = f"{database}.predictions"
        append_to_catalog(log_df, table)
        append_to_catalog(
            inference.score_with_metadata(
                input_df, champion, timestamp_ntz_literal(RUN_TIME)
            ),
            table,
        )
        return materialize(spark.table(table))


def catalog_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two weeks of scoring on catalog tables with a feature refresh in between, and read the log with Spark SQL.

    The second week runs twice but is logged only once, as the job is idempotent.
    """

    def run_scoring(database: str) -> DataFrame:
        warehouse = create_scratch_warehouse(
            spark,
            feature_table=f"{database}.features",
            prediction_log=f"{database}.predictions",
        )
        ingest.import_tables(data_dir, warehouse)
        inference.score_all_feature_rows(warehouse, RUN_TIME)
        ingest.refresh_feature_table(read_table(spark, data_dir, "trips"), warehouse)
        for _ in range(2):
            inference.score_all_feature_rows(warehouse, RUN_TIME + WEEK)
        columns = ", ".join([KEY, *FEATURES, PREDICTION, *LINEAGE_COLUMNS])
        return spark.sql(f"SELECT {columns} FROM {warehouse.settings.prediction_log}")

    return run_in_scratch_database(spark, run_scoring)


def custom_champion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap the champion in a surcharge model, promote it to champion, and return the log of two weekly runs.

    The second run uses an empty predictor store to exercise the fallback to the challenger.
    """
    features_df = read_table(spark, data_dir, "stored_features")
    warehouse = create_scratch_warehouse(spark)
    source_registry = ModelRegistry.from_tables(spark, data_dir)
    run_concurrently(
        spark,
        lambda: warehouse.feature_table.replace(features_df),
        lambda: warehouse.registry.copy_from(source_registry),
    )
    champion = source_registry.load(MODEL_NAME, CHAMPION).trees
    surcharged_model = CustomModel(
        SurchargedModel(champion, factor=1.06, minimum=5.0), champion.features
    )
    warehouse.registry.register_predictor(
        MODEL_NAME, "custom-1", surcharged_model, features_df, RUN_TIME, CHAMPION
    )
    inference.score_all_feature_rows(warehouse, RUN_TIME)

    registry = warehouse.registry.open()
    registry_without_predictors = ModelRegistry(
        registry.versions,
        registry.nodes,
        RunStore(create_scratch_folder(spark, "predictors")),
    )
    inference.score_all_feature_rows(
        warehouse, RUN_TIME + WEEK, registry_without_predictors
    )
    log_df = warehouse.prediction_log.read().withColumnRenamed(
        "model_version", "version"
    )
    return log_df.select(
        "prediction_timestamp", KEY, PREDICTION, "version", "model_uri", "model_run_id"
    )


def prediction_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log by date, removing duplicates from retried appends, and report the changes."""
    return inference.compact_log(
        read_table(spark, data_dir, "prediction_log"),
        create_scratch_warehouse(spark).prediction_log,
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's latest finite prediction and the timestamp of its first prediction."""
    return predictions.get_latest_predictions(
        read_table(spark, data_dir, "prediction_log")
    )


def latest_prediction_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's logged prediction from the highest model version, even if an older one scored it later."""
    log_df, versions_df = read_tables(
        spark, data_dir, "prediction_log", "model_versions"
    )
    return predictions.get_latest_version_predictions(
        log_df, versions_df.where(col("model_name") == MODEL_NAME)
    )


def prediction_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the log with the current champion and measure the prediction shift per batch."""
    champion_prediction = prediction(load_champion(spark, data_dir).trees)
    return predictions.compute_prediction_shift(
        read_table(spark, data_dir, "prediction_log"), champion_prediction
    )


def logged_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged batch's error metrics against the actual fares."""
    return predictions.compute_logged_accuracy(
        *read_tables(spark, data_dir, "prediction_log", "trips")
    )


def _prepare_scoring_inputs(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, ModelRegistry, Warehouse]:
    """Return the table to score, the model registry and a scratch warehouse with a copy of the prediction log."""
    warehouse = create_scratch_warehouse(spark)
    input_df, registry, _ = run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, table),
        lambda: ModelRegistry.from_tables(spark, data_dir),
        lambda: warehouse.prediction_log.replace(
            read_table(spark, data_dir, "prediction_log")
        ),
    )
    return input_df, registry, warehouse
