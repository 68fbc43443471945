"""Ingest raw trips and keep the feature table in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fareloom.operators.features import (
    aggregate_features_by_key,
    has_key,
    merge_features,
    pickup_date,
    trip_status,
)
from fareloom.runtime import run_concurrently
from fareloom.schemas import KEY, LABEL
from fareloom.sources.readers import read_table
from fareloom.sources.registry import ModelRegistry
from fareloom.sources.warehouse import Warehouse


def import_tables(data_dir: str, warehouse: Warehouse) -> None:
    """Import the registry, feature table and prediction log from `data_dir` into an empty warehouse."""
    spark = warehouse.spark
    if warehouse.registry.open().versions:
        raise FileExistsError(f"{warehouse.folder.path} is already in use")
    run_concurrently(
        spark,
        lambda: warehouse.feature_table.replace(
            read_table(spark, data_dir, "stored_features")
        ),
        lambda: warehouse.prediction_log.append(
            read_table(spark, data_dir, "prediction_log"), "import"
        ),
    )
    warehouse.registry.copy_from(ModelRegistry.from_tables(spark, data_dir))


def load_trips(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the trips that are valid for training and quarantine the rest with their status.

    Both tables are overwritten, so reruns are idempotent. Returns row counts and fare totals by day and status.
    """
    valid_table = warehouse.table("usable_trips")
    quarantine_table = warehouse.quarantine("unusable_trips")
    status_df = trips.withColumn("status", trip_status())
    run_concurrently(
        warehouse.spark,
        lambda: valid_table.replace(status_df.where("status = 'ok'").drop("status")),
        lambda: quarantine_table.replace(status_df.where("status != 'ok'")),
    )
    stored_df = (
        valid_table.read()
        .withColumn("status", lit("ok"))
        .unionByName(quarantine_table.read())
    )
    return stored_df.groupBy(pickup_date(), "status").agg(
        count("*").alias("n_rows"), F.sum(LABEL).alias("fare_sum")
    )


def build_feature_table(trips: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the feature table with one row per trip key. Trips without a key are quarantined."""
    _publish_features(aggregate_features_by_key(trips), trips, warehouse)


def refresh_feature_table(trips: DataFrame, warehouse: Warehouse) -> None:
    """Upsert trip features into the feature table, keeping unmatched keys and recording each key's `merge_action`."""
    merged_df = merge_features(
        warehouse.features(), aggregate_features_by_key(trips), [KEY], count_keys=True
    )
    _publish_features(merged_df, trips, warehouse)


def add_missing_features(trips: DataFrame, warehouse: Warehouse, batch: str) -> None:
    """Append features for trip keys missing from the feature table, leaving existing rows unchanged."""
    existing_df = warehouse.features() if warehouse.feature_table.exists() else None
    warehouse.feature_table.append(
        aggregate_features_by_key(trips, known=existing_df), batch
    )


def _publish_features(
    features: DataFrame, trips: DataFrame, warehouse: Warehouse
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine("keyless_trips").replace(trips.where(~has_key())),
        lambda: warehouse.feature_table.replace(features),
    )
