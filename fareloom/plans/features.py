"""Queries that build feature tables and training sets from raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs import ingest
from fareloom.operators import features
from fareloom.operators.lookup import FeatureLookup, look_up_features
from fareloom.plans.common import (
    load_trips_with_features,
    read_tables,
    create_scratch_warehouse,
)
from fareloom.schemas import DROPOFF_TIME, FEATURES, KEY, KEY_PARTS, LABEL, PICKUP_TIME
from fareloom.sources.readers import read_table


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips, validating the schema and replacing NaN and infinite values with null."""
    return read_table(spark, data_dir, "trips")


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's key, eight features and fare."""
    return features.trip_features(scan_trips(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's route, pickup time and the surrogate key hashed from them."""
    return load_trips_with_features(spark, data_dir).select(*KEY_PARTS, KEY)


def pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup time and month (1-12)."""
    return load_trips_with_features(spark, data_dir).select(PICKUP_TIME, "trip_month")


def pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup time and day of month."""
    return load_trips_with_features(spark, data_dir).select(PICKUP_TIME, "trip_day")


def pickup_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup time and day of week (1 = Sunday, 7 = Saturday)."""
    return load_trips_with_features(spark, data_dir).select(PICKUP_TIME, "trip_dow")


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup time and hour (0-23)."""
    return load_trips_with_features(spark, data_dir).select(
        PICKUP_TIME, "trip_pickup_hour"
    )


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup time, dropoff time and duration in whole minutes."""
    return load_trips_with_features(spark, data_dir).select(
        PICKUP_TIME, DROPOFF_TIME, "trip_duration"
    )


def label_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's key and fare as the spine for training set feature lookups."""
    return load_trips_with_features(spark, data_dir).select(KEY, LABEL)


def trips_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips, quarantine those missing a key or fare, and return daily counts of both."""
    return ingest.load_trips(
        scan_trips(spark, data_dir), create_scratch_warehouse(spark)
    )


def feature_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table as of its last refresh."""
    return read_table(spark, data_dir, "stored_features")


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored features to a table with key validation and read it back."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.feature_table.replace(feature_table_read(spark, data_dir))
    return warehouse.features()


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from all trips, deduplicated by key, and read it back."""
    warehouse = create_scratch_warehouse(spark)
    ingest.build_feature_table(scan_trips(spark, data_dir), warehouse)
    return warehouse.features()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all trips into a copy of the feature table and return it with each key's merge action."""
    trips_df, features_df = read_tables(spark, data_dir, "trips", "stored_features")
    warehouse = create_scratch_warehouse(spark)
    warehouse.feature_table.replace(features_df)
    ingest.refresh_feature_table(trips_df, warehouse)
    return warehouse.feature_table.read()


def feature_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set by left joining trip keys and fares to the feature table; unmatched keys get nulls."""
    trips_df, features_df = read_tables(spark, data_dir, "trips", "stored_features")
    spine_df = features.with_features(trips_df).select(KEY, LABEL)
    return look_up_features(spine_df, [FeatureLookup(features_df, [KEY])]).select(
        KEY, *FEATURES, LABEL
    )


def multi_table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set by joining duration and distance on trip key, and traffic and stands on zone and hour."""
    trips_df, features_df, zones_df = read_tables(
        spark, data_dir, "trips", "stored_features", "zone_hour_features"
    )
    zone_keys = ["pickup_zip", "trip_pickup_hour"]
    trip_lookup = FeatureLookup(features_df, [KEY], ["trip_duration", "trip_distance"])
    zone_lookup = FeatureLookup(zones_df, zone_keys)
    spine_df = features.with_features(trips_df).select(KEY, *zone_keys, LABEL)
    return look_up_features(spine_df, [trip_lookup, zone_lookup]).select(
        KEY, *zone_keys, *trip_lookup.taken, *zone_lookup.taken, LABEL
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's key, ordered feature array and label."""
    return features.feature_matrix(trip_features(spark, data_dir), [KEY], LABEL)


def input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the feature table in key order."""
    return features.input_example(feature_table_read(spark, data_dir), [KEY])
