"""Data quality checks for training and inference data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, posexplode, struct

from fareloom.functions.numeric import double_array, finite_sql
from fareloom.functions.trips import elapsed_minutes, surrogate_key
from fareloom.operators.features import (
    NATURAL_KEY,
    feature_name,
    unpivot_features,
    has_key,
    pickup_date,
)
from fareloom.operators.lookup import join_derived_and_stored_features
from fareloom.schemas import DROPOFF_TIME, KEY, KEY_PARTS, LABEL, PICKUP_TIME


def feature_ranges(
    rows: DataFrame, features: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's finite min and max and its present and missing counts, for batch or streaming input."""
    ranges_sql = ", ".join(
        f"""struct(double(min({value})) AS min_value, double(max({value})) AS max_value,
                   count({value}) AS n_values, count(*) - count({value}) AS n_missing)"""
        for value in map(finite_sql, features)
    )
    wide_df = rows.groupBy(*groups).agg(F.expr(f"array({ranges_sql}) AS ranges"))
    long_df = wide_df.select(*groups, posexplode("ranges").alias("feature_no", "range"))
    return long_df.select(*groups, feature_name(features), "range.*")


def find_out_of_range_values(
    rows: DataFrame, training_set: DataFrame, features: Sequence[str], row_id: str
) -> DataFrame:
    """Return one row per `row_id` and feature value outside the training range, where trees cannot extrapolate."""
    ranges = {
        row.feature: row for row in feature_ranges(training_set, features).collect()
    }
    bounds = {
        "train_min": double_array(ranges[name].min_value for name in features)[
            col("feature_no")
        ],
        "train_max": double_array(ranges[name].max_value for name in features)[
            col("feature_no")
        ],
    }
    values_df = unpivot_features(rows, features, [row_id]).withColumns(bounds)
    out_of_range_df = values_df.where(
        "feature_value < train_min OR feature_value > train_max"
    )
    return out_of_range_df.select(
        row_id, feature_name(features), "feature_value", "train_min", "train_max"
    ).distinct()


def find_key_collisions(trips: DataFrame) -> DataFrame:
    """Return duplicate trip keys, with counts that distinguish exact duplicates from conflicting records."""
    distinct_df = (
        trips.where(has_key())
        .groupBy(*NATURAL_KEY, DROPOFF_TIME, "trip_distance", LABEL)
        .count()
    )
    feature_variant = struct(
        elapsed_minutes(PICKUP_TIME, DROPOFF_TIME), "trip_distance"
    )
    aggregates = {
        "n_rows": F.sum("count"),
        "n_distinct_rows": count("*"),
        "n_feature_variants": count_distinct(feature_variant),
        "min_fare": F.min(LABEL),
        "max_fare": F.max(LABEL),
    }
    key_stats_df = distinct_df.groupBy(*NATURAL_KEY).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return key_stats_df.where("n_rows > 1").select(
        surrogate_key(*KEY_PARTS).alias(KEY), *aggregates
    )


def compute_store_freshness(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Count trips per pickup date that have a null key, or missing, current or stale features in the feature table."""
    conditions = {
        "n_no_key": f"{KEY} IS NULL",
        "n_absent": f"{KEY} IS NOT NULL AND stored IS NULL",
        "n_current": "stored = derived",
        "n_stale": "stored != derived",
    }
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return (
        join_derived_and_stored_features(trips, stored)
        .groupBy(pickup_date())
        .agg(count("*").alias("n_trips"), *counts)
    )
