"""Incrementally update the feature table and its daily profile from the trip stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from fareloom.operators.features import (
    NATURAL_KEY,
    aggregate_features_by_key,
    has_key,
    pickup_date,
    with_features,
)
from fareloom.operators.keys import with_key_counts
from fareloom.operators.monitoring import feature_ranges
from fareloom.schemas import FEATURES, PICKUP_TIME
from fareloom.sources.warehouse import Warehouse
from fareloom.streaming.outputs import write_to, build_multi_table_writer


def upsert_features(trips: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Upsert each key's longest trip so far and its `n_trips` count. A second writer quarantines trips with no key."""
    # State store output is already partitioned and sorted by the natural key, so counting keys needs no shuffle.
    # Spark only propagates that partitioning and ordering to the sink for columns aliased in the streaming query.
    key_aliases = {f"_{col_name}": col(col_name) for col_name in NATURAL_KEY}
    features_df = aggregate_features_by_key(
        trips, {"n_trips": count("*"), **key_aliases}
    )

    def add_key_counts(batch_df: DataFrame) -> DataFrame:
        return with_key_counts(batch_df, list(key_aliases)).drop(*key_aliases)

    return [
        build_multi_table_writer(
            features_df,
            {warehouse.feature_table: add_key_counts},
            "trip-stream",
            "update",
        ),
        write_to(
            trips.where(~has_key()),
            warehouse.quarantine("keyless_streamed_trips"),
            "trip-stream",
        ),
    ]


def track_daily_ranges(trips: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each feature's min, max and missing count per `pickup_date`. Late trips update their own date's rows."""
    features_df = with_features(trips.where(isnotnull(PICKUP_TIME))).select(
        pickup_date(), *FEATURES
    )
    ranges_df = feature_ranges(features_df, FEATURES, ["pickup_date"])
    return write_to(ranges_df, warehouse.daily_feature_ranges, "trip-stream", "update")
