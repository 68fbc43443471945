"""Queries that split and resample the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.features import with_features
from fareloom.operators.resample import resample_columns
from fareloom.operators.splits import SPLIT, split_by_key, split_exactly
from fareloom.plans.common import load_trips_with_features
from fareloom.schemas import FEATURES, KEY, LABEL
from fareloom.sources.readers import read_table


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trips to train or test with a seeded random split that holds out exactly 20% of rows, rounded up."""
    return with_features(split_exactly(read_table(spark, data_dir, "trips"))).select(
        KEY, *FEATURES, LABEL, SPLIT
    )


def stable_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trips to train or test by key, so assignments stay stable when retraining on more data."""
    return split_by_key(
        load_trips_with_features(spark, data_dir).select(KEY, LABEL), KEY
    )


def column_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one mock trip per input row by resampling each feature column independently."""
    return resample_columns(load_trips_with_features(spark, data_dir).select(*FEATURES))
