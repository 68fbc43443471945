"""Shared inputs and settings for the built-in queries."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.models.custom import CustomModel
from fareloom.models.tariff import TARIFF_INPUTS, MeteredTariff
from fareloom.operators.features import with_features
from fareloom.runtime import create_scratch_folder, run_concurrently
from fareloom.settings import load_settings
from fareloom.sources.readers import read_table
from fareloom.sources.registry import CHAMPION, AliasedModel, ModelRegistry
from fareloom.sources.warehouse import Warehouse

MODEL_NAME = "fare_main"
# Timestamp of the Monday run recorded in query output, fixed for reproducibility.
RUN_TIME = dt.datetime(2024, 6, 3, 8, 37, 44)


def create_scratch_warehouse(spark: SparkSession, **overrides: str) -> Warehouse:
    """Create an empty scratch warehouse using the default settings with `overrides` applied."""
    return Warehouse(
        spark,
        replace(
            load_settings(),
            warehouse=create_scratch_folder(spark, "warehouse").uri,
            **overrides,
        ),
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in table_names]
    )


def load_trips_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trips and add the surrogate key and derived features."""
    return with_features(read_table(spark, data_dir, "trips"))


def load_champion(spark: SparkSession, data_dir: str) -> AliasedModel:
    return ModelRegistry.from_tables(spark, data_dir).load(MODEL_NAME, CHAMPION)


def build_tariff_model() -> CustomModel:
    return CustomModel(MeteredTariff(), TARIFF_INPUTS)
