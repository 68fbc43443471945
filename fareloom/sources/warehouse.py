"""Access to all job outputs for one environment, stored under a single root folder."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.folders import Folder
from fareloom.runtime import is_local
from fareloom.schemas import KEY, STORED_FEATURES, LONG_FEATURES
from fareloom.settings import Settings
from fareloom.sources.catalog import CatalogKeyedTable, CatalogLog
from fareloom.sources.readers import conform_to_schema
from fareloom.sources.registry import RegistryStore
from fareloom.sources.runs import RunStore
from fareloom.sources.tables import KeyedTable, Table

QUALIFIED_NAME = re.compile(r"\w+(\.\w+)+")


class Warehouse:
    """The tables, training runs and model registry configured in the settings. Each is created on first write.

    A feature table or prediction log with a qualified name, such as `fares.predictions`, is also registered in the
    session catalog.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.folder = Folder(spark, settings.warehouse)
        if (
            not is_local(spark)
            and self.folder.uri.startswith("file:")
            and not settings.warehouse.startswith("file:")
        ):
            raise ValueError(
                f"each executor would write {settings.warehouse} to its own disk; give the warehouse as a URI on a "
                "shared file system, or as file://... if every machine mounts it"
            )
        self.feature_table = self.keyed_table(settings.feature_table, [KEY])
        self.prediction_log = self.table(
            settings.prediction_log, widening=LONG_FEATURES
        )
        self.runs = RunStore(self.folder / "runs")
        self.registry = RegistryStore(self.folder / "registry")

        # Maintained by the streaming jobs.
        self.daily_feature_ranges = self.keyed_table(
            "daily_feature_ranges", ["pickup_date", "feature"]
        )
        self.daily_importance = self.keyed_table(
            "daily_importance", ["request_date", "feature"]
        )
        self.latest_predictions = self.keyed_table("latest_predictions", [KEY])
        self.live_run_metrics = self.keyed_table("live_run_metrics", ["run_id"])
        self.live_residuals = self.table("live_residuals")
        self.scored_trips = self.table("scored_trips")

    def table(self, name: str, widening: Collection[str] = ()) -> Table:
        folder = self.folder / "tables" / name
        return (
            CatalogLog(folder, name, widening)
            if QUALIFIED_NAME.fullmatch(name)
            else Table(folder, widening)
        )

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        folder = self.folder / "tables" / name
        return (
            CatalogKeyedTable(folder, name, keys)
            if QUALIFIED_NAME.fullmatch(name)
            else KeyedTable(folder, keys)
        )

    def quarantine(self, name: str) -> Table:
        """Return the named quarantine table for a job's rejected rows."""
        return Table(self.folder / "quarantine" / name)

    def features(self) -> DataFrame:
        """Read the feature table and conform it to its declared schema."""
        return conform_to_schema(
            self.feature_table.read(), STORED_FEATURES, self.settings.feature_table
        )
