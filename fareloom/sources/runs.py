"""Store training run artifacts (metrics, model and diagnostic tables) in one folder per run."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from fareloom.folders import Folder
from fareloom.models.custom import CustomModel
from fareloom.models.ensemble import TreeEnsemble, collect_nodes
from fareloom.operators.conform import select_inputs
from fareloom.operators.features import input_example
from fareloom.runtime import create_local_dataframe
from fareloom.schemas import MODEL_NODES
from fareloom.sources.schema_files import read_schema, write_schema

METRICS_SCHEMA = "run_id string, metric string, metric_value double"
INPUT_SCHEMA_FILE = "input_schema.json"

Metrics = Mapping[str, float | None]


def new_run_id() -> str:
    return uuid.uuid4().hex


def scheduled_run_id(job_name: str, model_name: str, run_time: dt.datetime) -> str:
    """Return a deterministic run ID for a job, model and scheduled time, so retries reuse the same ID."""
    return uuid.uuid5(
        uuid.NAMESPACE_OID, repr((job_name, model_name, run_time.isoformat()))
    ).hex


@dataclass(frozen=True)
class Run:
    """A single training run, stored as a folder of Parquet tables."""

    run_id: str
    folder: Folder

    def write_table(self, name: str, df: DataFrame) -> None:
        df.write.parquet((self.folder / name).path)

    def read_table(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)

    def log_metrics(self, metrics: Metrics) -> None:
        """Write the `metrics` table with one row per metric."""
        rows = [(self.run_id, name, value) for name, value in metrics.items()]
        self.write_table(
            "metrics",
            create_local_dataframe(self.folder.spark, rows, METRICS_SCHEMA).coalesce(1),
        )

    def save_model(self, model: TreeEnsemble, training_schema: StructType) -> None:
        """Save the trees as a node table, along with the model's input schema in feature order."""
        self.write_table(
            "model_nodes", model.node_table(self.folder.spark, self.run_id)
        )
        write_schema(
            self.folder,
            StructType([training_schema[name] for name in model.features]),
            INPUT_SCHEMA_FILE,
        )

    def save_predictor(self, model: CustomModel, df: DataFrame) -> None:
        """Save a custom predictor, its input schema in feature order, and an input example sampled from `df`."""
        inputs_df = select_inputs(df, model.features)
        self.write_table(
            "input_example", input_example(inputs_df, [xxhash64(*model.features)])
        )
        write_schema(self.folder, inputs_df.schema, INPUT_SCHEMA_FILE)
        model.save(self.folder)

    def input_schema(self) -> StructType:
        return read_schema(self.folder, INPUT_SCHEMA_FILE)

    def load_model(self) -> TreeEnsemble:
        nodes_df = self.folder.spark.read.schema(MODEL_NODES).parquet(
            (self.folder / "model_nodes").path
        )
        return TreeEnsemble.of(
            self.input_schema().names, collect_nodes(nodes_df)[self.run_id]
        )


class RunStore:
    """A store of completed runs. Each run is published atomically with all of its tables."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def run_ids(self) -> list[str]:
        return [
            unquote(name.removeprefix("run-")) for name in self.folder.names("run-*")
        ]

    def open(self, run_id: str) -> Run:
        return Run(run_id, self.folder / f"run-{quote(run_id, safe='')}")

    @contextmanager
    def record(self, run_id: str) -> Iterator[Run]:
        """Yield a staged run to write to, and publish it if the block exits without an error."""
        with self.folder.staging() as staging_dir:
            yield Run(run_id, staging_dir)
            staging_dir.publish_as(self.open(run_id).folder)

    def save(
        self,
        run_id: str,
        metrics: Metrics,
        model: TreeEnsemble | None,
        training_schema: StructType,
    ) -> Run:
        """Publish a run with its metrics and, if provided, its model."""
        with self.record(run_id) as run:
            run.log_metrics(metrics)
            if model:
                run.save_model(model, training_schema)
        return self.open(run_id)

    def metrics(self, run_ids: Sequence[str]) -> dict[str, Metrics]:
        """Return the logged metrics of the given runs, keyed by run ID."""
        paths = [(self.open(run_id).folder / "metrics").path for run_id in run_ids]
        metrics_by_run = {run_id: {} for run_id in run_ids}
        for run_id, metric, value in (
            self.folder.spark.read.schema(METRICS_SCHEMA).parquet(*paths).collect()
        ):
            metrics_by_run[run_id][metric] = value
        return metrics_by_run
