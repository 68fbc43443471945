"""Model registry for versions, aliases, and their tree ensembles or custom predictors."""

from __future__ import annotations

import datetime as dt
import logging
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fareloom.errors import ModelUnavailableError
from fareloom.folders import Folder
from fareloom.models import ensemble
from fareloom.models.custom import CustomModel
from fareloom.models.ensemble import TreeEnsemble, collect_nodes
from fareloom.runtime import create_local_dataframe, run_concurrently
from fareloom.schemas import SCHEMAS_BY_TABLE, MODEL_NODES, MODEL_VERSIONS
from fareloom.sources.readers import table_path
from fareloom.sources.runs import RunStore
from fareloom.sources.tables import Table

logger = logging.getLogger(__name__)

CHAMPION, CHALLENGER = "champion", "challenger"
# Version metadata is held in driver memory, so registries above this limit are rejected.
MAX_VERSIONS = 100_000
ENTRIES_SCHEMA = StructType(
    [*MODEL_VERSIONS.fields, StructField("aliases", ArrayType(StringType()))]
)


class ModelVersion(NamedTuple):
    """A registered model version. Multiple versions may share a run and therefore the same trees."""

    model_name: str
    version: str
    run_id: str
    created_at: dt.datetime
    feature_names: list[str]
    description: str | None
    aliases: list[str]


@dataclass(frozen=True)
class AliasedModel:
    """A loaded model with the version and alias it was resolved from."""

    version: ModelVersion
    alias: str
    model: TreeEnsemble | CustomModel

    @property
    def uri(self) -> str:
        return f"models:/{self.version.model_name}@{self.alias}"

    @property
    def features(self) -> Sequence[str]:
        return self.model.features

    @property
    def trees(self) -> TreeEnsemble:
        """The underlying tree ensemble, for jobs that need the tree structure."""
        if not isinstance(self.model, TreeEnsemble):
            raise ModelUnavailableError(
                f"{self.uri} is a custom predictor and has no trees"
            )
        return self.model


class ModelRegistry:
    """A read-only snapshot of the registry. Custom predictors are loaded from the runs in `predictors`."""

    def __init__(
        self,
        versions: Sequence[ModelVersion],
        nodes_df: DataFrame,
        predictors: RunStore | None = None,
    ):
        self.versions = sorted(
            versions, key=lambda entry: (entry.model_name, int(entry.version))
        )
        self.nodes = nodes_df
        self.predictors = predictors

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ModelRegistry:
        """Load a registry from the `model_versions`, `model_aliases` and `model_nodes` tables in `data_dir`."""

        def load_table(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS_BY_TABLE[name]).parquet(
                table_path(data_dir, name)
            )

        versions, aliases, nodes_df = run_concurrently(
            spark,
            lambda: _collect_metadata(load_table("model_versions")),
            lambda: _collect_metadata(load_table("model_aliases")),
            lambda: load_table("model_nodes"),
        )
        alias_map: dict[tuple[str, str], list[str]] = {}
        for alias in aliases:
            alias_map.setdefault((alias["model_name"], alias["version"]), []).append(
                alias["alias_name"]
            )
        entries = [
            ModelVersion(
                **row, aliases=alias_map.get((row["model_name"], row["version"]), [])
            )
            for row in versions
        ]
        return cls(entries, nodes_df)

    def resolve(self, model_name: str, alias: str) -> ModelVersion:
        """Resolve an alias to its version. Raises `ModelUnavailableError` if the alias is not set."""
        for entry in self.versions:
            if entry.model_name == model_name and alias in entry.aliases:
                return entry
        raise ModelUnavailableError(f"{model_name} has no {alias}")

    def load(self, model_name: str, alias: str) -> AliasedModel:
        """Load a model by alias. Raises `ModelUnavailableError` if it is missing or unusable."""
        version = self.resolve(model_name, alias)
        (model,) = self.load_versions([version])
        if model is None:
            description = f"the {alias} of {model_name}, version {version.version}"
            raise ModelUnavailableError(
                f"{description}, has no usable trees or predictor"
            )
        return AliasedModel(version, alias, model)

    def load_versions(
        self, versions: Sequence[ModelVersion]
    ) -> list[TreeEnsemble | CustomModel | None]:
        """Load the model for each version, returning None for missing or corrupt models."""
        nodes_by_run = collect_nodes(
            self.nodes.where(col("run_id").isin([entry.run_id for entry in versions]))
        )
        models = [
            TreeEnsemble.of(entry.feature_names, nodes_by_run.get(entry.run_id, ()))
            for entry in versions
        ]
        return [
            model if model.is_whole() else self._predictor(entry)
            for entry, model in zip(versions, models)
        ]

    def loadable_groups(
        self, versions: Sequence[ModelVersion], max_versions: int
    ) -> list[list[ModelVersion]]:
        """Split versions into groups with few enough nodes to load at once. Always returns at least one group."""
        node_counts = dict(self.nodes.groupBy("run_id").count().collect())
        groups = [[]]
        n_group_nodes = 0
        for entry in versions:
            n_nodes = node_counts.get(entry.run_id, 0)
            if groups[-1] and (
                len(groups[-1]) == max_versions
                or n_group_nodes + n_nodes > ensemble.MAX_NODES
            ):
                groups, n_group_nodes = [*groups, []], 0
            groups[-1].append(entry)
            n_group_nodes += n_nodes
        return groups

    def load_for_scoring(self, model_name: str) -> AliasedModel:
        """Load the champion, falling back to the challenger with a warning if the champion is unavailable."""
        try:
            return self.load(model_name, CHAMPION)
        except ModelUnavailableError as exc:
            challenger = self.load(model_name, CHALLENGER)
            warnings.warn(f"{exc}; scoring with its challenger", stacklevel=2)
            return challenger

    def load_all_for_scoring(self) -> list[AliasedModel]:
        """Call `load_for_scoring` for every registered model, logging and skipping those without a usable alias."""
        models = []
        for model_name in dict.fromkeys(entry.model_name for entry in self.versions):
            try:
                models.append(self.load_for_scoring(model_name))
            except ModelUnavailableError as exc:
                logger.error(
                    "%s has no usable champion or challenger: %s", model_name, exc
                )
        return models

    def _predictor(self, entry: ModelVersion) -> CustomModel | None:
        if (
            not self.predictors
            or not (run := self.predictors.open(entry.run_id)).folder.exists()
        ):
            return None
        try:
            return CustomModel.load(run.folder)
        except Exception as exc:
            # Unpickling runs the predictor's own code, which can raise any exception.
            logger.error(
                "the predictor of run %s cannot be loaded: %r", entry.run_id, exc
            )
            return None


class RegistryStore:
    """A writable model registry.

    Trees and predictors are saved first and are unused until a version references them. Versions and aliases share
    one small table that is overwritten in full, so each update is atomic and fails on a concurrent write conflict.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self._entries = Table(folder / "versions")
        self._nodes = Table(folder / "nodes")
        self._predictors = RunStore(folder / "predictors")

    def open(self) -> ModelRegistry:
        """Return a snapshot of the registry, which is empty until the first registration."""
        _, entries = self._snapshot()
        nodes_df = (
            self._nodes.read()
            if self._nodes.exists()
            else create_local_dataframe(self.spark, [], MODEL_NODES)
        )
        return ModelRegistry(entries, nodes_df, self._predictors)

    def copy_from(self, registry: ModelRegistry) -> None:
        """Copy another registry's versions, aliases and trees into this store, which must be empty."""
        if self._entries.exists():
            raise FileExistsError(
                f"{self._entries.folder.path} already holds registered versions"
            )
        self._nodes.replace(registry.nodes)
        self._publish(registry.versions, based_on=0)

    def register(
        self, model_name: str, run_id: str, model: TreeEnsemble, created_at: dt.datetime
    ) -> str:
        """Register a run as the next version with the challenger alias, and return that version.

        The champion is unchanged, except that a model's first version is also copied to version 2 as the champion
        to bootstrap scoring. Re-registering a run is a no-op.
        """
        read_version, entries = self._snapshot()
        version, is_new = _resolve_version(entries, model_name, run_id)
        if is_new:
            new_entries = [
                ModelVersion(
                    model_name,
                    version,
                    run_id,
                    created_at,
                    list(model.features),
                    None,
                    [],
                )
            ]
            if version == "1":
                new_entries.append(
                    new_entries[0]._replace(
                        version="2", description="Copy of version 1", aliases=[CHAMPION]
                    )
                )
            self._nodes.append(model.node_table(self.spark, run_id), run_id)
            self._publish(
                _with_alias(entries + new_entries, model_name, CHALLENGER, version),
                read_version,
            )
        return version

    def register_predictor(
        self,
        model_name: str,
        run_id: str,
        model: CustomModel,
        input_df: DataFrame,
        created_at: dt.datetime,
        alias: str,
    ) -> str:
        """Register a custom predictor as the next version under `alias`, and return that version.

        It is saved with its input schema and five example rows from `input_df`. Re-registering a run is a no-op.
        """
        read_version, entries = self._snapshot()
        version, is_new = _resolve_version(entries, model_name, run_id)
        if is_new:
            if not self._predictors.open(run_id).folder.exists():
                with self._predictors.record(run_id) as run:
                    run.save_predictor(model, input_df)
            new_entry = ModelVersion(
                model_name,
                version,
                run_id,
                created_at,
                list(model.features),
                "Custom predictor",
                [],
            )
            self._publish(
                _with_alias([*entries, new_entry], model_name, alias, version),
                read_version,
            )
        return version

    def set_alias(self, model_name: str, alias: str, version: str) -> None:
        """Point an alias at a registered version, for instance to promote the challenger."""
        self.set_aliases(alias, {model_name: version})

    def set_aliases(self, alias: str, versions_by_model: Mapping[str, str]) -> None:
        """Set an alias on multiple models atomically, given a mapping of model name to version."""
        read_version, entries = self._snapshot()
        for model_name, version in versions_by_model.items():
            entries = _with_alias(entries, model_name, alias, version)
        self._publish(entries, read_version)

    def _snapshot(self) -> tuple[int, list[ModelVersion]]:
        read_version = self._entries.version()
        return read_version, (
            [ModelVersion(**row) for row in _collect_metadata(self._entries.read())]
            if read_version
            else []
        )

    def _publish(self, entries: Sequence[ModelVersion], based_on: int) -> None:
        self._entries.replace(
            create_local_dataframe(self.spark, entries, ENTRIES_SCHEMA).coalesce(1),
            based_on=based_on,
        )


def _resolve_version(
    entries: Sequence[ModelVersion], model_name: str, run_id: str
) -> tuple[str, bool]:
    """Return `(version, is_new)`, using the run's existing version or else the model's next version."""
    model_entries = [entry for entry in entries if entry.model_name == model_name]
    if existing_versions := [
        int(entry.version) for entry in model_entries if entry.run_id == run_id
    ]:
        return str(min(existing_versions)), False
    return (
        str(1 + max((int(entry.version) for entry in model_entries), default=0)),
        True,
    )


def _with_alias(
    entries: Sequence[ModelVersion], model_name: str, alias: str, version: str
) -> list[ModelVersion]:
    if not any(
        (entry.model_name, entry.version) == (model_name, version) for entry in entries
    ):
        raise ModelUnavailableError(f"{model_name} has no version {version}")

    def reassign_alias(entry: ModelVersion) -> ModelVersion:
        other_aliases = [name for name in entry.aliases if name != alias]
        return entry._replace(
            aliases=(
                [*other_aliases, alias] if entry.version == version else other_aliases
            )
        )

    return [
        reassign_alias(entry) if entry.model_name == model_name else entry
        for entry in entries
    ]


def _collect_metadata(df: DataFrame) -> list[dict]:
    rows = df.limit(MAX_VERSIONS + 1).toArrow().to_pylist()
    if len(rows) > MAX_VERSIONS:
        raise ValueError(
            f"refusing to open a registry with more than {MAX_VERSIONS} entries"
        )
    return rows
