from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from fareloom.errors import ModelUnavailableError
from fareloom.models import ensemble
from fareloom.sources.registry import (
    CHALLENGER,
    CHAMPION,
    ModelRegistry,
    ModelVersion,
    RegistryStore,
)
from fareloom.sources.runs import RunStore
from fareloom.sources.tables import Table
from tests.brute_force import make_random_model

NOW = dt.datetime(2024, 6, 3)
MODEL = make_random_model(["y", "x"], [2, 1])


def make_registry(spark, *versions: tuple[str, str, str, list[str]]) -> ModelRegistry:
    """Build a registry from (model name, version, run id, aliases) tuples. Only the run `kept` has trees."""
    entries = [
        ModelVersion(*identifiers, NOW, ["y", "x"], None, aliases)
        for *identifiers, aliases in versions
    ]
    return ModelRegistry(entries, MODEL.node_table(spark, "kept"))


def aliases(store: RegistryStore) -> dict[tuple[str, str], list[str]]:
    return {
        (entry.model_name, entry.version): entry.aliases
        for entry in store.open().versions
    }


def test_first_version_is_copied_as_champion(folder):
    store = RegistryStore(folder)
    assert store.register("m", "run", MODEL, NOW) == "1"
    assert aliases(store) == {("m", "1"): [CHALLENGER], ("m", "2"): [CHAMPION]}
    assert store.open().load("m", CHAMPION).trees == MODEL
    assert store.register("m", "run", MODEL, NOW) == "1"
    assert len(aliases(store)) == 2


def test_register_increments_version_numerically_and_reassigns_only_challenger(
    spark, folder
):
    store = RegistryStore(folder)
    versions = [
        ("m", "9", "kept", [CHAMPION, CHALLENGER]),
        ("m", "10", "lost", []),
        ("n", "1", "lost", [CHALLENGER]),
    ]
    store.copy_from(make_registry(spark, *versions))
    assert store.register("m", "new", MODEL, NOW) == "11"
    assert aliases(store) == {
        ("m", "9"): [CHAMPION],
        ("m", "10"): [],
        ("m", "11"): [CHALLENGER],
        ("n", "1"): [CHALLENGER],
    }
    store.set_alias("m", CHAMPION, "11")
    assert store.open().load("m", CHAMPION).version.run_id == "new"
    with pytest.raises(ModelUnavailableError):
        store.set_alias("m", CHAMPION, "12")
    with pytest.raises(FileExistsError):
        store.copy_from(make_registry(spark))


def test_interrupted_registration_creates_no_version(folder, monkeypatch):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    store = RegistryStore(folder)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", interrupt)
        store.register("m", "run", MODEL, NOW)
    assert aliases(store) == {}
    store.register("m", "run", MODEL, NOW)
    assert store.open().load("m", CHALLENGER).trees == MODEL


def test_scoring_falls_back_with_warning_and_skips_unusable_models(spark, caplog):
    registry = make_registry(
        spark,
        ("both", "1", "kept", [CHAMPION]),
        ("both", "2", "kept", [CHALLENGER]),
        ("lost champion", "1", "lost", [CHAMPION]),
        ("lost champion", "2", "kept", [CHALLENGER]),
        ("neither", "1", "lost", [CHALLENGER]),
        ("no champion", "1", "kept", [CHALLENGER]),
    )
    with pytest.warns(
        UserWarning, match="scoring with its challenger"
    ) as caught_warnings:
        uris = [model.uri for model in registry.load_all_for_scoring()]
    assert uris == [
        "models:/both@champion",
        "models:/lost champion@challenger",
        "models:/no champion@challenger",
    ]
    assert sum(warning.category is UserWarning for warning in caught_warnings) == 2
    assert "neither has no usable champion or challenger" in caplog.text
    with pytest.raises(ModelUnavailableError):
        registry.load_for_scoring("neither")


@pytest.mark.parametrize("remaining", ["node_id != 2", "node_id != 0", "tree_id != 0"])
def test_model_with_missing_nodes_is_unavailable(spark, remaining):
    registry = make_registry(spark, ("m", "1", "kept", [CHAMPION]))
    with pytest.raises(ModelUnavailableError, match="no usable trees"):
        ModelRegistry(registry.versions, registry.nodes.where(remaining)).load(
            "m", CHAMPION
        )


def test_load_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(ensemble, "MAX_NODES", len(MODEL.nodes) - 1)
    with pytest.raises(ValueError, match="refusing to load"):
        make_registry(spark, ("m", "1", "kept", [CHAMPION])).load("m", CHAMPION)


def test_run_persists_model_input_schema_and_metrics(folder):
    runs = RunStore(folder)
    with runs.record("first") as run:
        run.log_metrics({"r2": None, "n": 3})
        run.save_model(MODEL, StructType.fromDDL("x double, label double, y int"))
        assert runs.run_ids() == []
    assert runs.open("first").load_model() == MODEL
    assert runs.open("first").input_schema() == StructType.fromDDL("y int, x double")
    assert runs.metrics(runs.run_ids()) == {"first": {"r2": None, "n": 3.0}}


def test_interrupted_run_is_not_published(folder):
    with pytest.raises(InterruptedError), RunStore(folder).record("stopped") as run:
        run.log_metrics({"n": 1})
        raise InterruptedError
    assert folder.names() == []
