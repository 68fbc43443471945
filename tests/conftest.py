from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest

from fareloom.folders import Folder
from fareloom.models.boosting import BoostingSettings
from fareloom.session import build_session
from fareloom.settings import load_settings
from fareloom.sources.warehouse import Warehouse
from tests.made_up_tables import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_TABLE_SETTINGS, make_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that treats every table as large, forcing each operator onto its distributed code path."""
    return make_session(spark, LARGE_TABLE_SETTINGS)


@pytest.fixture(params=["small", "large"])
def any_spark(request, spark, large_spark):
    return spark if request.param == "small" else large_spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    return write_empty_tables(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    training_settings = BoostingSettings(n_trees=2, max_depth=2)
    return Warehouse(
        spark,
        replace(
            load_settings(),
            warehouse=str(tmp_path / "warehouse"),
            training=training_settings,
        ),
    )
