from __future__ import annotations

import shutil
import warnings

import pytest

from fareloom.cli import main
from fareloom.models.boosting import BoostingSettings
from fareloom.settings import load_settings
from fareloom.sources.catalog import scratch_database
from fareloom.sources.readers import table_path
from fareloom.sources.warehouse import Warehouse

SETTINGS_TEMPLATE = """
trips = "{root}/trips"
scoring_requests = "{root}/scoring_requests"
warehouse = "{root}/warehouse"
feature_table = "features"
prediction_log = "log"
model_name = "{name}"

[training]
n_trees = 1
max_depth = 2
"""


def write_settings(folder, environment: str) -> None:
    (folder / f"{environment}.toml").write_text(
        SETTINGS_TEMPLATE.format(root=folder, name=environment)
    )


def test_load_settings_prefers_development_and_warns_on_production_fallback(tmp_path):
    write_settings(tmp_path, "production")
    with pytest.warns(UserWarning, match="no development settings"):
        assert load_settings(tmp_path).model_name == "production"
    write_settings(tmp_path, "development")
    with warnings.catch_warnings(action="error"):
        settings = load_settings(tmp_path)
    assert (settings.model_name, settings.training) == (
        "development",
        BoostingSettings(n_trees=1, max_depth=2),
    )


def test_load_settings_rejects_missing_keys(tmp_path):
    (tmp_path / "development.toml").write_text('trips = "t"')
    with pytest.raises(ValueError, match="missing setting.*model_name"):
        load_settings(tmp_path)


def test_cli_model_lifecycle(spark, sample_dir, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        main([*args, "--settings", str(tmp_path), "--model-name", "fare"])
        return capsys.readouterr().out

    write_settings(tmp_path, "development")
    for name in ("trips", "scoring_requests"):
        (tmp_path / name).mkdir()
        shutil.copy(table_path(sample_dir, name), tmp_path / name)
    warehouse = Warehouse(spark, load_settings(tmp_path))

    assert "version='1'" in run_cli("deploy")
    run_cli("continue-champion")
    assert "version 3 of fare is the champion" in run_cli("promote")
    assert (
        run_cli("score-mock", "--run-time", "2024-06-03 08:37:44").count(
            "2024-06-03 08:37:44"
        )
        == 2
    )
    assert "models:/fare@champion" in run_cli("score-requests")
    run_cli("compact-log")
    run_cli("follow-log")
    assert warehouse.latest_predictions.read().count() == warehouse.features().count()
    assert "trip_distance" in run_cli(
        "query", "feature_ranges", "--data-dir", sample_dir
    )


def test_batch_and_streaming_jobs_share_catalog_tables(spark, sample_dir, tmp_path):
    write_settings(tmp_path, "development")
    for name in ("trips", "scoring_requests"):
        (tmp_path / name).mkdir()
        shutil.copy(table_path(sample_dir, name), tmp_path / name)
    with scratch_database(spark) as database:
        features = f"{database}.features"
        log = f"{database}.log"
        for (
            job
        ) in "deploy follow-trips train promote-if-better score-all-keys backfill compact-log".split():
            main(
                [
                    job,
                    "--settings",
                    str(tmp_path),
                    "--feature-table",
                    features,
                    "--prediction-log",
                    log,
                ]
            )
        n_rows, n_keys = spark.sql(
            f"SELECT count(*), count(DISTINCT trip_sk) FROM {features}"
        ).first()
        n_requests = (
            spark.read.parquet(str(tmp_path / "scoring_requests"))
            .select("request_id")
            .distinct()
            .count()
        )
        assert n_rows == n_keys > 0
        assert spark.sql(
            f"SELECT count(trip_sk), count(request_id) FROM {log}"
        ).first() == (2 * n_keys, n_requests)
