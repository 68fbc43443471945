from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest

from fareloom.models.boosting import BoostingSettings, fit_trees
from fareloom.models.histograms import BinnedDataset
from fareloom.operators.ordering import with_rank
from fareloom.runtime import (
    CHECKPOINT_DIR_KEY,
    get_checkpoint_folder,
    estimate_input_bytes,
    is_broadcastable,
    materialize,
    materialize_result,
    session_settings,
    run_concurrently,
)
from fareloom.sources import warehouse as warehouses
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    make_session,
)


def test_materialize_writes_stable_rows_to_checkpoint_dir(spark):
    df = materialize(spark.range(20).selectExpr("uuid() AS random"))
    assert all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in df.inputFiles())
    assert_same_rows(df, collect_rows(df))


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_folder(cluster)


def test_is_broadcastable_checks_input_size(spark):
    assert is_broadcastable(spark.range(1_000))
    assert not is_broadcastable(spark.range(10**9).groupBy("id").count())


@pytest.mark.parametrize(
    ("n_rows", "value"),
    [(400_000, "1"), (400, "repeat('x', 10000)")],
    ids=["many", "wide"],
)
def test_large_highly_compressed_input_is_not_broadcastable(spark, n_rows, value):
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    df = materialize(session.range(0, n_rows, 1, 1).selectExpr(f"{value} AS v"))
    assert estimate_input_bytes(df) < 100_000 and not is_broadcastable(df)
    assert "_slice" in get_physical_plan(with_rank(df, [], ["v"]))


def test_materialize_result_cleans_up_intermediate_checkpoints(spark):
    def build_union():
        first_df, second_df = run_concurrently(
            spark, *[lambda: materialize(spark.range(2))] * 2
        )
        return first_df.union(second_df)

    existing_checkpoints = set(get_checkpoint_folder(spark).names())
    assert_same_rows(materialize_result(spark, build_union), [(0,), (1,)] * 2)
    assert len(set(get_checkpoint_folder(spark).names()) - existing_checkpoints) == 1


def test_cluster_rejects_warehouse_on_local_disk(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouses, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="its own disk"):
        warehouses.Warehouse(
            spark, replace(warehouse.settings, warehouse="warehouse/production")
        )
    assert warehouses.Warehouse(
        spark, replace(warehouse.settings, warehouse=warehouse.folder.uri)
    )


def test_session_settings_are_restored_on_error(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    unset_key = "fareloom.test"
    with pytest.raises(InterruptedError), session_settings(
        spark, {partitions_key: "3", unset_key: "x"}
    ):
        assert (spark.conf.get(partitions_key), spark.conf.get(unset_key)) == ("3", "x")
        raise InterruptedError
    assert (spark.conf.get(partitions_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_fit_trees_recovers_from_cache_eviction(spark, monkeypatch):
    def evict_and_compute_totals(binned, probes, original_totals=BinnedDataset.totals):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_totals(binned, probes)

    df = spark.range(500).selectExpr("id % 17 AS x", "double(id % 17 * id % 5) AS y")
    expected_model = fit_trees(df, ["x"], "y", BoostingSettings(2, 2)).model()
    monkeypatch.setattr(BinnedDataset, "totals", evict_and_compute_totals)
    assert_same_rows(
        fit_trees(df, ["x"], "y", BoostingSettings(2, 2)).model().nodes,
        expected_model.nodes,
    )
