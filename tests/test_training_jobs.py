from __future__ import annotations

import datetime as dt
import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareloom.jobs import backtest, ingest, training
from fareloom.models.scoring import score
from fareloom.plans.common import RUN_TIME, load_trips_with_features
from fareloom.schemas import FEATURES, LABEL, PICKUP_TIME
from fareloom.sources.readers import read_table
from fareloom.sources.registry import CHALLENGER, CHAMPION
from fareloom.sources.runs import Run
from tests.support import as_pandas, assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def trips(spark, sample_dir):
    return load_trips_with_features(spark, sample_dir)


def stop(*arguments):
    raise InterruptedError


def test_interrupted_training_job_registers_nothing_and_can_be_retried(
    spark, awkward_dir, warehouse, monkeypatch
):
    trips, stored_df = (
        read_table(spark, awkward_dir, name) for name in ("trips", "stored_features")
    )
    ingest.import_tables(awkward_dir, warehouse)
    initial_registry = warehouse.registry.open()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "save_model", stop)
        training.train_fare_model(trips, warehouse, RUN_TIME)
    assert (warehouse.registry.open().versions, warehouse.runs.run_ids()) == (
        initial_registry.versions,
        [],
    )

    result = training.train_fare_model(trips, warehouse, RUN_TIME)
    registry = warehouse.registry.open()
    run = warehouse.runs.open(result.run_id)
    assert registry.resolve("fare_main", CHAMPION) == initial_registry.resolve(
        "fare_main", CHAMPION
    )
    assert registry.load("fare_main", CHALLENGER).trees == run.load_model()
    assert tuple(run.input_schema().names) == FEATURES
    assert (
        run.read_table("metrics")
        .where("metric = 'mean_absolute_error'")
        .first()
        .metric_value
        == result.mae
    )
    row_counts = [
        run.read_table(name).count()
        for name in ("input_example", "residual_histogram", "residual_qq")
    ]
    assert row_counts == [5, 50, result.n_test]
    assert (
        run.read_table("residual_scatter").agg(F.sum("n")).first()[0] == result.n_test
    )
    assert stored_df.exceptAll(warehouse.features()).isEmpty()
    keys = (
        load_trips_with_features(spark, awkward_dir)
        .select("trip_sk")
        .dropna()
        .union(stored_df.select("trip_sk"))
        .distinct()
    )
    assert_same_rows(warehouse.features().select("trip_sk"), keys)

    monkeypatch.setattr(training, "fit_trees", stop)
    assert training.train_fare_model(trips, warehouse, RUN_TIME) == result
    assert warehouse.registry.open().versions == registry.versions


def test_backtest_avoids_lookahead_and_skips_completed_months(
    trips, warehouse, sample_dir, monkeypatch
):
    backtest_df = backtest.backtest_monthly_retraining(trips, warehouse)
    pdf = as_pandas(backtest_df)
    cutoffs = [
        dt.datetime(2024, *day, 8, 37, 44) for day in ((2, 5), (3, 4), (4, 1), (5, 6))
    ]
    connection = connect_duckdb(sample_dir)
    count_query = (
        f"SELECT count(*) FROM trips WHERE isfinite({LABEL}) AND {PICKUP_TIME} < ?"
    )
    counts = [
        connection.execute(count_query, [cutoff]).fetchall()[0][0] for cutoff in cutoffs
    ]
    assert list(zip(pdf.trained_at, pdf.n_train, pdf.n_test))[-3:] == list(
        zip(cutoffs, counts, np.diff(counts))
    )
    assert (pdf.n_train >= 1_000).all() and (pdf.mae < pdf.baseline_mae).all()
    models = [
        warehouse.runs.open(run_id).load_model() for run_id in warehouse.runs.run_ids()
    ]
    assert [model.nodes[0].cover for model in models] == list(pdf.n_train)

    monkeypatch.setattr(backtest, "fit_together", stop)
    assert_same_rows(
        backtest.backtest_monthly_retraining(trips, warehouse), backtest_df
    )
    assert backtest.backtest_monthly_retraining(
        trips, warehouse, min_train=10**6
    ).isEmpty()
