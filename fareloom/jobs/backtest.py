"""Backtest monthly retraining on historical data."""

from __future__ import annotations

import datetime as dt
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from fareloom.functions.schedule import last_monthly_run, timestamp_ntz_literal
from fareloom.jobs.holdout import (
    HOLDOUT_SCHEMA,
    Holdout,
    evaluate_holdouts,
    stored_training_rows,
)
from fareloom.models.boosting import FitSpec, fit_together
from fareloom.operators.features import filter_labelled
from fareloom.runtime import in_scratch_scope, create_local_dataframe, run_concurrently
from fareloom.schemas import FEATURES, LABEL, PICKUP_TIME
from fareloom.sources.warehouse import Warehouse

# Number of months trained in shared passes before saving. Also limits the work lost if the job is interrupted.
MONTHS_PER_FIT = 12


@in_scratch_scope
def backtest_monthly_retraining(
    rows: DataFrame, warehouse: Warehouse, min_train: int = 1_000, min_test: int = 100
) -> DataFrame:
    """For each past first-Monday run, train on all earlier pickups and evaluate on pickups until the next run.

    Each month is saved as a run named after its date, so a restart skips completed months.
    """
    period = last_monthly_run(PICKUP_TIME).alias("period")
    labelled_df = stored_training_rows(
        filter_labelled(rows).where(isnotnull(PICKUP_TIME)), period
    )
    run_times = _get_eligible_run_times(labelled_df, min_train, min_test)
    saved_ids = set(warehouse.runs.run_ids())
    for pending_times in batched(
        [time for time in run_times if _make_run_id(time) not in saved_ids],
        MONTHS_PER_FIT,
    ):
        _fit_and_save(labelled_df, pending_times, warehouse)
    metrics = warehouse.runs.metrics([_make_run_id(time) for time in run_times])
    results = [
        (time, *Holdout.from_metrics(metrics[_make_run_id(time)])) for time in run_times
    ]
    return create_local_dataframe(
        warehouse.spark, results, f"trained_at timestamp_ntz, {HOLDOUT_SCHEMA}"
    )


def _make_run_id(run_time: dt.datetime) -> str:
    return f"backtest-{run_time.date()}"


def _get_eligible_run_times(
    df: DataFrame, min_train: int, min_test: int
) -> list[dt.datetime]:
    """Return the run times with enough training and test rows. Collects one count per month to the driver."""
    run_times, n_train = [], 0
    for month in df.groupBy("period").count().toArrow().sort_by("period").to_pylist():
        if n_train >= min_train and month["count"] >= min_test:
            run_times.append(month["period"])
        n_train += month["count"]
    return run_times


def _fit_and_save(
    df: DataFrame, run_times: tuple[dt.datetime, ...], warehouse: Warehouse
) -> None:
    specs = [
        FitSpec(
            warehouse.settings.training,
            train=col("period") < timestamp_ntz_literal(time),
        )
        for time in run_times
    ]
    fit_results = fit_together(df, FEATURES, LABEL, specs)
    holdouts = evaluate_holdouts(
        df,
        fit_results,
        [col("period") == timestamp_ntz_literal(time) for time in run_times],
    )
    save_tasks = [
        partial(
            warehouse.runs.save,
            _make_run_id(time),
            holdout.as_metrics(),
            fit_result.model(),
            df.schema,
        )
        for time, holdout, fit_result in zip(run_times, holdouts, fit_results)
    ]
    run_concurrently(warehouse.spark, *save_tasks)
