"""The monthly training job, and the first deployment into an empty environment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from fareloom.functions.hashing import SEED
from fareloom.functions.trips import key_digest
from fareloom.jobs.holdout import Holdout
from fareloom.jobs.inference import score_new_feature_rows
from fareloom.jobs.ingest import add_missing_features, build_feature_table
from fareloom.jobs.reports import build_residual_tables, materialize_residuals
from fareloom.models.boosting import fit_trees
from fareloom.operators.features import input_example, filter_labelled
from fareloom.operators.lookup import FeatureLookup, look_up_features
from fareloom.operators.metrics import LOGGED_NAMES, error_metrics
from fareloom.operators.splits import SPLIT, is_test, split_exactly
from fareloom.runtime import in_scratch_scope, materialize, run_concurrently
from fareloom.schemas import FEATURES, KEY, KEY_PARTS, LABEL, PREDICTION
from fareloom.sources.runs import new_run_id, scheduled_run_id
from fareloom.sources.warehouse import Warehouse

# What the spine calls the parts of its key, some of which are also features to look up.
SPINE_PARTS = {part: f"key_{part}" for part in KEY_PARTS}


class TrainingOutcome(NamedTuple):
    """The registered version, its run, and its held-out errors beside those of predicting the mean fare."""

    version: str
    run_id: str
    n_train: int
    n_test: int
    r2: float | None
    mae: float
    mse: float
    rmse: float
    baseline_mae: float


OUTCOME_SCHEMA = """version string, run_id string, n_train long, n_test long,
                    r2 double, mae double, mse double, rmse double, baseline_mae double"""


def train_fare_model(
    trips: DataFrame, warehouse: Warehouse, run_time: dt.datetime, seed: int = SEED
) -> TrainingOutcome:
    """Train on a random 80% of the labelled trips, evaluate on the rest, and register the model as the challenger.

    Features come from the feature table, which first gains the keys it lacks. The run is published whole before
    the registry hears of it, so a stop at any point leaves no version that cannot be loaded. A run is named after
    its model and run time, so starting it again trains and registers no second version.
    """
    run_id = scheduled_run_id("train", warehouse.settings.model_name, run_time)
    _train_if_missing(
        trips,
        warehouse,
        run_id,
        partial(add_missing_features, trips, warehouse, new_run_id()),
        seed,
    )
    return _register_challenger(warehouse, run_id, run_time)


def deploy_first_model(
    trips: DataFrame, warehouse: Warehouse, run_time: dt.datetime, seed: int = SEED
) -> TrainingOutcome:
    """Build the feature table, train the first challenger and champion, and score every stored trip with the latter."""
    run_id = scheduled_run_id("deploy", warehouse.settings.model_name, run_time)
    _train_if_missing(
        trips, warehouse, run_id, partial(build_feature_table, trips, warehouse), seed
    )
    outcome = _register_challenger(warehouse, run_id, run_time)
    score_new_feature_rows(
        warehouse.features(), warehouse.registry.open(), warehouse, run_time
    )
    return outcome


@in_scratch_scope
def _train_if_missing(
    trips: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    provide_features: Callable[[], None],
    seed: int,
) -> None:
    if not warehouse.runs.open(run_id).folder.exists():
        _, spine = run_concurrently(
            warehouse.spark, provide_features, partial(_split_spine, trips, seed)
        )
        _train(spine, warehouse, run_id)


def _register_challenger(
    warehouse: Warehouse, run_id: str, run_time: dt.datetime
) -> TrainingOutcome:
    runs = warehouse.runs
    model, metrics = run_concurrently(
        warehouse.spark, runs.open(run_id).load_model, partial(runs.metrics, [run_id])
    )
    version = warehouse.registry.register(
        warehouse.settings.model_name, run_id, model, run_time
    )
    return TrainingOutcome(
        version, run_id, **Holdout.from_metrics(metrics[run_id])._asdict()
    )


def _split_spine(trips: DataFrame, seed: int) -> DataFrame:
    """Key parts, label and side of every labelled trip. The parts stand in for the key, which is four times as wide."""
    return (
        split_exactly(filter_labelled(trips), seed=seed)
        .select(*KEY_PARTS, LABEL, SPLIT)
        .withColumnsRenamed(SPINE_PARTS)
    )


def _train(spine: DataFrame, warehouse: Warehouse, run_id: str) -> None:
    by_key = FeatureLookup(
        warehouse.features(), [KEY], digests={KEY: key_digest(*SPINE_PARTS.values())}
    )
    training_set = materialize(
        look_up_features(spine, [by_key]).drop(*SPINE_PARTS.values())
    )
    train = training_set.where(~is_test())
    fitted = fit_trees(train, FEATURES, LABEL, warehouse.settings.training)
    model = fitted.model()

    held_out = materialize_residuals(training_set.where(is_test()), model, run_id)
    baseline = avg(F.abs(col(LABEL) - fitted.base)).alias("baseline_mae")
    errors = held_out.agg(
        *error_metrics(LABEL, PREDICTION, "n", *LOGGED_NAMES), baseline
    ).first()
    holdout = Holdout(
        fitted.n_rows,
        errors.n,
        errors.baseline_mae,
        errors.mae,
        errors.mse,
        errors.rmse,
        errors.r2,
    )
    example = input_example(train.select(*FEATURES), [xxhash64(*FEATURES)])
    tables = {**build_residual_tables(held_out), "input_example": example}
    with warehouse.runs.record(run_id) as run:
        run_concurrently(
            warehouse.spark,
            *[partial(run.write_table, name, rows) for name, rows in tables.items()],
            partial(run.log_metrics, holdout.as_metrics()),
            partial(run.save_model, model, train.schema),
        )
