"""Batch scoring jobs and prediction log maintenance.

Each job scores with the champion, falls back to the challenger if it cannot be loaded, and records the model used.
Batches are named by job and run time, which makes reruns idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, inline, lit, struct, when

from fareloom.functions.schedule import next_weekly_run, timestamp_ntz_literal
from fareloom.models.scoring import build_prediction_column, score
from fareloom.operators.conform import (
    conform,
    downcast_integers,
    require_columns,
    select_inputs,
)
from fareloom.operators.predictions import (
    summarize_compaction,
    filter_unscored,
    prediction_date,
    with_lineage,
    deduplicate_log,
)
from fareloom.operators.resample import resample_columns
from fareloom.runtime import materialize, scratch_scope, run_concurrently
from fareloom.schemas import KEY, LINEAGE_COLUMNS, PREDICTION
from fareloom.sources.registry import AliasedModel, ModelRegistry
from fareloom.sources.tables import Table
from fareloom.sources.warehouse import Warehouse


def score_with_metadata(
    df: DataFrame, model: AliasedModel, run_time: Column
) -> DataFrame:
    """Score rows and add the prediction log's lineage columns: run time, model URI and model run id."""
    return with_lineage(
        score(df, model.model), run_time, model.uri, model.version.run_id
    )


def score_mock_trips(
    features: DataFrame,
    registry: ModelRegistry,
    warehouse: Warehouse,
    run_time: dt.datetime,
    n_trips: int = 2,
) -> DataFrame:
    """Log and return predictions for mock trips built by sampling each model input from the feature table.

    Sampling is seeded by the run time, so trips differ each week but are reproducible on a rerun.
    """
    model = registry.load_for_scoring(warehouse.settings.model_name)
    batch = _make_batch_name("mock", run_time)
    input_cols = model.features
    mock_trips = resample_columns(
        select_inputs(features, input_cols), n_trips, seed=batch
    ).drop("row_no")
    scored_df = score_with_metadata(
        downcast_integers(mock_trips, input_cols),
        model,
        timestamp_ntz_literal(run_time),
    )
    return _log_batch(scored_df, warehouse.prediction_log, batch)


def score_requests(
    requests: DataFrame,
    registry: ModelRegistry,
    warehouse: Warehouse,
    run_time: dt.datetime,
) -> DataFrame:
    """Log and return one prediction per distinct request. Requests with an out-of-range integer are quarantined."""
    model = registry.load_for_scoring(warehouse.settings.model_name)
    batch = _make_batch_name("requests", run_time)
    valid_df, rejected_df = conform(requests, model.features, ["request_id"])
    scored_df = score_with_metadata(
        valid_df.distinct(), model, timestamp_ntz_literal(run_time)
    )
    _, logged_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine("oversized_requests").append(
            rejected_df.distinct(), batch
        ),
        lambda: _log_batch(scored_df, warehouse.prediction_log, batch),
    )
    return logged_df


def score_new_feature_rows(
    features: DataFrame,
    registry: ModelRegistry,
    warehouse: Warehouse,
    run_time: dt.datetime,
) -> DataFrame:
    """Log and return predictions for feature rows that have not been scored yet.

    Every row is scored and logged with its stored feature values; the log's integer columns are widened if needed.
    """
    log = warehouse.prediction_log
    if log.exists() and KEY in (logged_df := log.read()).columns:
        features = filter_unscored(features, logged_df)
    return _score_and_log_features(features, registry, warehouse, run_time, "features")


def score_all_feature_rows(
    warehouse: Warehouse, run_time: dt.datetime, registry: ModelRegistry | None = None
) -> DataFrame:
    """Log and return predictions for the entire feature table, including previously scored rows.

    The warehouse settings specify the tables and the model, which may be a tree ensemble or a custom predictor. The
    model is loaded from `registry`, which defaults to the warehouse's registry.
    """
    return _score_and_log_features(
        warehouse.features(),
        registry or warehouse.registry.open(),
        warehouse,
        run_time,
        "all-keys",
    )


def score_with_all_models(
    features: DataFrame, registry: ModelRegistry, run_time: dt.datetime
) -> DataFrame:
    """Return one prediction with lineage per key and usable registered model, scanning the features once."""
    models = registry.load_all_for_scoring()
    require_columns(features, [name for model in models for name in model.features])
    predictions = {
        f"fare_{index}": build_prediction_column(model.model)
        for index, model in enumerate(models)
    }
    structs = []
    for model, prediction_col in zip(models, predictions):
        metadata = (
            model.version.model_name,
            model.version.version,
            model.uri,
            model.version.run_id,
        )
        structs.append(
            struct(*map(lit, metadata), col(prediction_col).alias(PREDICTION))
        )
    fields = f"model_name string, version string, model_uri string, model_run_id string, {PREDICTION} double"
    exploded = inline(array(*structs).cast(f"array<struct<{fields}>>"))
    scored_df = features.withColumns(predictions).select(
        KEY, timestamp_ntz_literal(run_time).alias("prediction_timestamp"), exploded
    )
    return scored_df.select("model_name", KEY, "version", PREDICTION, *LINEAGE_COLUMNS)


def backfill_weeks(
    requests: DataFrame,
    registry: ModelRegistry,
    warehouse: Warehouse,
    announce: Callable[[str], None] | None = None,
    until: dt.datetime | None = None,
) -> list[str]:
    """Backfill the Monday runs scheduled at or before `until` (all by default) and return the batch names.

    Requests missing from the log are scored in a single pass, using their scheduled run time, and logged as one batch
    per week, oldest first. Late-arriving requests for an already logged week go into an additional batch.
    `announce` is called with each batch name once the batch is readable and before its completion marker is written.
    If the job is interrupted before writing the marker, a rerun repeats the callback without logging the batch again.
    """
    log = warehouse.prediction_log
    completed_batches = []
    marker_dir = log.folder / "_finished_weeks"
    logged_batches = log.appended_names("week-*")

    def finalize_batches(names: Iterable[str]) -> None:
        for name in names:
            if announce:
                announce(name)
            marker_dir.write_file(name, b"")
            completed_batches.append(name)

    finalize_batches(sorted(set(logged_batches) - set(marker_dir.names("week-*"))))
    pending_df = requests.distinct().withColumn(
        "prediction_timestamp", next_weekly_run("requested_at")
    )
    if until:
        pending_df = pending_df.where(
            col("prediction_timestamp") <= timestamp_ntz_literal(until)
        )
    if log.exists() and "request_id" in (logged_df := log.read()).columns:
        pending_df = pending_df.join(
            logged_df.select("request_id").dropna().distinct(),
            "request_id",
            "left_anti",
        )
    with scratch_scope(warehouse.spark):
        if not (pending_df := materialize(pending_df)).isEmpty():
            model = registry.load_for_scoring(warehouse.settings.model_name)
            scored_df = score_with_metadata(
                pending_df, model, col("prediction_timestamp")
            )
            week = expr("'week-' || date(prediction_timestamp)")
            batch = when(
                week.isin(logged_batches), concat(week, lit(f"-late-{log.version()}"))
            ).otherwise(week)
            finalize_batches(
                log.append_each(
                    scored_df.select("request_id", PREDICTION, *LINEAGE_COLUMNS), batch
                )
            )
    return completed_batches


def compact_log(log_df: DataFrame, target: Table) -> DataFrame:
    """Deduplicate retried rows, write the log to `target` partitioned by prediction date, and return a summary.

    `target` may be the source table of `log_df`; if rows were appended after the read, this raises `FileExistsError`
    without losing data. Rebalancing splits large partitions across several files and coalesces small ones.
    """
    if KEY not in log_df.columns:
        log_df = log_df.withColumn(KEY, lit(None).cast("string"))
    deduplicated_df = deduplicate_log(log_df).withColumn("_date", prediction_date())
    compacted_df = deduplicated_df.hint("rebalance", "_date").drop("_date")
    target.replace(compacted_df, folders_by={"prediction_date": prediction_date()})
    return summarize_compaction(log_df, target.read())


def _score_and_log_features(
    features: DataFrame,
    registry: ModelRegistry,
    warehouse: Warehouse,
    run_time: dt.datetime,
    job_name: str,
) -> DataFrame:
    model = registry.load_for_scoring(warehouse.settings.model_name)
    scored_df = score_with_metadata(
        select_inputs(features, model.features, [KEY]),
        model,
        timestamp_ntz_literal(run_time),
    )
    versioned_df = scored_df.withColumn("model_version", lit(model.version.version))
    return _log_batch(
        versioned_df, warehouse.prediction_log, _make_batch_name(job_name, run_time)
    )


def _make_batch_name(job_name: str, run_time: dt.datetime) -> str:
    return f"{job_name}-{run_time:%Y%m%dT%H%M%S.%f}"


def _log_batch(scored_df: DataFrame, log: Table, batch: str) -> DataFrame:
    log.append(scored_df, batch)
    return log.read_batch(batch)
