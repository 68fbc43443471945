"""Tests for the output of the ingest and scoring jobs, including interrupted runs and reruns."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fareloom.functions.schedule import next_weekly_run, timestamp_ntz_literal
from fareloom.jobs import inference, ingest, reports
from fareloom.jobs.promotion import promote_challengers
from fareloom.models.custom import PREDICTOR_FILE
from fareloom.models.scoring import score
from fareloom.models.tariff import TARIFF_INPUTS
from fareloom.operators.monitoring import feature_ranges
from fareloom.plans import explanation, prediction_log
from fareloom.plans.common import RUN_TIME, load_trips_with_features, build_tariff_model
from fareloom.schemas import FEATURES
from fareloom.sources.readers import read_table
from fareloom.sources.registry import CHALLENGER, CHAMPION, ModelRegistry
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture(scope="module")
def registry(spark, awkward_dir):
    return ModelRegistry.from_tables(spark, awkward_dir)


def test_load_trips_is_idempotent(table, warehouse):
    ingest.load_trips(table("trips"), warehouse)
    ingest.load_trips(table("trips"), warehouse)
    quarantined_df = warehouse.quarantine("unusable_trips").read()
    assert_same_rows(
        warehouse.table("usable_trips").read().union(quarantined_df.drop("status")),
        table("trips"),
    )
    assert_same_rows(
        quarantined_df.select("status").distinct(), [("no_key",), ("no_label",)]
    )


def test_refresh_with_same_trips_leaves_features_unchanged(table, warehouse):
    ingest.build_feature_table(table("trips"), warehouse)
    initial_df = warehouse.features()
    ingest.refresh_feature_table(table("trips").repartition(3), warehouse)
    assert_same_rows(
        warehouse.feature_table.read(),
        initial_df.withColumn("merge_action", lit("unchanged")),
    )
    null_key_df = table("trips").where(
        "pickup_zip IS NULL OR dropoff_zip IS NULL OR tpep_pickup_datetime IS NULL"
    )
    assert_same_rows(warehouse.quarantine("keyless_trips").read(), null_key_df)


def test_mock_trips_are_sampled_from_feature_table_and_scored(
    spark, awkward_dir, table, registry
):
    champion = registry.load("fare_main", CHAMPION)
    stored_features = table("stored_features").toArrow().to_pydict()
    logged_rows = (
        prediction_log.mock_inference_job(spark, awkward_dir).toArrow().to_pylist()
    )
    assert len(logged_rows) == len(stored_features["trip_sk"])
    for row in logged_rows:
        assert all(row[name] in stored_features[name] for name in FEATURES)
        assert row["predicted_fare"] == pytest.approx(
            brute_force.predict(champion.trees, row)
        )
        assert (row["prediction_timestamp"], row["model_run_id"]) == (
            RUN_TIME,
            champion.version.run_id,
        )


def test_weekly_job_logs_challenger_uri_on_fallback(table, registry, warehouse):
    champion_run_id = registry.resolve("fare_main", CHAMPION).run_id
    incomplete_registry = ModelRegistry(
        registry.versions, registry.nodes.where(col("run_id") != champion_run_id)
    )
    with pytest.warns(UserWarning, match="has no usable trees"):
        inference.score_mock_trips(
            table("stored_features"), incomplete_registry, warehouse, RUN_TIME
        )
    assert_same_rows(
        warehouse.prediction_log.read().select("model_uri"),
        [("models:/fare_main@challenger",)] * 2,
    )


def test_mock_trip_int32_overflow_fails_job_and_logs_nothing(
    table, registry, warehouse
):
    overflow_df = table("stored_features").withColumn("trip_duration", lit(2**31))
    with pytest.raises(PySparkException, match="trip_duration does not fit"):
        inference.score_mock_trips(overflow_df, registry, warehouse, RUN_TIME)
    assert not warehouse.prediction_log.exists()


def test_requests_are_logged_or_quarantined_exactly_once_and_history_is_preserved(
    table, registry, warehouse
):
    warehouse.prediction_log.replace(table("prediction_log"))
    for _ in range(2):
        inference.score_requests(
            table("scoring_requests"), registry, warehouse, RUN_TIME
        )
    log_df = warehouse.prediction_log.read()
    quarantined_df = warehouse.quarantine("oversized_requests").read()
    assert_same_rows(
        log_df.where("request_id IS NULL").drop("request_id"), table("prediction_log")
    )
    processed_ids_df = (
        log_df.select("request_id").dropna().union(quarantined_df.select("request_id"))
    )
    assert_same_rows(
        processed_ids_df, table("scoring_requests").select("request_id").distinct()
    )
    assert quarantined_df.where("request_id = -4").first().offending_features == [
        "dropoff_zip"
    ]


def test_incremental_scoring_skips_already_scored_keys(table, registry, warehouse):
    features_df = table("stored_features")
    inference.score_mock_trips(features_df, registry, warehouse, RUN_TIME)
    first_run_df = inference.score_new_feature_rows(
        features_df, registry, warehouse, RUN_TIME
    )
    second_run_df = inference.score_new_feature_rows(
        features_df, registry, warehouse, RUN_TIME + dt.timedelta(days=7)
    )
    assert (first_run_df.count(), second_run_df.count()) == (features_df.count(), 0)


def test_stored_duration_exceeding_int32_is_scored_and_logged_unchanged(
    table, registry, warehouse
):
    warehouse.prediction_log.replace(table("prediction_log"))
    overflow_df = (
        table("stored_features")
        .where("trip_sk = ''")
        .withColumn("trip_duration", lit(2**40))
    )
    (logged_row,) = inference.score_new_feature_rows(
        overflow_df, registry, warehouse, RUN_TIME
    ).collect()
    champion = registry.load("fare_main", CHAMPION).trees
    assert logged_row.predicted_fare == pytest.approx(
        brute_force.predict(champion, overflow_df.first())
    )
    assert logged_row.trip_duration == 2**40
    inference.score_mock_trips(table("stored_features"), registry, warehouse, RUN_TIME)
    history_df = warehouse.prediction_log.read().where(
        col("prediction_timestamp") != timestamp_ntz_literal(RUN_TIME)
    )
    assert_same_rows(
        history_df.select(*table("prediction_log").columns), table("prediction_log")
    )


@pytest.mark.parametrize("last_week", ["week-2024-04-22", "week-2024-06-03"])
def test_interrupted_backfill_resumes_without_gaps_or_duplicates(
    table, registry, warehouse, last_week
):
    def interrupt_at_last_week(batch_name: str) -> None:
        committed_batches.append(batch_name)
        if batch_name == last_week:
            raise InterruptedError

    requests_df = table("scoring_requests")
    log = warehouse.prediction_log
    committed_batches = []
    with pytest.raises(InterruptedError):
        inference.backfill_weeks(
            requests_df, registry, warehouse, interrupt_at_last_week
        )
    assert committed_batches == [batch.name for batch in log.batches()]
    resumed_batches = inference.backfill_weeks(requests_df, registry, warehouse)
    assert (
        committed_batches[:-1] + resumed_batches
        == [batch.name for batch in log.batches()]
        == sorted({*committed_batches, *resumed_batches})
    )
    assert_same_rows(
        log.read().select("request_id"), requests_df.select("request_id").distinct()
    )

    files_before_rerun = sorted(Path(log.folder.path).rglob("*"))
    assert inference.backfill_weeks(requests_df, registry, warehouse) == []
    assert sorted(Path(log.folder.path).rglob("*")) == files_before_rerun


def test_late_arriving_requests_are_scored_once_with_scheduled_run_time(
    table, registry, warehouse
):
    requests_df = table("scoring_requests")
    log = warehouse.prediction_log
    cutoff = dt.datetime(2024, 5, 1)
    inference.backfill_weeks(
        requests_df.where("request_id % 2 = 0"), registry, warehouse, until=cutoff
    )
    assert log.read().agg(F.max("prediction_timestamp")).first()[0] == dt.datetime(
        2024, 4, 29, 8, 37, 44
    )
    for incoming_df in (requests_df.where("request_id % 3 = 0"), requests_df):
        assert inference.backfill_weeks(incoming_df, registry, warehouse)
    expected_df = requests_df.select(
        "request_id", next_weekly_run("requested_at")
    ).distinct()
    assert_same_rows(
        log.read().select("request_id", "prediction_timestamp"), expected_df
    )
    assert inference.backfill_weeks(requests_df, registry, warehouse) == []


def test_compaction_of_stale_snapshot_fails_and_preserves_concurrent_appends(
    table, warehouse
):
    log = warehouse.prediction_log
    predictions_df = table("prediction_log")
    log.append(predictions_df, "history")
    stale_df = log.read()
    log.append(
        predictions_df.limit(100).withColumn("model_uri", lit("late")), "other job"
    )
    with pytest.raises(FileExistsError):
        inference.compact_log(stale_df, log)
    assert log.read().where("model_uri = 'late'").count() == 100


def test_custom_champion_is_persisted_and_falls_back_to_challenger_when_corrupt(
    awkward_dir, table, warehouse
):
    ingest.import_tables(awkward_dir, warehouse)
    registry_before = warehouse.registry.open()
    features_df = table("stored_features")
    for _ in range(2):
        version = warehouse.registry.register_predictor(
            "fare_main", "rule", build_tariff_model(), features_df, RUN_TIME, CHAMPION
        )
    registry_after = warehouse.registry.open()
    run = registry_after.predictors.open("rule")
    assert (version, len(registry_after.versions)) == (
        "17",
        len(registry_before.versions) + 1,
    )
    assert registry_after.resolve("fare_main", CHALLENGER) == registry_before.resolve(
        "fare_main", CHALLENGER
    )
    assert (
        tuple(run.input_schema().names) == TARIFF_INPUTS
        and run.read_table("input_example").count() == 5
    )
    logged_df = inference.score_all_feature_rows(warehouse, RUN_TIME).where(
        "model_run_id = 'rule' AND model_version = '17'"
    )
    prediction_columns = ["trip_sk", "predicted_fare"]
    assert_same_rows(
        logged_df.select(*prediction_columns),
        score(features_df, build_tariff_model()).select(*prediction_columns),
    )

    # Deliberately corrupt the pickled predictor to trigger the fallback.
    Path(run.folder.path, PREDICTOR_FILE).write_bytes(b"not a pickle")
    with pytest.warns(UserWarning, match="scoring with its challenger"):
        logged_df = inference.score_all_feature_rows(
            warehouse, RUN_TIME + dt.timedelta(days=7)
        )
    assert_same_rows(
        logged_df.select("model_uri").distinct(), [("models:/fare_main@challenger",)]
    )


def test_promotion_rerun_promotes_nothing_and_both_runs_are_logged(
    spark, sample_dir, warehouse
):
    ingest.import_tables(sample_dir, warehouse)
    trips_df = load_trips_with_features(spark, sample_dir)
    first_run, second_run = (
        promote_challengers(
            trips_df, warehouse, RUN_TIME + dt.timedelta(days)
        ).collect()
        for days in (0, 1)
    )
    registry = warehouse.registry.open()
    promoted_rows = [row for row in first_run if row.promoted]
    assert promoted_rows and not any(row.promoted for row in second_run)
    for row in promoted_rows:
        assert registry.load_for_scoring(row.model_name).version == registry.resolve(
            row.model_name, CHALLENGER
        )
    assert warehouse.table("promotions").read().count() == 2 * len(first_run)


def test_in_place_compaction_is_idempotent(table, warehouse):
    log = warehouse.prediction_log
    first_summary = collect_rows(inference.compact_log(table("prediction_log"), log))
    partition_dirs = {
        path.name for path in Path(log.folder.path).glob("*/prediction_date=*")
    }
    assert partition_dirs == {f"prediction_date={date}" for date, *_ in first_summary}
    assert log.read().columns == table("prediction_log").columns
    expected_summary = [
        (date, uri, n_after, n_after, *rest)
        for date, uri, _, n_after, *rest in first_summary
    ]
    assert_same_rows(inference.compact_log(log.read(), log), expected_summary)


def test_explanation_report_stores_attributions_for_both_models(
    table, registry, warehouse
):
    reports.report_explanations(table("stored_features"), registry, warehouse)
    attributions_df = warehouse.table("attributions").read()
    assert attributions_df.columns == [
        "model",
        "trip_sk",
        "feature",
        "feature_value",
        "shap_value",
        "base_value",
    ]
    assert (
        attributions_df.count() == 2 * len(FEATURES) * table("stored_features").count()
    )


def test_stored_waterfall_end_values_match_predictions(
    spark, awkward_dir, table, registry, warehouse
):
    features_df = table("stored_features")
    beeswarm_df = reports.report_explanation_plots(
        features_df, load_trips_with_features(spark, awkward_dir), registry, warehouse
    )
    assert warehouse.table(
        "explanation_plots/clustered_bars"
    ).read().count() == 2 * len(FEATURES)
    assert_same_rows(
        warehouse.table("explanation_plots/feature_ranges").read(),
        feature_ranges(features_df, FEATURES),
    )
    assert (
        beeswarm_df.agg(F.sum("n")).first()[0]
        == 2 * len(FEATURES) * features_df.count()
    )
    last_steps_df = (
        warehouse.table("explanation_plots/waterfall")
        .read()
        .where("model = 'champion' AND step_no = 8")
    )
    scored_df = score(features_df, registry.load("fare_main", CHAMPION).trees)
    assert_same_rows(
        last_steps_df.select("instance_id", "end_value"),
        scored_df.select("trip_sk", "predicted_fare"),
    )


def test_plots_query_includes_all_attributions_in_beeswarm(spark, sample_dir):
    counts_df = (
        explanation.explanation_plots_job(spark, sample_dir)
        .groupBy("model", "feature")
        .sum("n")
    )
    n_keys = read_table(spark, sample_dir, "stored_features").count()
    assert_same_rows(
        counts_df,
        [
            (alias, name, n_keys)
            for alias in (CHAMPION, CHALLENGER)
            for name in FEATURES
        ],
    )
