"""Test that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from fareloom.operators.features import with_features
from fareloom.plans import plain_sql
from fareloom.plans.common import load_champion
from fareloom.runtime import materialize
from fareloom.schemas import SCHEMAS_BY_TABLE
from fareloom.sources.readers import read_table, table_path
from fareloom.sources.tables import Table
from fareloom.streaming import features, quality, scoring
from fareloom.streaming.inputs import read_stream
from fareloom.streaming.outputs import run_streams, write_to
from fareloom.streaming.replay import replay_tables
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    make_session,
)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job over two input batches, forcing a restart between the first batch's write and its commit."""

    def write_input_batch(names: list[str], batch_index: int) -> None:
        for name in names:
            (tmp_path / name).mkdir(exist_ok=True)
            reversed_table = pq.read_table(table_path(awkward_dir, name))[::-1]
            pq.write_table(
                reversed_table[batch_index::2],
                tmp_path / name / f"delivery-{batch_index}.parquet",
            )

    def append_and_fail(table, df, name, original_append=Table.append):
        original_append(table, df, name)
        raise InterruptedError("stopped for the test")

    def run(names: list[str], job) -> None:
        def process_available() -> None:
            streams = [
                read_stream(
                    spark,
                    str(tmp_path / name),
                    SCHEMAS_BY_TABLE[name],
                    files_per_batch=1,
                )
                for name in names
            ]
            run_streams(spark, job(*streams), state_partitions=2)

        write_input_batch(names, 0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(Table, "append", append_and_fail)
            process_available()
        write_input_batch(names, 1)
        process_available()

    return run


@pytest.fixture
def assert_matches(awkward_dir):
    def check(df, query_name: str) -> None:
        connection = connect_duckdb(awkward_dir)
        expected = connection.sql(plain_sql.load_statement(query_name))
        assert_same_rows(df.select(*expected.columns), expected.fetchall())

    return check


@pytest.fixture(scope="module")
def champion(spark, awkward_dir):
    return load_champion(spark, awkward_dir)


def test_request_scoring(
    spark, awkward_dir, warehouse, champion, run_with_a_stop, assert_matches
):
    run_with_a_stop(
        ["scoring_requests"],
        lambda df: [scoring.score_request_stream(df, champion, warehouse)],
    )
    log = warehouse.prediction_log.read()
    quarantined = warehouse.quarantine("oversized_requests").read()
    assert_matches(
        log.where("prediction_timestamp IS NOT NULL"), "stream_request_scoring"
    )
    requests = (
        read_table(spark, awkward_dir, "scoring_requests")
        .select("request_id")
        .distinct()
    )
    assert_same_rows(
        log.select("request_id").union(quarantined.select("request_id")), requests
    )


def test_lookup_scoring(
    spark, awkward_dir, warehouse, champion, run_with_a_stop, assert_matches
):
    features_df = read_table(spark, awkward_dir, "stored_features")
    run_with_a_stop(
        ["trips"],
        lambda trips: [
            scoring.score_trip_stream(trips, features_df, champion.trees, warehouse)
        ],
    )
    assert_matches(warehouse.scored_trips.read(), "stream_lookup_scoring")


def test_latest_predictions(warehouse, run_with_a_stop, assert_matches):
    run_with_a_stop(
        ["prediction_log"],
        lambda log: [scoring.serve_latest_predictions(log, warehouse)],
    )
    assert_matches(warehouse.latest_predictions.read(), "stream_latest_prediction")


def test_run_metrics(warehouse, run_with_a_stop, assert_matches):
    run_with_a_stop(
        ["eval_pairs"], lambda pairs: [quality.track_run_metrics(pairs, warehouse)]
    )
    assert_matches(warehouse.live_run_metrics.read(), "stream_run_metrics")


@pytest.mark.parametrize("salted", [False, True])
def test_prediction_label_join(
    spark, awkward_dir, warehouse, run_with_a_stop, assert_matches, monkeypatch, salted
):
    def build_writers(*streams):
        return [
            quality.match_predictions_to_fares(
                *streams, warehouse, history=next(histories, None)
            )
        ]

    monkeypatch.setattr(quality, "FARES_PER_SALT", 1)
    histories = iter([read_table(spark, awkward_dir, "trips")] * salted)
    run_with_a_stop(["prediction_log", "trips"], build_writers)
    assert_matches(warehouse.live_residuals.read(), "stream_prediction_label_join")


def test_daily_importance(warehouse, champion, run_with_a_stop, assert_matches):
    model = champion.trees
    run_with_a_stop(
        ["scoring_requests"],
        lambda df: [quality.track_daily_importance(df, model, warehouse)],
    )
    assert_matches(warehouse.daily_importance.read(), "stream_daily_importance")


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_emits_all_rows_across_multiple_batches(spark, folder, n_files):
    df = spark.range(0, 60, 1, n_files)
    source = str(Path(folder.path, "source"))
    sink = Table(folder / "copy")
    df.write.parquet(source)
    replay_tables(
        spark, {source: df.schema}, lambda stream: write_to(stream, sink, "copy")
    )
    assert len(sink.batches()) == 3
    assert_same_rows(sink.read(), df)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_preserves_partition_columns(spark, folder):
    df = spark.range(0, 30, 1, 1).selectExpr("int(id % 3) AS zone", "id")
    sink = Table(folder / "copy")
    df.write.partitionBy("zone").parquet((folder / "source").path)
    replay_tables(
        spark,
        {(folder / "source").path: df.schema},
        lambda stream: write_to(stream, sink, "copy"),
    )
    assert_same_rows(sink.read(), df)


def test_stream_failure_stops_concurrent_streams(spark, folder):
    df = spark.range(3)
    source = str(Path(folder.path, "source"))
    df.write.parquet(source)
    stream = read_stream(spark, source, df.schema)
    failing = stream.selectExpr("if(id < 0, id, raise_error('broken')) AS id")
    writers = [
        write_to(stream, Table(folder / "sound"), "copy"),
        write_to(failing, Table(folder / "broken"), "copy"),
    ]
    with pytest.raises(StreamingQueryException, match="broken"):
        run_streams(spark, writers, every="1 second")
    assert spark.streams.active == []


def test_missing_input_column_fails_stream_before_write(spark, folder):
    df = spark.range(0, 5, 1, 1).selectExpr("id", "id AS x")
    source = folder / "source"
    sink = Table(folder / "copy")

    def process_available() -> None:
        run_streams(
            spark,
            [
                write_to(
                    read_stream(spark, source.path, df.schema).where("x >= 0"),
                    sink,
                    "copy",
                )
            ],
        )

    df.write.parquet(source.path)
    process_available()
    df.drop("x").write.parquet(source.path, mode="append")
    with pytest.raises(StreamingQueryException, match="x is absent"):
        process_available()
    assert_same_rows(sink.read(), df)


def test_lookup_shuffles_batch_keys_but_not_large_feature_table(
    large_spark, awkward_dir, champion, monkeypatch
):
    trips, features_df = (
        read_table(large_spark, awkward_dir, name)
        for name in ("trips", "stored_features")
    )
    plans = []
    monkeypatch.setattr(
        scoring,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    scored_df = scoring.make_batch_scorer(features_df, champion.trees)(trips)
    assert_same_rows(
        scored_df, scoring.score_by_lookup(trips, features_df, champion.trees)
    )
    assert re.findall("Bucketed: true|Exchange", *plans) == [
        "Bucketed: true",
        "Exchange",
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = make_session(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "8"}
    )
    time_cols = [
        f"TIMESTAMP_NTZ '2024-01-01' AS tpep_{event}_datetime"
        for event in ("pickup", "dropoff")
    ]
    zip_cols = ["int(if(id % 3 = 0, 0, id)) AS pickup_zip", "1 AS dropoff_zip"]
    trips = session.range(9_000).selectExpr(
        *time_cols, *zip_cols, "1D AS trip_distance", "double(id) AS fare_amount"
    )
    fares = with_features(trips).select("trip_sk", "fare_amount")
    salts = quality.salts_of_hot_keys(trips)
    joined_df = quality.join_salted(fares.select("trip_sk").distinct(), fares, salts)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(salts) == 1
        and sum(partition_sizes) == 9_000
        and max(partition_sizes) < 1.5 * 9_000 / 8
    )
