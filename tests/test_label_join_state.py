"""Tests that the stream-stream join of predictions and fares keeps few state rows and emits each match once."""

from __future__ import annotations

import datetime as dt

import pytest

from fareloom.operators.features import with_features
from fareloom.runtime import create_local_dataframe
from fareloom.schemas import TRIPS
from fareloom.streaming import inputs, quality
from fareloom.streaming.outputs import run_streams
from tests.support import assert_same_rows, make_session

PICKUP_TIME = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("n_bytes", [1, inputs.BYTES_BUNDLED])
def test_bundle_by_key_preserves_distinct_rows(large_spark, monkeypatch, n_bytes):
    monkeypatch.setattr(inputs, "BYTES_BUNDLED", n_bytes)
    df = large_spark.range(6_000).selectExpr("id % 3 AS slot", "id % 3000 AS fare")
    bundles_df = inputs.bundle_by_key(df, "slot")
    assert (bundles_df.count() == 3) == (n_bytes > 1)
    assert_same_rows(
        bundles_df.selectExpr("slot", "inline(bundle)").distinct(), df.distinct()
    )


def test_trips_in_same_slot_join_on_exact_key(spark, folder, warehouse, monkeypatch):
    session = make_session(spark, {"spark.sql.shuffle.partitions": "2"})
    prediction_exprs = [
        "tpep_pickup_datetime AS prediction_timestamp",
        "string(null) AS model_run_id",
        "4D AS predicted_fare",
    ]

    def make_trips(zones, fare=5.0):
        return create_local_dataframe(
            session,
            [(PICKUP_TIME, PICKUP_TIME, 1.0, fare + zone, zone, 1) for zone in zones],
            TRIPS,
        )

    def append_and_build_join(predicted_zones, trips_df):
        sources = {
            "log": with_features(make_trips(predicted_zones)).selectExpr(
                "trip_sk", *prediction_exprs
            ),
            "trips": trips_df,
        }
        for name, df in sources.items():
            df.write.parquet((folder / name).path, mode="append")
        streams = [
            inputs.read_stream(session, (folder / name).path, df.schema)
            for name, df in sources.items()
        ]
        return quality.match_predictions_to_fares(*streams, warehouse, history=trips_df)

    monkeypatch.setattr(quality, "MIN_SLOTS", 1)
    first_query = (
        append_and_build_join([1, 2], make_trips(range(320)))
        .trigger(availableNow=True)
        .start()
    )
    first_query.awaitTermination()
    assert (
        sum(
            operator.numRowsTotal
            for operator in first_query.lastProgress.stateOperators
        )
        < 20
    )
    run_streams(
        session,
        [
            append_and_build_join(
                [2, 3], make_trips([1, 2, 3]).union(make_trips([1], fare=9.0))
            )
        ],
    )
    matched_df = with_features(make_trips([1, 2, 3]).union(make_trips([1], fare=9.0)))
    expected_df = matched_df.selectExpr(
        "trip_sk", *prediction_exprs, "fare_amount", "fare_amount - 4"
    )
    assert_same_rows(warehouse.live_residuals.read(), expected_df)
