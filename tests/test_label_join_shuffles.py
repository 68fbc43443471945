"""Tests for shuffle behavior and edge cases when joining predictions to fares."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from fareloom.operators.features import with_features
from fareloom.runtime import create_local_dataframe
from fareloom.schemas import TRIPS
from fareloom.sources.readers import read_table
from fareloom.streaming import quality
from fareloom.streaming.inputs import read_stream
from fareloom.streaming.outputs import run_streams
from tests.support import assert_same_rows, collect_rows, get_shuffle_schemas

PICKUP_TIME = dt.datetime(2024, 1, 1, 8, 30, 0, 120_000)
PREDICTION_LOG_SCHEMA = "trip_sk string, prediction_timestamp timestamp_ntz, model_run_id string, predicted_fare double"


def make_trips_df(spark, zone_fares):
    """Create a DataFrame with one trip per (pickup zone, fare) pair."""
    return create_local_dataframe(
        spark,
        [(PICKUP_TIME, PICKUP_TIME, 1.0, fare, zone, 1) for zone, fare in zone_fares],
        TRIPS,
    )


def get_trip_keys_by_zone(trips_df) -> dict[int, str]:
    return dict(collect_rows(with_features(trips_df).select("pickup_zip", "trip_sk")))


def test_shuffles_exclude_fare_keys_and_string_keys(
    large_spark, sample_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(quality, "write_to", lambda residuals_df, *_: residuals_df)
    log_df, trips_df = (
        read_table(large_spark, sample_dir, name)
        for name in ("prediction_log", "trips")
    )
    shuffles = get_shuffle_schemas(
        quality.match_predictions_to_fares(log_df, trips_df, warehouse)
    )
    fare_dtypes = " ".join(
        dtype
        for shuffle in shuffles
        if "predicted_fare" not in shuffle
        for dtype in shuffle.values()
    )
    assert (
        "double" in fare_dtypes
        and "binary" not in fare_dtypes
        and "string" not in fare_dtypes
    )
    assert {
        name
        for shuffle in shuffles
        for name, dtype in shuffle.items()
        if dtype == "string"
    } == {"model_run_id"}


@pytest.mark.parametrize("first", ["log", "trips"])
def test_edge_case_rows_in_same_slot_join_on_exact_key(
    spark, folder, warehouse, monkeypatch, first
):
    edge_case_fares = [
        (1, 1.0),
        (1, 7.0),
        (0, -0.0),
        (None, 3.0),
        (-1, None),
        (-1, math.nan),
        (-2, 9.0),
    ]
    trips_df = make_trips_df(
        spark, [(zone, float(zone)) for zone in range(3_000)] + edge_case_fares
    )
    keys = get_trip_keys_by_zone(trips_df)
    # The malformed keys are synthetic test data.
    prediction_keys = [
        keys[0],
        keys[1],
        keys[1],
        keys[-1],
        keys[-2],
        keys[2].upper(),
        keys[3][:-1],
        "",
        None,
    ]
    sources = {
        "log": create_local_dataframe(
            spark,
            [(key, PICKUP_TIME, None, 4.0) for key in prediction_keys],
            PREDICTION_LOG_SCHEMA,
        ),
        "trips": trips_df,
    }
    monkeypatch.setattr(quality, "MAX_SLOTS", 1)
    for is_first_batch in (True, False):
        for name, df in sources.items():
            (df if (name == first) == is_first_batch else df.limit(0)).write.parquet(
                (folder / name).path, mode="append"
            )
        streams = [
            read_stream(spark, (folder / name).path, df.schema)
            for name, df in sources.items()
        ]
        run_streams(
            spark,
            [quality.match_predictions_to_fares(*streams, warehouse)],
            state_partitions=2,
        )
    matched_fares = [(0, 0.0), (1, 1.0), (1, 7.0), (-2, 9.0)]
    expected = [
        (keys[zone], PICKUP_TIME, None, 4.0, fare, fare - 4)
        for zone, fare in matched_fares
    ]
    assert_same_rows(warehouse.live_residuals.read(), expected)


@pytest.fixture
def history(spark):
    """Return a skewed trip history in which zones 1 and 2 are hot keys.

    Zone 3 just misses the threshold, zone 4 has only duplicates, zone 5 has null fares, and many trips have a null key.
    """
    n_fares = {1: 250, 2: 101, 3: 100, None: 400} | dict.fromkeys(range(10, 2_010), 1)
    distinct_fares = [
        (zone, float(fare)) for zone, n in n_fares.items() for fare in range(n)
    ]
    return make_trips_df(spark, distinct_fares + [(3, 0.0), (4, 1.0), (5, None)] * 300)


@pytest.fixture
def layout_for(spark, warehouse, monkeypatch):
    """Return a function that initializes the job from a trip history and returns the saved salts and slot count."""

    def initialize_layout(trips_df):
        quality.match_predictions_to_fares(
            create_local_dataframe(spark, [], PREDICTION_LOG_SCHEMA),
            trips_df.limit(0),
            warehouse,
            history=trips_df,
        )
        read_file = warehouse.live_residuals.folder.read_file
        return json.loads(read_file(quality.SALTS_FILE)), json.loads(
            read_file(quality.SLOTS_FILE)
        )

    monkeypatch.setattr(quality, "write_to", lambda *_: None)
    monkeypatch.setattr(quality, "MIN_SLOTS", 1)
    return initialize_layout


def test_hot_key_detection_searches_only_skewed_buckets(
    history, layout_for, monkeypatch
):
    candidate_dfs = []
    monkeypatch.setattr(
        quality,
        "salts_of_hot_keys",
        lambda trips_df: candidate_dfs.append(trips_df) or {},
    )
    layout_for(history)
    zones = set(get_trip_keys_by_zone(*candidate_dfs))
    assert {1, 2} <= zones and len(zones) < 100


@pytest.mark.parametrize("max_hot_keys", [1, quality.MAX_HOT_KEYS])
@pytest.mark.parametrize(
    ("kept", "n_hot"), [("true", 2), ("pickup_zip IS NULL", 0), ("false", 0)]
)
def test_prefilter_preserves_hot_keys_and_trip_count(
    history, layout_for, monkeypatch, max_hot_keys, kept, n_hot
):
    monkeypatch.setattr(quality, "MAX_HOT_KEYS", max_hot_keys)
    trips_df = history.where(kept)
    salts, n_slots = layout_for(trips_df)
    assert salts == quality.salts_of_hot_keys(trips_df) and len(salts) == min(
        n_hot, max_hot_keys
    )
    assert n_slots == max(1, trips_df.count() // quality.TRIPS_PER_SLOT)
