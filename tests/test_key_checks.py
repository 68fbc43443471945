"""Tests that keyed tables validate precomputed key counts on write and reject all null or duplicate keys."""

from __future__ import annotations

import datetime as dt
import math
import re
from dataclasses import replace

import pytest

from fareloom.errors import KeyViolation
from fareloom.jobs.ingest import build_feature_table, refresh_feature_table
from fareloom.operators.features import merge_features
from fareloom.operators.keys import require_unique_keys, with_key_counts
from fareloom.runtime import create_local_dataframe
from fareloom.schemas import STORED_FEATURES, TRIPS
from fareloom.sources import tables
from fareloom.sources.catalog import scratch_database
from fareloom.sources.tables import KeyedTable
from fareloom.sources.warehouse import Warehouse
from fareloom.streaming.features import upsert_features
from fareloom.streaming.inputs import read_stream
from fareloom.streaming.outputs import run_streams
from tests.support import assert_same_rows, get_physical_plan, get_shuffle_schemas

PICKUP_TIME = dt.datetime(2024, 1, 1)


def make_trip(zone, minutes, distance=1.0):
    dropoff = None if minutes is None else PICKUP_TIME + dt.timedelta(minutes=minutes)
    return PICKUP_TIME, dropoff, distance, 5.0, zone, 1


@pytest.fixture
def no_reading_back(monkeypatch):
    """Pass None to the key check instead of the written rows, so a write fails if it reads them back."""
    monkeypatch.setattr(
        tables, "require_unique_keys", lambda _, *args: require_unique_keys(None, *args)
    )


@pytest.fixture(params=["folder", "catalog"])
def any_warehouse(request, spark, warehouse):
    with scratch_database(spark) as database:
        catalog_warehouse = Warehouse(
            spark, replace(warehouse.settings, feature_table=f"{database}.features")
        )
        yield warehouse if request.param == "folder" else catalog_warehouse


@pytest.fixture
def deliver(spark, folder):
    """Return a function that appends one file of trips and streams it into a warehouse."""

    def ingest_trips(trips, warehouse) -> None:
        create_local_dataframe(spark, trips, TRIPS).coalesce(1).write.parquet(
            (folder / "trips").path, mode="append"
        )
        stream = read_stream(spark, (folder / "trips").path, TRIPS)
        run_streams(spark, upsert_features(stream, warehouse), state_partitions=2)

    return ingest_trips


@pytest.mark.parametrize("keys", [["a", "b", "a"], ["a", None]])
def test_write_with_key_counts_rejects_duplicate_or_null_keys(spark, folder, keys):
    table = KeyedTable(folder, ["k"])
    df = with_key_counts(create_local_dataframe(spark, zip(keys), "k string"), ["k"])
    table.replace(create_local_dataframe(spark, [("kept",)], "k string"))
    with pytest.raises(KeyViolation):
        table.replace(df)
    with pytest.raises(KeyViolation):
        table.append(df, "upsert")
    assert_same_rows(table.read(), [("kept",)])


@pytest.mark.parametrize("keys", [["a", "b"], []])
def test_valid_keys_are_written_without_count_column(
    spark, folder, no_reading_back, keys
):
    table = KeyedTable(folder, ["k"])
    df = with_key_counts(create_local_dataframe(spark, zip(keys), "k string"), ["k"])
    table.replace(df)
    table.append(df, "upsert")
    assert spark.read.parquet(*table.read().inputFiles(), mergeSchema=True).columns == [
        "k"
    ]
    assert_same_rows(table.read(), zip(keys))


def test_streaming_key_check_adds_no_scan_shuffle_or_sort(
    warehouse, deliver, no_reading_back, monkeypatch
):
    def append_spy(table, df, name, original_append=KeyedTable.append):
        plans.append(get_physical_plan(df))
        return original_append(table, df, name)

    plans = []
    monkeypatch.setattr(KeyedTable, "append", append_spy)
    deliver([make_trip(zone % 50, zone) for zone in range(100)], warehouse)
    assert re.findall("Window|Exchange|Sort|Scan", *plans) == ["Window", "Scan"]
    assert warehouse.feature_table.read().count() == 50


def test_stream_handles_empty_batches_null_keys_and_duplicates(any_warehouse, deliver):
    null_key_trips = [make_trip(None, 3), make_trip(None, 3), (None,) * 6]
    deliver([], any_warehouse)
    deliver(
        [make_trip(1, 9), make_trip(1, 9), make_trip(2, None, math.nan)], any_warehouse
    )
    deliver(null_key_trips, any_warehouse)
    deliver([make_trip(1, 4, 7.0), make_trip(2, None, 2.0)], any_warehouse)
    features_df = any_warehouse.feature_table.read()
    assert features_df.columns == [*STORED_FEATURES.names, "n_trips"]
    result_df = features_df.select(
        "pickup_zip", "trip_duration", "trip_distance", "n_trips"
    )
    assert_same_rows(result_df, [(1, 9, 1.0, 3), (2, None, 2.0, 2)])
    assert_same_rows(
        any_warehouse.quarantine("keyless_streamed_trips").read(), null_key_trips
    )


def test_merge_counts_keys_without_extra_shuffle_or_sort(large_spark):
    stored_df = create_local_dataframe(
        large_spark, enumerate([*"aabccdf", None, None]), "x int, k string"
    )
    incoming_df = create_local_dataframe(
        large_spark, enumerate("aaabbdeeg"), "x int, k string"
    )
    baseline_df, counted_df = (
        merge_features(stored_df, incoming_df, ["k"], count_keys)
        for count_keys in (False, True)
    )
    assert get_shuffle_schemas(counted_df) == get_shuffle_schemas(baseline_df)
    assert get_physical_plan(counted_df).count("Sort [") == get_physical_plan(
        baseline_df
    ).count("Sort [")
    assert_same_rows(counted_df, with_key_counts(baseline_df, ["k"]))


@pytest.mark.parametrize("n_stored", [0, 2])
def test_refresh_handles_empty_input_null_keys_and_duplicates_without_readback(
    spark, any_warehouse, request, n_stored
):
    def refresh_and_read(trips):
        refresh_feature_table(
            create_local_dataframe(spark, trips, TRIPS), any_warehouse
        )
        features_df = any_warehouse.feature_table.read()
        assert features_df.columns == [*STORED_FEATURES.names, "merge_action"]
        return features_df.select("pickup_zip", "trip_duration", "merge_action")

    build_feature_table(
        create_local_dataframe(
            spark, [make_trip(zone, 5) for zone in range(n_stored)], TRIPS
        ),
        any_warehouse,
    )
    request.getfixturevalue("no_reading_back")
    assert_same_rows(
        refresh_and_read([]), [(zone, 5, "kept") for zone in range(n_stored)]
    )
    null_key_trips = [make_trip(None, 3), make_trip(None, 3), (None,) * 6]
    expected = [(0, 5, "kept"), (1, 9, "updated")] if n_stored else [(1, 9, "inserted")]
    assert_same_rows(
        refresh_and_read(
            [make_trip(1, 9), make_trip(1, 9), make_trip(2, None), *null_key_trips]
        ),
        [*expected, (2, None, "inserted")],
    )
    assert_same_rows(any_warehouse.quarantine("keyless_trips").read(), null_key_trips)


@pytest.mark.parametrize("any_warehouse", ["catalog"], indirect=True)
@pytest.mark.parametrize("key", ["trip_sk", "string(null)"])
@pytest.mark.parametrize("zone", [1, 2])
def test_refresh_rejects_invalid_keys_inserted_via_sql(spark, any_warehouse, key, zone):
    table = any_warehouse.feature_table
    build_feature_table(
        create_local_dataframe(spark, [make_trip(1, 5)], TRIPS), any_warehouse
    )
    table.read().selectExpr(key, *STORED_FEATURES.names[1:]).write.insertInto(
        table.name
    )
    with pytest.raises(KeyViolation):
        refresh_feature_table(
            create_local_dataframe(spark, [make_trip(zone, 9)], TRIPS), any_warehouse
        )
    assert_same_rows(table.read().select("pickup_zip", "trip_duration"), [(1, 5)] * 2)
