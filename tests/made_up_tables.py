"""Test data directories: the sample tables extended with synthetic edge-case rows, and empty copies of those tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fareloom.schemas import SCHEMAS_BY_TABLE, FEATURES
from fareloom.sources.readers import table_path

# This local time falls in New York's DST gap: clocks went from 02:00 to 03:00 that night.
HOT_TIMESTAMP = dt.datetime(2024, 3, 10, 2, 30, 0, 120_000)
HOT_KEY = hashlib.sha256(b"7002-10001-2024-03-10 02:30:00.12").hexdigest()
MONDAY_RUN_TIME = dt.datetime(2024, 4, 15, 8, 37, 44)
ONE_MICROSECOND = dt.timedelta(microseconds=1)


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write the sample tables with added skew and boundary-value rows.

    In each large table, a single key, run or value accounts for about a third of the rows.
    """
    extra_rows_by_table = {
        "trips": _trips(),
        "stored_features": _make_feature_rows(),
        "scoring_requests": _requests(),
        "prediction_log": _make_prediction_rows(),
        "eval_pairs": _make_eval_pair_rows(),
        "attributions": _make_attribution_rows(),
    }
    for name in SCHEMAS_BY_TABLE:
        table = pq.read_table(table_path(sample_dir, name))
        extra_rows = pa.Table.from_pylist(
            extra_rows_by_table.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([extra_rows, table]), table_path(output_dir, name)
        )
    return str(output_dir)


def write_empty_tables(sample_dir: str, output_dir: Path) -> str:
    """Copy the model registry tables unchanged and write all other tables with no rows."""
    for name in SCHEMAS_BY_TABLE:
        table = pq.read_table(table_path(sample_dir, name))
        pq.write_table(
            table if name.startswith("model_") else table[:0],
            table_path(output_dir, name),
        )
    return str(output_dir)


def _trips() -> list[dict]:
    def trip(
        start=HOT_TIMESTAMP,
        seconds=600,
        miles=2.0,
        fare=10.0,
        pickup=10001,
        dropoff=7002,
    ) -> dict:
        end = (
            None
            if start is None or seconds is None
            else start + dt.timedelta(seconds=seconds)
        )
        return dict(
            zip(
                SCHEMAS_BY_TABLE["trips"].names,
                (start, end, miles, fare, pickup, dropoff),
            )
        )

    hot_key_trips = [trip()] * 1000
    hot_key_trips += [
        trip(seconds=60 * (i % 40), miles=i % 7 * 1.0, fare=5.0 + i % 11)
        for i in range(500)
    ]
    return hot_key_trips + [
        trip(None, None, None, None, None, None),
        trip(seconds=None, miles=50.0),
        trip(fare=0.0),
        trip(fare=-0.0),
        trip(seconds=3600, miles=nan, fare=inf),
        trip(seconds=-90, miles=-inf, fare=-10.0, dropoff=1),
        trip(seconds=20, miles=-0.0, fare=0.0, dropoff=2),
        trip(seconds=20, miles=0.0, fare=0.0, dropoff=2),
        trip(dt.datetime(2023, 11, 5, 1, 30), seconds=3600, miles=12.0, fare=45.0),
        trip(dt.datetime(2024, 2, 29, 23, 59, 59, 999_999), pickup=None),
    ]


def _make_feature_rows() -> list[dict]:
    return [
        dict(zip(("trip_sk", *FEATURES), (HOT_KEY, 7002, 10001, 3, 10, 1, 2, 10, 2.0))),
        {"trip_sk": ""},
        {"trip_sk": HOT_KEY.upper(), "trip_distance": inf, "trip_duration": -5},
    ]


def _requests() -> list[dict]:
    def request(request_number: int, requested_at=MONDAY_RUN_TIME, **features) -> dict:
        return {"request_id": -request_number, "requested_at": requested_at, **features}

    return [
        request(1, trip_distance=nan, trip_duration=12, note="again\nand again")
    ] * 250 + [
        request(
            2,
            MONDAY_RUN_TIME - ONE_MICROSECOND,
            trip_duration=2**31 - 1,
            pickup_zip=-(2**31),
        ),
        request(3, MONDAY_RUN_TIME + ONE_MICROSECOND, trip_duration=2**31),
        request(3, MONDAY_RUN_TIME + ONE_MICROSECOND, trip_duration=2**31),
        request(4, HOT_TIMESTAMP, dropoff_zip=-(2**31) - 1, trip_distance=-inf),
        request(5, dt.datetime(2024, 4, 15), trip_distance=6.0, trip_pickup_hour=19),
    ]


def _make_prediction_rows() -> list[dict]:
    def log_entry(
        timestamp: dt.datetime, fare=9.5, run=None, key=HOT_KEY, miles=2.0
    ) -> dict:
        metadata = {
            "prediction_timestamp": timestamp,
            "model_uri": "models:/fare_main@champion",
            "model_run_id": run,
        }
        return {
            "trip_sk": key,
            "trip_distance": miles,
            "predicted_fare": fare,
            **metadata,
        }

    cutoff = HOT_TIMESTAMP + dt.timedelta(days=14)
    return [log_entry(HOT_TIMESTAMP)] * 200 + [
        log_entry(HOT_TIMESTAMP - ONE_MICROSECOND),
        log_entry(cutoff, run="unregistered"),
        log_entry(cutoff + ONE_MICROSECOND, run="a"),
        log_entry(cutoff + ONE_MICROSECOND, run="B"),
        log_entry(cutoff, fare=nan, miles=nan),
        log_entry(cutoff, fare=None, miles=inf),
        log_entry(cutoff, key=None),
        log_entry(cutoff, key=None),
    ]


def _make_eval_pair_rows() -> list[dict]:
    pairs_by_run = {
        "mostly tied": [(10.0, 9.0)] * 450 + [(float(i), i / 2) for i in range(50)],
        "single": [(3.0, 4.0)],
        "perfect and constant": [(0.1, 0.1)] * 3,
        "constant": [(0.1, 0.2), (0.1, 0.1), (0.1, 0.4), (7.0, None)],
        "unusable": [(nan, 1.0), (1.0, inf), (None, None)],
    }
    pairs = [
        (run, *pair) for run, run_pairs in pairs_by_run.items() for pair in run_pairs
    ]
    return [
        dict(zip(SCHEMAS_BY_TABLE["eval_pairs"].names, (-index, *pair)))
        for index, pair in enumerate(pairs, 1)
    ]


def _make_attribution_rows() -> list[dict]:
    rows = [("lone", i, "x", i / 3, i / 8, 1.0) for i in range(5)]
    rows += [("ten", 0, f"f{i}", None, (-1) ** i * 0.5, 2.0) for i in range(10)]
    for i in range(600):
        rows.append(
            (
                "ragged",
                i,
                "rarely set",
                5.0 if i % 100 == 0 else (0.0, -0.0)[i % 2],
                i * 7 % 13 / 4,
                3.0,
            )
        )
        if i % 3 == 0:
            rows.append(
                (
                    "ragged",
                    i,
                    "pickup_zip",
                    (nan, 1.0, 2.0, inf, 7.0)[i % 5],
                    i % 4 - 1.5,
                    3.0,
                )
            )
    rows.append(("ragged", 1000, "Apart", 1.0, 0.0, 3.0))
    return [dict(zip(SCHEMAS_BY_TABLE["attributions"].names, row)) for row in rows]
