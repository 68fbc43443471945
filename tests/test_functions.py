from __future__ import annotations

import datetime as dt
import hashlib
from math import inf, nan
from statistics import NormalDist

import pytest
from pyspark.sql.functions import array, col, percentile

from fareloom.functions.hashing import key_bucket, random_bits, random_fraction
from fareloom.functions.normal import with_normal_quantile
from fareloom.functions.numeric import count_cut_points_below, finite_or_null
from fareloom.functions.schedule import (
    last_monthly_run,
    next_weekly_run,
    timestamp_ntz_literal,
    week_start,
)
from fareloom.functions.trips import calendar_features, elapsed_minutes, surrogate_key
from fareloom.runtime import create_local_dataframe
from tests.support import collect_rows, make_session

at = dt.datetime.fromisoformat


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates an expression on local rows, in a time zone that observes DST."""
    session = make_session(spark, {"spark.sql.session.timeZone": "America/New_York"})

    def evaluate_expression(expression, schema, *rows):
        df = create_local_dataframe(
            session, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [value for (value,) in collect_rows(df.select(expression))]

    return evaluate_expression


def test_surrogate_key_hashes_columns_as_strings(evaluate):
    times = [
        "2024-01-01 10:00:00",
        "2024-01-01 10:00:00.12",
        "2024-03-10 02:30:00.000001",
    ]
    keys = evaluate(
        surrogate_key("a", "b", "t"),
        "a int, b int, t timestamp_ntz",
        *[(7002, 1, at(t)) for t in times],
    )
    assert keys == [
        hashlib.sha256(f"7002-1-{time}".encode()).hexdigest() for time in times
    ]


def test_surrogate_key_is_null_if_any_column_is_null(evaluate):
    assert evaluate(surrogate_key("a", "b"), "a int, b int", (None, 1), (1, None)) == [
        None,
        None,
    ]


def test_elapsed_minutes_truncates_toward_zero(evaluate):
    spans = [
        ("10:00:50", "10:01:10"),
        ("10:01:30", "10:00:00"),
        ("02:30:00", "03:10:00"),
        ("01:59:00", "03:00:00"),
    ]
    rows = [
        (at(f"2024-03-10 {start}"), at(f"2024-03-10 {end}")) for start, end in spans
    ]
    assert evaluate(
        elapsed_minutes("a", "b"), "a timestamp_ntz, b timestamp_ntz", *rows
    ) == [0, -1, 40, 61]


def test_calendar_features_count_weekdays_from_sunday(evaluate):
    features = array(*calendar_features("t").values())
    assert evaluate(features, "t timestamp_ntz", at("2024-03-10 02:30"), None) == [
        [3, 10, 1, 2],
        [None] * 4,
    ]


def test_non_finite_values_become_null(evaluate):
    assert (
        evaluate(
            finite_or_null("odd`name"), "`odd``name` double", 1.5, nan, inf, -inf, None
        )
        == [1.5] + [None] * 4
    )


def test_count_cut_points_below_excludes_equal_values(evaluate):
    assert evaluate(
        count_cut_points_below("x", [1.0, 2.5]), "x double", 1.0, 1.1, 9.0, None
    ) == [0, 1, 2, None]
    assert evaluate(count_cut_points_below("x", []), "x double", 1.0, None) == [0, None]


def test_key_buckets_can_be_reproduced_outside_spark(evaluate):
    expected = int(hashlib.md5(b"42:abc").hexdigest()[:8], 16) % 100
    assert evaluate(key_bucket("k", 100, 42), "k string", "abc", None) == [
        expected,
        None,
    ]


def test_random_bits_distinguishes_null_positions(evaluate):
    assert (
        len(
            set(
                evaluate(
                    random_bits(1, "a", "b"),
                    "a int, b int",
                    (None, 5),
                    (5, None),
                    (None, None),
                )
            )
        )
        == 3
    )


def test_random_fraction_is_uniform(spark):
    samples_df = spark.range(50_000).select(random_fraction(7, "id").alias("u"))
    quantiles = samples_df.agg(percentile("u", [0.0, 0.2, 0.5, 1.0])).first()[0]
    assert quantiles == pytest.approx([0, 0.2, 0.5, 1], abs=0.01)


def test_normal_quantiles_are_accurate_in_centre_and_tails(spark):
    probabilities = [1e-300, 1e-13, 1e-5, 0.074, 0.076, 0.5, 0.7, 0.99, 1 - 1e-13]
    df = with_normal_quantile(
        create_local_dataframe(spark, [(p,) for p in probabilities], "p double"),
        col("p"),
        "z",
    )
    assert collect_rows(df) == [
        (p, pytest.approx(NormalDist().inv_cdf(p), abs=1e-13)) for p in probabilities
    ]


def test_next_weekly_run_is_strictly_after_timestamp(evaluate):
    timestamps = map(
        at, ["2024-03-04 08:37:43.999999", "2024-03-04 08:37:44", "2024-03-10 02:30"]
    )
    expected = [
        at("2024-03-04 08:37:44"),
        at("2024-03-11 08:37:44"),
        at("2024-03-11 08:37:44"),
    ]
    assert evaluate(next_weekly_run("t"), "t timestamp_ntz", *timestamps) == expected


def test_last_monthly_run_falls_on_first_monday(evaluate):
    timestamps = map(
        at,
        [
            "2024-01-01 08:37:43",
            "2024-01-01 08:37:44",
            "2024-02-04 23:00",
            "2024-02-29 12:00",
        ],
    )
    expected = [
        at(f"{day} 08:37:44")
        for day in ("2023-12-04", "2024-01-01", "2024-01-01", "2024-02-05")
    ]
    assert evaluate(last_monthly_run("t"), "t timestamp_ntz", *timestamps) == expected


def test_weeks_start_on_monday(evaluate):
    weeks = evaluate(
        week_start("t"),
        "t timestamp_ntz",
        at("2024-03-10 23:59"),
        at("2024-03-11 00:00"),
    )
    assert weeks == [dt.date(2024, 3, 4), dt.date(2024, 3, 11)]


def test_timestamp_ntz_literal_ignores_session_time_zone(evaluate):
    assert evaluate(timestamp_ntz_literal(at("2024-03-10 02:30")), "x int", 1) == [
        at("2024-03-10 02:30")
    ]
