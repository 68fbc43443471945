"""Expressions for the trip key and time-based features, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, dayofweek, expr, hour, month, unhex

from fareloom.functions.numeric import quoted


def surrogate_key(*columns: str) -> Column:
    """Return the hex SHA-256 of the column values concatenated with `-`, or null if any value is null.

    Timestamps are formatted as `yyyy-MM-dd HH:mm:ss`, plus any fractional seconds without trailing zeros.
    """
    concat_sql = " || '-' || ".join(f"string({quoted(name)})" for name in columns)
    return expr(f"sha2({concat_sql}, 256)")


def key_digest(*columns: str) -> Column:
    """Return `surrogate_key` as binary. Joining on this expression shuffles only the much smaller source columns."""
    return unhex(surrogate_key(*columns))


def elapsed_minutes(start_col: str, end_col: str) -> Column:
    """Return the whole minutes between two wall-clock timestamps, truncated toward zero.

    Plain subtraction is used because `timestampdiff` converts through the session time zone, which shifts
    timestamps that fall in a daylight-saving gap.
    """
    return expr(f"({quoted(end_col)} - {quoted(start_col)}) div INTERVAL '1' MINUTE")


def calendar_features(timestamp_col: str) -> dict[str, Column]:
    """Return month (1-12), day (1-31), weekday (Sunday 1 to Saturday 7) and hour (0-23), keyed by feature name."""
    return {
        "trip_month": month(timestamp_col),
        "trip_day": dayofmonth(timestamp_col),
        "trip_dow": dayofweek(timestamp_col),
        "trip_pickup_hour": hour(timestamp_col),
    }
