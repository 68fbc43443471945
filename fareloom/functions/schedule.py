"""Map timestamps to scheduled runs. Scoring runs every Monday, and training on the first Monday of each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fareloom.functions.numeric import quoted

# Wall-clock time of day at which both jobs are scheduled.
SCHEDULED_RUN_TIME = dt.time(8, 37, 44)


def _time_to_interval_sql(time: dt.time) -> str:
    return f"INTERVAL '{time.isoformat()}' HOUR TO SECOND"


def week_start(timestamp_col: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return expr(f"trunc(date({quoted(timestamp_col)}), 'week')")


def next_weekly_run(
    timestamp_col: str, scheduled_time: dt.time = SCHEDULED_RUN_TIME
) -> Column:
    """Return the next weekly (Monday) run time strictly after the timestamp."""
    offset = _time_to_interval_sql(scheduled_time)
    return expr(
        f"cast(next_day(date({quoted(timestamp_col)} - {offset}), 'MON') AS timestamp_ntz) + {offset}"
    )


def last_monthly_run(
    timestamp_col: str, scheduled_time: dt.time = SCHEDULED_RUN_TIME
) -> Column:
    """Return the latest monthly (first Monday) run time at or before the timestamp."""
    offset = _time_to_interval_sql(scheduled_time)
    latest_monday = f"trunc(date({quoted(timestamp_col)} - {offset}), 'week')"
    first_monday = f"next_day(trunc({latest_monday}, 'month') - 1, 'MON')"
    return expr(f"cast({first_monday} AS timestamp_ntz) + {offset}")


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'")
