"""Date and time helpers for `timestamp_ntz` values interpreted as UTC.

None of them depend on the session time zone, so results are the same on any cluster.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal that supports predicate pushdown to Parquet scans."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(column: str) -> Column:
    """Convert a timezone-aware timestamp, e.g. a file modification time, to UTC `timestamp_ntz`."""
    return timestamp_add(
        "microsecond", unix_micros(column), timestamp_ntz_literal(datetime(1970, 1, 1))
    )


def within_last(column: str, lookback: timedelta, as_of: datetime) -> Column:
    """Match timestamps at or after `as_of - lookback`, including those later than `as_of`."""
    return col(column) >= timestamp_ntz_literal(as_of - lookback)


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def period_index(column: str, duration: timedelta) -> Column:
    """Return a timestamp's tumbling window index. Hourly and daily windows are clock-aligned."""
    elapsed = seconds_between(timestamp_ntz_literal(datetime.min), col(column))
    return call_function("div", elapsed, lit(int(duration.total_seconds())))
