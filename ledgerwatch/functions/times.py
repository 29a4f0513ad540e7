"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert ``value`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def format_duration(seconds: float) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{round(seconds * 1000)} milliseconds"


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def utc_now() -> Column:
    """Return the UTC processing time, fixed per query or streaming micro-batch and stable across batch replays."""
    return to_utc(F.current_timestamp())


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(col_name: str) -> Column:
    return whole_seconds_between(timestamp_ntz_literal(EPOCH), F.col(col_name))


def start_of_hour(col_name: str) -> Column:
    return _midnight(col_name) + F.make_dt_interval(hours=F.hour(col_name))


def start_of_minute(col_name: str) -> Column:
    return _midnight(col_name) + F.make_dt_interval(
        hours=F.hour(col_name), mins=F.minute(col_name)
    )


def _midnight(col_name: str) -> Column:
    return F.col(col_name).cast("date").cast("timestamp_ntz")
