"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, trunc

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`. `width` is truncated to whole seconds."""
    seconds = (timestamp - timestamp_literal(datetime.min)).cast("bigint")
    return call_function("div", seconds, lit(int(width.total_seconds())))


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")
