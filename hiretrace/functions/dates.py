"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index, counting intervals of ``width`` from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.trunc(utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_path_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for use as a directory name, such as '2025-01-13_08-20-00'."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.translate(utc_timestamp.cast("string"), " :", "_-")
