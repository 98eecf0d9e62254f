"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `date_format` and casts to `timestamp` use the session time zone and shift values
that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

WINDOW = timedelta(minutes=15)
WATERMARK_DELAY = timedelta(minutes=10)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse text strictly as `TIME_FORMAT`, returning null for other formats or invalid dates."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def time_literal(moment: datetime) -> Column:
    """Convert a datetime to a UTC `timestamp_ntz` literal, treating naive datetimes as UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, for use with `epoch_microseconds`."""
    return duration // timedelta(microseconds=1)


def period_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of length `duration` that contains `time_col`.

    Spark allows only one time window per projection and drops rows with a null timestamp.
    """
    return F.window(time_col, to_interval_string(duration))["start"]


def truncate_to_second(timestamp: Column) -> Column:
    """Drop fractional seconds. Unlike `period_start`, this is optimized away when unused."""
    return timestamp - F.lit(SECOND) * (F.extract(F.lit("SECOND"), timestamp) % 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def epoch_microseconds(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, for use in window range frames."""
    seconds = (timestamp - F.expr(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def as_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the only type that supports watermarks."""
    return F.timestamp_micros(epoch_microseconds(timestamp))


def as_utc(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`."""
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.lit(timedelta(microseconds=1))
