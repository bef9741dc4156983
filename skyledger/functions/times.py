"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone, which shifts
wall-clock times that fall in a daylight-saving gap. These functions use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = date(1970, 1, 1)
# Buckets are counted from the minimum date, so offsets are never negative and truncation always rounds down.
_TIME_ORIGIN = date.min


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    # Casting an interval to bigint truncates to whole seconds, and casting via decimal is several times slower.
    seconds = (end - start).cast("bigint")
    fraction = (end - start) - seconds.cast("interval second")
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00."""
    return micros_between(timestamp_ntz_literal(_EPOCH), time)


def to_utc_ntz(instant: Column) -> Column:
    """Convert the time-zone-aware timestamp ``instant`` to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(_EPOCH) + interval(MICROSECOND) * unix_micros(instant)


def from_utc_ntz(time: Column) -> Column:
    """Convert ``time``, a TIMESTAMP_NTZ in UTC, to a time-zone-aware timestamp."""
    return timestamp_micros(epoch_micros(time))


def load_time() -> Column:
    """Return the start time of the job or micro-batch in UTC."""
    return to_utc_ntz(current_timestamp())


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of minutes from ``start`` to a later ``end``, rounded down."""
    return call_function("div", (end - start).cast("bigint"), lit(60))


def follows_within(start: Column, end: Column, max_gap: timedelta) -> Column:
    """Check whether ``end`` is between ``start`` and ``start + max_gap``, inclusive."""
    return (end - start).between(interval(timedelta(0)), interval(max_gap))


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the index of the bucket containing ``time``. ``width`` must be a whole number of seconds."""
    return call_function(
        "div",
        (time - timestamp_ntz_literal(_TIME_ORIGIN)).cast("bigint"),
        lit(width // SECOND),
    )


def floor_time(time: Column, width: timedelta) -> Column:
    """Round ``time`` down to the start of its bucket of size ``width``, such as the start of the hour."""
    return timestamp_ntz_literal(_TIME_ORIGIN) + interval(width) * time_bucket(
        time, width
    )
