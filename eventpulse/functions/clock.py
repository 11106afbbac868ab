"""UTC time arithmetic.

``date_trunc``, ``to_date`` and ``date_format`` depend on the session time zone, which a library
doesn't control. These helpers use microseconds since the epoch instead, so results are the same
in any session.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpulse.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Regex fragments for an ISO-8601 timestamp.
_ISO_MINUTE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
_ISO_SECONDS = ":[0-9]{2}(?:[.][0-9]+)?"
_ISO_ZONE = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    duration = as_utc(value) - EPOCH if isinstance(value, datetime) else value
    return duration // MICROSECOND


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def shift_time(time: ColumnOrName, offset: timedelta) -> Column:
    """Shift ``time`` by ``offset``, which may be negative."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def floor_time(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned time bucket."""
    return F.timestamp_micros(_floor_micros(time, bucket_size))


def time_bucket_index(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``time``."""
    return F.call_function(
        "div", _floor_micros(time, bucket_size), F.lit(to_micros(bucket_size))
    )


def epoch_minute(time: ColumnOrName) -> Column:
    """Return whole minutes since the epoch, aliased as ``minute`` for per-minute series."""
    return time_bucket_index(time, MINUTE).alias("minute")


def time_bucket_start(bucket_index: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return a bucket's start timestamp; the inverse of :func:`time_bucket_index`."""
    return F.timestamp_micros(
        as_column(bucket_index).cast("bigint") * to_micros(bucket_size)
    )


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed microseconds, for comparison with :func:`to_micros`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def format_datetime(time: ColumnOrName) -> Column:
    """Format ``time`` as a UTC string such as ``2025-03-04 17:05:09``."""
    return F.substring_index(_format_utc(time), ".", 1)


def format_time(time: ColumnOrName) -> Column:
    """Format ``time`` as a UTC string such as ``17:05:09``."""
    return F.substring_index(format_datetime(time), " ", -1)


def format_iso(time: ColumnOrName) -> Column:
    """Format ``time`` in the ISO-8601 form used by event producers.

    The result is in UTC with no zone suffix, and has six fractional digits unless all are zero.
    """
    text = F.replace(_format_utc(time), F.lit(" "), F.lit("T"))
    is_whole_second = F.pmod(F.unix_micros(time), to_micros(SECOND)) == 0
    return F.when(is_whole_second, text).otherwise(
        F.rpad(text, len("2025-03-04T05:06:07.000890"), "0")
    )


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because a plain cast also accepts partial values such as ``2025``
    or ``12:30`` and fills in the missing fields.
    """
    text = as_column(text)
    normalized = (
        F.when(text.rlike(f"{_ISO_MINUTE}{_ISO_SECONDS}$"), F.concat(text, F.lit("Z")))
        .when(text.rlike(f"{_ISO_MINUTE}{_ISO_SECONDS}{_ISO_ZONE}$"), text)
        .when(text.rlike(f"{_ISO_MINUTE}$"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(f"{_ISO_MINUTE}{_ISO_ZONE}$"),
            F.overlay(text, F.lit(":00"), 17, 0),
        )
    )
    return normalized.try_cast("timestamp")


def _floor_micros(time: ColumnOrName, bucket_size: timedelta) -> Column:
    epoch_micros = F.unix_micros(time)
    return epoch_micros - F.pmod(epoch_micros, to_micros(bucket_size))


def _format_utc(time: ColumnOrName) -> Column:
    """Format ``time`` in UTC via ``timestamp_ntz``, including any fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")
