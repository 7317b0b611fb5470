"""Helpers for timestamps, registry dates and TTLs. All calendar boundaries are in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.functions.columns import ColumnOrName, as_column

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
YEAR = 365 * DAY
MICROS_PER_SECOND = 1_000_000

# Exceeds the gap between any two timestamps, but still fits in 64 bits as microseconds.
_MAX_TTL_SECONDS = 10**12

_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A({_LOCAL_TIME_PATTERN})(?:Z|({_OFFSET_PATTERN}))?\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal that does not depend on the system time zone."""
    return F.lit(as_utc(moment))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, which are negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def periods_between(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Count the whole periods of length ``seconds`` between ``start`` and a later ``end``."""
    return F.call_function(
        "div", micros_between(start, end), F.lit(seconds * MICROS_PER_SECOND)
    )


def add_seconds(moment: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, ignoring local clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(moment) + seconds * MICROS_PER_SECOND)


def floor_to_period(moment: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period of length ``seconds``."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / DAY).cast("int"))


def within_ttl(
    modified_at: ColumnOrName, now: ColumnOrName, ttl_seconds: Column | int
) -> Column:
    """Check whether ``modified_at`` is at most ``ttl_seconds`` before ``now``, to the microsecond.

    The bound is inclusive and a null TTL defaults to one year. A modification time in the future
    has a negative age, and a null modification time returns false.
    """
    ttl = F.coalesce(F.lit(ttl_seconds), F.lit(YEAR))
    ttl = F.greatest(F.least(ttl, F.lit(_MAX_TTL_SECONDS)), F.lit(-_MAX_TTL_SECONDS))
    return F.coalesce(
        micros_between(modified_at, now) <= ttl * MICROS_PER_SECOND, F.lit(False)
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with optional fraction and offset (default UTC), else null."""
    local_time = F.concat(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")
    offset = F.regexp_extract(text, _TIMESTAMP_PATTERN, 2)
    minutes = F.substring(offset, 2, 2).cast("long") * 60 + F.substring(
        offset, 5, 2
    ).cast("long")
    offset_minutes = (
        F.when(offset == "", 0)
        .when(offset.startswith("-"), -minutes)
        .otherwise(minutes)
    )
    return F.timestamp_micros(
        F.unix_micros(local_time) - offset_minutes * (60 * MICROS_PER_SECOND)
    )


def parse_entry_date(text: ColumnOrName) -> Column:
    """Parse a leading ``dd/MM/yyyy`` or ``yyyy-MM-dd`` date, or return null if none is valid."""
    text = as_column(text)
    day_first_as_iso = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    return (
        F.when(text.rlike(r"\A\d\d/\d\d/(?!0000)\d{4}"), day_first_as_iso)
        .when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"), text.substr(1, 10))
        .try_cast("date")
    )
