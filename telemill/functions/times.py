"""Convert between epoch milliseconds, UTC dates and times, and formatted strings.

All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_millis,
    try_to_timestamp,
    unix_millis,
    when,
)

from telemill.functions import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Formats of command date arguments and search service timestamps, respectively.
COMMAND_DATE_FORMAT = "yyyy-MM-dd_HH:mm:ss_z"
ISO_INSTANT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1_000


def epoch_ms(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def utc_datetime(ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime; the inverse of `epoch_ms`."""
    return _EPOCH + timedelta(milliseconds=ms)


def period_start(ms: ColumnOrName, width_ms: Column | int) -> Column:
    """Floor `ms` to the start of its epoch-aligned period, including for times before 1970."""
    return as_column(ms) - pmod(ms, lit(width_ms))


def period_number(ms: ColumnOrName, width_ms: Column | int) -> Column:
    """Return `ms / width_ms`, rounded down."""
    return call_function("div", period_start(ms, width_ms), lit(width_ms))


def periods_needed(length_ms: ColumnOrName, width_ms: Column | int) -> Column:
    """Return `length_ms / width_ms`, rounded up."""
    return -period_number(-as_column(length_ms), width_ms)


def in_period(ms: ColumnOrName, start_ms: Column | int, end_ms: Column | int) -> Column:
    """Check whether `ms` is in [start_ms, end_ms); half-open so adjacent periods never overlap."""
    return (as_column(ms) >= start_ms) & (as_column(ms) < end_ms)


def ms_to_timestamp(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return timestamp_millis(_null_if_out_of_range(ms))


def utc_day(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_number(ms, DAY_MS).try_cast("int"))


def hour_of_day(ms: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(period_number(ms, HOUR_MS), lit(24)).cast("int")


def is_iso_instant(text: ColumnOrName) -> Column:
    """Whether the text is shaped exactly like 2025-03-01T08:30:00.000Z."""
    return as_column(text).rlike(ISO_INSTANT_PATTERN)


def parse_iso_instant(text: ColumnOrName) -> Column:
    """Parse a timestamp matching `ISO_INSTANT_PATTERN`; null for other formats or invalid dates."""
    return when(is_iso_instant(text), as_column(text).try_cast("timestamp"))


def format_iso_instant(ms: ColumnOrName) -> Column:
    """The time written like 2025-03-01T08:30:00.000Z."""
    fraction = format_string(".%03dZ", pmod(ms, SECOND_MS))
    return concat(_format_date(ms), lit("T"), _format_time(ms), fraction)


def parse_command_date(text: ColumnOrName) -> Column:
    """Epoch milliseconds of a date like 2025-03-20_19:00:00_GMT-05:00; null if malformed."""
    return unix_millis(try_to_timestamp(text, lit(COMMAND_DATE_FORMAT)))


def format_command_date(ms: ColumnOrName) -> Column:
    """Format epoch milliseconds like 2025-03-05_17:04:09_UTC, rounding down to the second."""
    return concat(_format_date(ms), lit("_"), _format_time(ms), lit("_UTC"))


def _null_if_out_of_range(ms: ColumnOrName) -> Column:
    return when(
        as_column(ms).between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), as_column(ms)
    )


def _format_date(ms: ColumnOrName) -> Column:
    return utc_day(ms).cast("string")


def _format_time(ms: ColumnOrName) -> Column:
    minute = pmod(period_number(ms, MINUTE_MS), 60)
    second = pmod(period_number(ms, SECOND_MS), 60)
    return format_string("%02d:%02d:%02d", hour_of_day(ms), minute, second)
