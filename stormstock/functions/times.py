"""Timestamp functions: ISO-8601 parsing, snapshot file names and exact time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Date, time and UTC offset. The date and the time must each use all their separators or none.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"[T ](?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?<offsetHours>[+-]\d\d)(?::?(?<offsetMinutes>\d\d))?\z"
)
_EXTENDED_FORM = "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}${offsetHours}:${offsetMinutes}"
_OMITTED_FIELD = r"(?<=[:.])(?!\d)"
# Fast path: nearly all timestamps use this format, which can be cast directly.
_COMMON_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a numeric offset, returning null if invalid.

    Spark's cast accepts zone names and times without an offset, but rejects the compact formats.
    The format is validated and normalized here, so the cast only checks the calendar and ranges.
    """
    with_offset = regexp_replace(text, r"Z\z", "+00")
    extended = regexp_replace(with_offset, _TIMESTAMP_PATTERN, _EXTENDED_FORM)
    padded = regexp_replace(extended, _OMITTED_FIELD, "00")
    normalized = when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        with_offset.rlike(_TIMESTAMP_PATTERN), padded
    )
    return normalized.try_cast("timestamp")


def is_naive_datetime(text: Column) -> Column:
    """Check whether the text is a valid date or datetime with no time zone or other suffix."""
    utc_suffix = when(text.rlike("[T ]"), "Z").otherwise("T00Z")
    return parse_timestamp(concat(text, utc_suffix)).isNotNull()


def snapshot_time(file_name: Column) -> Column:
    """Parse the retrieval time from ``[alerts_]YYYYMMDDTHHMMSSZ.json``; null for other names."""
    return parse_timestamp(
        regexp_extract(file_name, r"\A(?:alerts_)?(\d{8}T\d{6}Z)\.json\z", 1)
    )


def snapshot_name(retrieved_at: Column) -> Column:
    """Build a document's archive file name from its retrieval timestamp."""
    return date_format(retrieved_at, "'alerts_'yyyyMMdd'T'HHmmss'Z.json'")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in integer microseconds, so durations can be summed exactly."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add an integer number of hours to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(hours).cast("long") * MICROS_PER_HOUR
    )
