"""Timestamp helpers. All timestamps are `timestamp_ntz` values in UTC, which requires a session configured for UTC."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_format,
    date_trunc,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from playstats.functions.numbers import floor_div

# ISO 8601 with seconds, an optional fraction and an optional offset. A plain cast would also accept
# date-only strings, time zone names and surrounding whitespace.
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp. Return null for other formats and invalid dates or offsets."""
    return when(
        text.rlike(_EVENT_TIME_PATTERN),
        text.try_cast("timestamp_ltz").cast("timestamp_ntz"),
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with microseconds and a UTC offset."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal. A naive `datetime` is treated as UTC, regardless of the process time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ltz").cast("timestamp_ntz")


def in_time_range(
    timestamp: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Return whether a timestamp is in `[start, end)`. A bound of `None` leaves that side unbounded."""
    after_start = lit(True) if start is None else timestamp >= timestamp_literal(start)
    return (
        after_start
        if end is None
        else after_start & (timestamp < timestamp_literal(end))
    )


def time_range_conditions(
    timestamp: Column, boundaries: Sequence[datetime]
) -> list[Column]:
    """Return a predicate for each time range before, between and after the ascending `boundaries`."""
    return [
        in_time_range(timestamp, start, end)
        for start, end in pairwise([None, *boundaries, None])
    ]


def utc_now() -> Column:
    """Return the current timestamp. In streaming, this is the micro-batch timestamp, which is stable on retry."""
    return current_timestamp().cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return unix_micros(timestamp.cast("timestamp_ltz"))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_micros(micros).cast("timestamp_ntz")


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{timedelta_to_micros(duration)} microseconds"


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of the given width that contains the timestamp."""
    return floor_div(epoch_micros(timestamp), timedelta_to_micros(width))


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket of the given width that contains the timestamp."""
    return from_epoch_micros(
        time_bucket_index(timestamp, width) * timedelta_to_micros(width)
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return date_trunc("hour", timestamp).cast("timestamp_ntz")
