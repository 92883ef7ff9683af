"""Helpers for timezone-naive event timestamps. None depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, floor, lit, next_day, when

from grandstand.functions.columns import column

HOUR = 3_600
DAY = 86_400

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_timestamp(text: str | Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; null if invalid."""
    text = column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_before_day(text: str | Column, day: date) -> Column:
    """Return whether a valid timestamp string is before ``day``.

    Uses string comparison so that the predicate can be pushed down to the scan.
    """
    return column(text) < day.isoformat()


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_seconds(timestamp: str | Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01; never negative for valid input."""
    return (column(timestamp) - start_of_day(date.min)).cast("long")


def from_seconds(seconds: str | Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp; the inverse of ``to_seconds``."""
    return start_of_day(date.min) + column(seconds).cast("interval second")


def slot(seconds: str | Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the given second."""
    return floor(column(seconds) / bucket_seconds)


def day_of(timestamp: str | Column) -> Column:
    """Return the date part of a timestamp."""
    return column(timestamp).cast("date")


def start_of_week(timestamp: str | Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return date_sub(next_day(day_of(timestamp), "Monday"), 7)
