"""UTC date and timestamp functions, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z\z"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{micros(duration)} microseconds"


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """An instant like 2025-02-03T09:41:07.250Z, or midnight of a plain date; otherwise null."""
    return F.when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp")).otherwise(
        start_of_day(parse_date(text))
    )


def start_of_day(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the epoch. ``duration`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(utc_date(timestamp), "week")


def format_month(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring_index(day.cast("string"), "-", 2)


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, in a form that streaming joins can derive a watermark from.

    The interval is in seconds because a day interval would follow daylight saving in the session time zone.
    """
    return timestamp + F.make_interval(secs=F.lit(duration.total_seconds()))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def within(timestamp: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether start <= timestamp < end. Bounds must be timezone-aware; None means unbounded."""
    after_start = F.lit(True) if start is None else timestamp >= start
    return after_start if end is None else after_start & (timestamp < end)
