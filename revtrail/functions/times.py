"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Several built-in Spark functions convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    weekday,
    year,
)

TimestampLike = str | date | datetime


def as_datetime(value: TimestampLike) -> datetime:
    """Convert an ISO string, date or datetime to a datetime."""
    return datetime.fromisoformat(str(value))


def timestamp_literal(value: TimestampLike) -> Column:
    """Return the value as a ``timestamp_ntz`` literal."""
    return lit(as_datetime(value).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(ts.cast("date"), "month")


def is_weekend(ts: Column) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(ts) >= 5
