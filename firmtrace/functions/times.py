"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(interval: timedelta) -> int:
    return interval // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are rejected because they depend on the system time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp.isoformat()} has no time zone")
    return lit(timestamp)


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(interval))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def count_whole_intervals(elapsed_micros: Column, interval: timedelta) -> Column:
    """Count the whole intervals in ``elapsed_micros`` using exact integer floor division."""
    interval_micros = lit(to_micros(interval))
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, interval_micros), interval_micros
    )


def interval_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the interval that contains ``timestamp``, counting from the Unix epoch."""
    return count_whole_intervals(unix_micros(timestamp), interval)


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(interval_index(timestamp, HOUR) * to_micros(HOUR))


def hour_end(timestamp: Column | str) -> Column:
    return timestamp_micros((interval_index(timestamp, HOUR) + 1) * to_micros(HOUR))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    return year(utc_day(timestamp))
