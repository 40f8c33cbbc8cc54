"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofmonth,
    expr,
    last_day,
    lit,
    sequence,
    transform,
    trunc,
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would interpret `timestamp` in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def day_of(timestamp: str = "order_ts") -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp).cast("date")


def month_start(timestamp: Column | str = "order_ts") -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp, "month")


def days_in_month(day: Column | str) -> Column:
    """Return the number of days in the month of `day`."""
    return dayofmonth(last_day(day))


def end_of_day(day: Column) -> Column:
    """Return the timestamp for 23:59:59 on `day`."""
    return day.cast("timestamp_ntz") + expr("INTERVAL 86399 SECONDS")


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end`, inclusive."""
    return transform(
        sequence(lit(0), datediff(end, start)), lambda offset: date_add(start, offset)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from `start` to `end`."""
    return (seconds_between(start, end) / 3600).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of whole 24-hour periods from `start` to `end`, not the calendar-day difference."""
    return (seconds_between(start, end) / 86400).cast("int")
