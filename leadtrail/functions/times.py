"""Date and time arithmetic on UTC ``timestamp_ntz`` values, independent of session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    year,
)

EPOCH = datetime(1970, 1, 1)


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def local_time(utc_time: Column | str, time_zone: str) -> Column:
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def local_date(utc_time: Column | str, time_zone: str) -> Column:
    return to_date(local_time(utc_time, time_zone))


def day_start_in_utc(day: Column, time_zone: str) -> Column:
    """Return the UTC timestamp at which ``day`` begins in ``time_zone``."""
    return convert_timezone(lit(time_zone), lit("UTC"), day.cast("timestamp_ntz"))


def day_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of the day."""
    return to_date(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour; ``date_trunc`` would convert through the session time zone."""
    return day_start(timestamp) + make_dt_interval(hours=hour(timestamp))


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def month_lag(start: Column | str, end: Column | str) -> Column:
    """Return the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    seconds = (col(end) - col(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def time_bucket(timestamp: str, bucket_size: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket. Indexes increase with time."""
    seconds = (col(timestamp) - time_literal(datetime.min)).cast("long")
    return floor(seconds / bucket_size.total_seconds())
