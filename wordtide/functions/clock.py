"""UTC time bucketing on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by elapsed time, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of a timestamp's period, counted from the epoch and negative before 1970."""
    start_micros = unix_micros(period_start(timestamp, period))
    return call_function("div", start_micros, lit(to_micros(period)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(timestamp, HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))
