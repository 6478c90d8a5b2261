"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing the timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width = F.lit(micros(bucket_size))
    return F.call_function("div", epoch_micros - F.pmod(epoch_micros, width), width)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))
