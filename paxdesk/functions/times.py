"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert such values through the session time zone, shifting those
that fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def plus_micros(timestamp: Column, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp + F.expr("INTERVAL 1 MICROSECOND") * micros


def from_epoch_micros(micros: Column | int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return plus_micros(_epoch(), micros)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def floor_time(timestamp: Column, bucket_micros: int) -> Column:
    """Round a timestamp down to the start of its bucket of ``bucket_micros`` microseconds."""
    return plus_micros(
        timestamp, -F.pmod(epoch_micros(timestamp), F.lit(bucket_micros))
    )


def month_number(timestamp: Column | str) -> Column:
    """Return a month index counted from year 0, so that consecutive months differ by 1."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def format_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
