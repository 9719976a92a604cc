"""Arithmetic and formatting for the fleet's local timestamps.

Servers log wall-clock times without a time zone. These expressions never use the session time
zone, so a daylight saving change on the cluster cannot shift a backup's timestamp.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if value.tzinfo is not None:
        raise ValueError(
            f"Fleet times are local and have no zone, but got {value.isoformat()}"
        )
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal, so sums are order-independent."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00."""
    return (seconds_between(timestamp_ntz_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "long"
    )


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    micros = epoch_micros(timestamp)
    width_micros = F.lit(width // _MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a timestamp for script file names, e.g. ``20240105_150405``."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " -:", "_")


def format_header_timestamp(timestamp: Column) -> Column:
    """A time as it appears in script headers: ``Jan  5 2024  3:04:05:007PM``."""
    return F.format_string(
        "%s %2d %04d %2d:%02d:%02d:%03d%s",
        F.monthname(timestamp),
        F.day(timestamp),
        F.year(timestamp),
        (F.hour(timestamp) + 11) % 12 + 1,
        F.minute(timestamp),
        F.second(timestamp),
        F.pmod(time_bucket(timestamp, timedelta(milliseconds=1)), F.lit(1000)),
        F.when(F.hour(timestamp) < 12, "AM").otherwise("PM"),
    )
