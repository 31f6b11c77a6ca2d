"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` first interpret a TIMESTAMP_NTZ value in the session
time zone, which shifts times that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_sql(timestamp: datetime, with_timezone: bool = False) -> str:
    """Format a naive UTC datetime as a TIMESTAMP_NTZ SQL literal, or TIMESTAMP_LTZ if ``with_timezone`` is set."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"Expected a UTC wall time without a zone, got {timestamp}")
    formatted = timestamp.isoformat(sep=" ")
    return (
        f"TIMESTAMP_LTZ '{formatted}Z'"
        if with_timezone
        else f"TIMESTAMP_NTZ '{formatted}'"
    )


def timestamp_ntz_literal(timestamp: datetime, with_timezone: bool = False) -> Column:
    """Create a literal column from a naive UTC datetime. ``lit`` would interpret it in the system time zone."""
    return F.expr(timestamp_sql(timestamp, with_timezone))


def to_utc_timestamp_ntz(col: Column | str) -> Column:
    """Convert a zoned timestamp to TIMESTAMP_NTZ in UTC, with microsecond precision."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(col), timestamp_ntz_literal(_EPOCH)
    )


def whole_units_between(
    start: Column, end: Column, unit: timedelta = _MICROSECOND
) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated towards zero."""
    return F.call_function("div", end - start, F.lit(unit))


def time_bucket_index(col: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing a timestamp, counted from the Unix epoch."""
    epoch_micros = whole_units_between(timestamp_ntz_literal(_EPOCH), col)
    bucket_micros = F.lit(bucket_size // _MICROSECOND)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def hour_start(col: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return col.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(col)
    )


def format_date(col: Column) -> Column:
    """Format a date or timestamp as yyyy-MM-dd."""
    return col.cast("date").cast("string")


def format_month(col: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.substring_index(format_date(col), "-", 2)
