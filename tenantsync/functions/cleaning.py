"""Data cleaning and type conversion rules for extraction and landing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tenantsync.functions.timestamps import to_utc_timestamp_ntz

# Birth dates after the limit are data entry errors and are replaced with the sentinel.
DOB_LIMIT = date(2100, 1, 1)
DOB_SENTINEL = date(1900, 1, 1)

NESTED_TYPES = (ArrayType, MapType, StructType)

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_lossless_json(col: Column | str) -> Column:
    """Serialize a nested column to compact JSON, preserving null fields, null elements and microseconds."""
    return F.to_json(col, _LOSSLESS_JSON)


def replace_future_date(
    col: Column, cutoff: date = DOB_LIMIT, sentinel: date = DOB_SENTINEL
) -> Column:
    """Replace dates after ``cutoff`` with ``sentinel``. The cutoff date itself and nulls are unchanged."""
    return F.when(
        col > F.expr(f"DATE '{cutoff}'"), F.expr(f"DATE '{sentinel}'")
    ).otherwise(col)


def landing_type(source_type: DataType) -> DataType:
    """Return the landing type: TIMESTAMP_NTZ for timestamps, the same type for decimals, and string otherwise."""
    if isinstance(source_type, (TimestampType, TimestampNTZType)):
        return TimestampNTZType()
    return source_type if isinstance(source_type, DecimalType) else StringType()


def to_landing_type(
    col: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Convert a column for landing: zoned timestamps to UTC TIMESTAMP_NTZ, nested values to JSON, binary to hex."""
    if isinstance(source_type, NESTED_TYPES):
        return to_lossless_json(col)
    if isinstance(source_type, BinaryType):
        return F.hex(col)
    if isinstance(source_type, TimestampType):
        col = to_utc_timestamp_ntz(col)
    return col.cast(target_type.simpleString())
