"""Strict parsing of landed strings, and string-building helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, IntegralType

# String formats of typed values in the landing area. Unlike $, the \z anchor rejects a trailing newline.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BOOLEAN_PATTERN = r"\A(?:true|false)\z"


def strict_cast(col: Column, target_type: DataType) -> Column:
    """Cast a landed string to ``target_type``, returning null for invalid values.

    Integers, dates and booleans must match their landing format exactly. A plain cast would also accept
    padding, ``yes`` for true or a year-only date, which would hide corrupt values.
    """
    parsed = col.try_cast(target_type.simpleString())
    if isinstance(target_type, IntegralType):
        return F.when(col.rlike(INTEGER_PATTERN), parsed)
    if isinstance(target_type, DateType):
        return F.when(col.rlike(DATE_PATTERN) & ~col.startswith("0000"), parsed)
    if isinstance(target_type, BooleanType):
        return F.when(col.rlike(BOOLEAN_PATTERN), parsed)
    return parsed


def is_valid_npi(npi: Column) -> Column:
    """Check whether a National Provider Identifier is ten ASCII digits and not all zeros. Null is invalid."""
    return npi.isNotNull() & npi.rlike(r"\A(?!0{10})[0-9]{10}\z")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated and in order, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def string_sql(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier_sql(name: str) -> str:
    """Escape and quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
