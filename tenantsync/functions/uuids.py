"""UUID validation and conversion. UUIDs are strings in the landing area and 16-byte binary once consolidated."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_hyphens(col: Column) -> Column:
    return F.replace(col, F.lit("-"))


def is_uuid(col: Column) -> Column:
    """Check whether a string is exactly 32 hex digits, ignoring case and hyphens."""
    return _strip_hyphens(col).rlike(r"\A\p{XDigit}{32}\z")


def is_canonical_uuid(col: Column) -> Column:
    """Check whether a string is lowercase hex in the hyphenated 8-4-4-4-12 format."""
    return col.rlike(r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")


def uuid_bytes(col: Column) -> Column:
    """Convert a UUID string to 16-byte binary. The input must satisfy :func:`is_uuid`."""
    return F.unhex(_strip_hyphens(col))


def normalize_id(col: Column) -> Column:
    """Remove hyphens and lowercase ASCII letters so that manually loaded variants of an id compare equal."""
    return F.translate(col, ascii_uppercase + "-", ascii_lowercase)
