"""Projections: cleaning rules, landing types, UUID conversion and column mappings."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tenantsync.functions import cleaning
from tenantsync.functions.text import concat_matching_names, strict_cast
from tenantsync.functions.uuids import is_uuid, uuid_bytes


class ColumnMapping(NamedTuple):
    """Source-to-target mapping for one output column. Types are Spark DDL strings, such as ``decimal(12,2)``."""

    source: str
    source_type: str
    target: str
    target_type: str


def nested_to_json(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Serialize nested columns to JSON strings. Columns that are already strings are left unchanged."""
    nested_columns = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, cleaning.NESTED_TYPES)
    ]
    return (
        df.withColumns(
            {name: cleaning.to_lossless_json(name) for name in nested_columns}
        )
        if nested_columns
        else df
    )


def replace_future_dates(
    df: DataFrame,
    columns: Collection[str] = ("dob",),
    cutoff: date = cleaning.DOB_LIMIT,
    sentinel: date = cleaning.DOB_SENTINEL,
) -> DataFrame:
    """Replace dates later than ``cutoff`` with the sentinel."""
    replacements = {
        name: cleaning.replace_future_date(F.col(name), cutoff, sentinel)
        for name in columns
    }
    return df.withColumns(replacements) if replacements else df


def conform_types(
    df: DataFrame, types: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Cast every column to timestamp, decimal or string, as specified in ``types`` or inferred from its Spark type."""
    converted = {}
    for field in df.schema:
        target_type = (types or {}).get(field.name) or cleaning.landing_type(
            field.dataType
        )
        if target_type != field.dataType:
            converted[field.name] = cleaning.to_landing_type(
                F.col(field.name), field.dataType, target_type
            )
    return df.withColumns(converted) if converted else df


def uuid_to_binary(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert UUIDs to 16-byte binary. A malformed UUID fails the job, since nulling it could merge distinct rows."""
    converted = {}
    for name in columns:
        uuid_col = F.col(name)
        error_expr = F.raise_error(f"Column {name} holds a malformed UUID")
        converted[name] = F.when(~is_uuid(uuid_col), error_expr).otherwise(
            uuid_bytes(uuid_col)
        )
    return df.withColumns(converted)


def binary_to_hex(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert binary columns to uppercase hex strings."""
    return df.withColumns({name: F.hex(name) for name in columns})


def apply_mapping(
    df: DataFrame,
    mappings: Sequence[tuple[str, str, str, str]],
    failures: str | None = None,
) -> DataFrame:
    """Select, rename and cast columns, in the order of the mappings (see :class:`ColumnMapping`).

    Raises immediately if a source column is missing or doesn't match its declared type. If ``failures`` is given,
    values that fail to cast become null, and a final column with that name lists each row's failed source
    columns. Otherwise Spark's default cast applies.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    select_exprs, cast_failures = [], {}
    for mapping in map(ColumnMapping._make, mappings):
        source_type, target_type = map(
            DataType.fromDDL, (mapping.source_type, mapping.target_type)
        )
        if mapping.source not in actual_types:
            raise ValueError(
                f"Mapped column {mapping.source} is missing; there are {df.columns}"
            )
        if actual_types[mapping.source] != source_type:
            actual_type = actual_types[mapping.source].simpleString()
            raise TypeError(
                f"Mapped column {mapping.source} is {actual_type}, not {mapping.source_type}"
            )
        value = source = F.col(mapping.source)
        if target_type != source_type and failures is None:
            value = source.cast(target_type)
        elif target_type != source_type:
            is_string = isinstance(source_type, StringType)
            value = (
                strict_cast(source, target_type)
                if is_string
                else source.try_cast(target_type)
            )
            cast_failures[mapping.source] = source.isNotNull() & value.isNull()
        select_exprs.append(value.alias(mapping.target))
    if failures is not None:
        select_exprs.append(concat_matching_names(cast_failures).alias(failures))
    return df.select(*select_exprs)
