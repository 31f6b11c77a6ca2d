"""Consolidate landing rows across tenants."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.text import concat_matching_names
from tenantsync.functions.uuids import is_uuid, uuid_bytes
from tenantsync.operators.columns import uuid_to_binary
from tenantsync.operators.extract import filter_by_tenants
from tenantsync.operators.joins import join_by_key
from tenantsync.sources.catalog import TableSpec

CHANGE = "change"


def align_columns(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select the tenant and the source table's columns in catalog order, filling missing columns with nulls."""
    missing = [column for column in table.columns if column.name not in df.columns]
    null_columns = {
        column.name: F.lit(None).cast(column.landing_type).alias(column.name)
        for column in missing
    }
    expected = [TENANT, *table.column_names]
    return (
        df
        if df.columns == expected
        else df.select(*(null_columns.get(name, name) for name in expected))
    )


def has_usable_uuids(uuid_columns: Collection[str]) -> Column:
    """Return whether every given column is null or a valid UUID. The result is never null."""
    return reduce(
        and_,
        (F.isnull(name) | is_uuid(F.col(name)) for name in uuid_columns),
        F.lit(True),
    )


def filter_valid_uuid_rows(
    df: DataFrame, uuid_columns: Collection[str], observation: Observation | None = None
) -> DataFrame:
    """The rows without a malformed UUID, with UUIDs as 16 bytes so that their spelling no longer counts.

    ``left_out`` observes the ``tenants`` of the other rows, with an empty name for a null one.
    """
    converted = {name: uuid_bytes(F.col(name)) for name in uuid_columns}
    flagged = df.withColumn("_usable", has_usable_uuids(uuid_columns))
    if observation is not None:
        tenants = F.collect_set(
            F.when(~F.col("_usable"), F.coalesce(TENANT, F.lit("")))
        )
        flagged = flagged.observe(observation, tenants.alias("tenants"))
    return flagged.filter("_usable").drop("_usable").withColumns(converted)


def should_keep_duplicates(tenants: Collection[str] | None) -> bool:
    """Return whether exactly one tenant is listed, in which case there is nothing to union and duplicates are kept."""
    return tenants is not None and len(set(tenants)) == 1


def union_tenants(
    df: DataFrame,
    uuid_columns: Collection[str] = (),
    tenants: Collection[str] | None = None,
) -> DataFrame:
    """Union the rows of the listed tenants (all by default) and drop the tenant column.

    Rows are deduplicated unless :func:`should_keep_duplicates` is true. UUIDs are converted to 16-byte binary, and a
    malformed UUID fails the job. ``ConsolidatedTable`` quarantines such rows first.
    """
    if tenants is not None and not tenants:
        raise ValueError("There are no tenants to unite")
    combined = uuid_to_binary(filter_by_tenants(df, tenants), uuid_columns).drop(TENANT)
    return combined if should_keep_duplicates(tenants) else combined.distinct()


def with_lineage(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's source tenants and occurrence count."""
    grouped = df.groupBy(*_values(df)).agg(
        F.collect_set(TENANT).alias("_holders"), F.count("*").alias("copies")
    )
    return grouped.select(
        *_values(df),
        F.array_join(F.sort_array("_holders"), "|").alias("tenants"),
        F.size("_holders").cast("bigint").alias("tenant_count"),
        "copies",
    )


def resolve_by_majority(df: DataFrame, key: str) -> DataFrame:
    """Return the variant found in the most tenants for each key. Ties are broken by ascending value, nulls last."""
    value_columns = _values(df, key)
    tenant_variants = df.distinct()
    votes = tenant_variants.groupBy(key, *value_columns).agg(
        F.count("*").alias("votes")
    )
    sort_key = F.struct(
        -F.col("votes"),
        *(part for name in value_columns for part in (F.isnull(name), name)),
    )
    resolved = votes.groupBy(key).agg(
        F.min_by(F.struct(*value_columns, "votes"), sort_key).alias("winner")
    )
    tenant_counts = df.groupBy(key).agg(F.count_distinct(TENANT).alias("tenant_count"))
    return resolved.join(tenant_counts, key).select(key, "winner.*", "tenant_count")


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that have multiple variants, and the columns in which the variants differ."""
    value_columns = _values(df, key)
    differs = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in value_columns
    }
    variants = df.drop(TENANT).distinct().groupBy(key)
    conflicts = variants.agg(
        F.count("*").alias("variants"),
        concat_matching_names(differs).alias("differing_columns"),
    )
    tenant_counts = df.groupBy(key).agg(F.count_distinct(TENANT).alias("tenant_count"))
    report = conflicts.filter("variants > 1").join(tenant_counts, key)
    return report.select(key, "variants", "tenant_count", "differing_columns")


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows to ``insert`` and ``delete`` to turn ``old_df`` into ``new_df``, in a single shuffle."""
    tagged = old_df.withColumn("_side", F.lit(1)).unionByName(
        new_df.withColumn("_side", F.lit(2))
    )
    changed = (
        tagged.groupBy(*old_df.columns)
        .agg(F.bit_or("_side").alias("_sides"))
        .filter("_sides <> 3")
    )
    return changed.select(
        F.expr(f"if(_sides = 1, 'delete', 'insert') AS {CHANGE}"), *old_df.columns
    )


def get_tenant_rows_with_overlap(df: DataFrame, tenant: str) -> DataFrame:
    """Return one tenant's distinct rows, each with the number of ``other_tenants`` that have the same row."""
    value_columns = _values(df)
    tenant_df = filter_by_tenants(df, [tenant]).drop(TENANT).distinct()
    matched = join_by_key(df, tenant_df, value_columns, "left_semi")
    return matched.groupBy(*value_columns).agg(
        (F.count_distinct(TENANT) - 1).alias("other_tenants")
    )


def _values(df: DataFrame, *keys: str) -> list[str]:
    return [name for name in df.columns if name not in (TENANT, *keys)]
