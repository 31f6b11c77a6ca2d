"""Reconciliation of a source table against its landing table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.hashing import row_hash
from tenantsync.functions.text import concat_matching_names
from tenantsync.functions.uuids import normalize_id
from tenantsync.operators.extract import prepare_landing_rows, list_tenants, tenant_in
from tenantsync.operators.joins import join_by_key
from tenantsync.operators.marks import Watermarks, with_watermarks
from tenantsync.runtime import materialize
from tenantsync.sources.catalog import TableSpec

DELETED = "deleted"


def compare_rows(
    source_df: DataFrame, landed_df: DataFrame, table: TableSpec, watermarks: Watermarks
) -> DataFrame:
    """Return the keys that are ``missing``, ``deleted``, ``duplicated`` or ``different`` in the landing table.

    ``pending`` indicates whether the next load will extract the source row; if not, the mismatch needs a repair.
    The source must have one row per key. Landed rows with a null key are ignored.
    """
    keys = table.row_key
    value_columns = [name for name in table.column_names if name not in keys]
    expected_df = prepare_landing_rows(source_df, table).select(
        *keys, F.struct(*value_columns).alias("expected")
    )
    by_key = landed_df.dropna(subset=keys).groupBy(*keys)
    actual_df = by_key.agg(
        F.count("*").alias("copies"),
        F.any_value(F.struct(*value_columns)).alias("found"),
    )
    finding = F.expr(
        """CASE WHEN copies IS NULL THEN 'missing' WHEN expected IS NULL THEN 'deleted'
                WHEN copies > 1 THEN 'duplicated' WHEN expected <> found THEN 'different' END"""
    )
    findings = (
        expected_df.join(actual_df, keys, "full")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )
    differing_columns = concat_matching_names(
        {
            name: F.expr(f"expected.{name} IS DISTINCT FROM found.{name}")
            for name in value_columns
        }
    )
    return with_watermarks(findings, watermarks).select(
        *keys,
        "finding",
        F.when(F.col("finding") == "different", differing_columns).alias(
            "differing_columns"
        ),
        F.expr(
            f"expected IS NOT NULL AND (mark IS NULL OR expected.{table.cursor} > mark) IS TRUE AS pending"
        ),
    )


def compute_control_totals(
    source_df: DataFrame,
    landed_df: DataFrame,
    ranges: Sequence[Column],
    amount_column: str,
    hash_columns: Sequence[str],
) -> DataFrame:
    """Compute row counts, amount totals and checksums for both sides per tenant and range, without a join.

    Each checksum covers the row count and the sums of two independent 64-bit hashes of ``hash_columns``.
    Hashes are summed rather than XORed so that duplicate rows don't cancel out.
    """

    def hash_rows(df: DataFrame, side: str) -> DataFrame:
        hashes = [
            row_hash(df, hash_columns, seed).cast("decimal(20,0)").alias(f"_hash{seed}")
            for seed in (1, 2)
        ]
        return df.select(
            TENANT,
            *ranges,
            F.lit(side).alias("_side"),
            F.col(amount_column).alias("_amount"),
            *hashes,
        )

    def build_aggregates(side: str) -> list[Column]:
        side_filter = f"FILTER (WHERE _side = '{side}')"
        checksum_input = f"concat_ws(':', count(*) {side_filter}, sum(_hash1) {side_filter}, sum(_hash2) {side_filter})"
        return [
            F.expr(f"count(*) {side_filter} AS {side}_rows"),
            F.expr(f"coalesce(sum(_amount) {side_filter}, 0) AS {side}_amount"),
            F.expr(f"sha2({checksum_input}, 256) AS {side}_checksum"),
        ]

    combined_df = hash_rows(source_df, "source").unionByName(
        hash_rows(landed_df, "landed")
    )
    group_columns = combined_df.columns[: 1 + len(ranges)]
    totals = combined_df.groupBy(*group_columns).agg(
        *build_aggregates("source"), *build_aggregates("landed")
    )
    total_columns = ["source_rows", "landed_rows", "source_amount", "landed_amount"]
    checksum_exprs = [
        "source_checksum = landed_checksum AS matches",
        "source_checksum",
        "landed_checksum",
    ]
    return totals.selectExpr(*group_columns, *total_columns, *checksum_exprs)


def flag_deleted(
    landed_df: DataFrame, source_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Set the ``deleted`` flag on landed rows whose key no longer exists in the source.

    UUID keys are compared ignoring hyphens and case. Rows with a null key are never flagged. Neither are rows
    of a tenant with no source rows, because an empty read does not prove they were deleted.
    """
    normalized_keys = [
        normalize_id(F.col(name)).alias(name) if name in table.uuid_columns else name
        for name in table.row_key
    ]
    join_key = F.struct(*normalized_keys).alias("_key")
    source_keys = (
        prepare_landing_rows(source_df, table)
        .select(join_key)
        .distinct()
        .withColumn("_alive", F.lit(True))
    )
    joined_df = join_by_key(landed_df.select("*", join_key), source_keys, ["_key"])
    conditions = [
        F.isnull("_alive"),
        tenant_in(list_tenants(source_df)),
        *map(F.isnotnull, table.keys),
    ]
    return joined_df.withColumn(DELETED, reduce(and_, conditions)).drop(
        "_key", "_alive"
    )


def drop_soft_deleted(landed_df: DataFrame, table: TableSpec) -> DataFrame:
    """Filter out soft-deleted rows and drop the ``deleted`` flag, unless it is one of the source's own columns."""
    if DELETED in table.column_names or DELETED not in landed_df.columns:
        return landed_df
    return landed_df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)


def compute_key_churn(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Count the rows in two table snapshots and the distinct keys added and removed, per tenant."""
    combined_df = before.selectExpr(TENANT, key, "false AS is_after").union(
        after.selectExpr(TENANT, key, "true")
    )
    per_key = combined_df.groupBy(TENANT, key).agg(
        F.expr("count_if(NOT is_after) AS before"),
        F.expr("count_if(is_after) AS after"),
    )
    return per_key.groupBy(TENANT).agg(
        F.expr("sum(before) AS rows_before"),
        F.expr("sum(after) AS rows_after"),
        F.expr(f"count({key}) FILTER (WHERE before = 0) AS ids_added"),
        F.expr(f"count({key}) FILTER (WHERE after = 0) AS ids_removed"),
    )


def spot_check(
    source_df: DataFrame,
    landed_df: DataFrame,
    table: TableSpec,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` source rows per tenant and look each up in the landing table.

    Rows are ranked by a hash of their key, so the sample is uniform and independent of row order. Spark
    keeps only the top ``sample_size`` rows per tenant and task before the shuffle.
    """
    keys = table.row_key
    sample_window = Window.partitionBy(TENANT).orderBy(
        F.xxhash64(F.lit(seed), *keys), *table.keys
    )
    ranked_df = source_df.withColumn("sample_no", F.row_number().over(sample_window))
    sample_df = materialize(
        ranked_df.filter(F.col("sample_no") <= sample_size), "spot-check"
    )
    matches_by_key = join_by_key(
        landed_df, sample_df.select(*keys), keys, "left_semi"
    ).groupBy(*keys)
    landed_stats = matches_by_key.agg(
        F.count("*").alias("landed_rows"),
        F.max(table.cursor).alias(f"landed_{table.cursor}"),
    )
    tenant_counts = source_df.groupBy(TENANT).agg(F.count("*").alias("tenant_rows"))
    return (
        sample_df.join(landed_stats, keys, "left")
        .fillna({"landed_rows": 0})
        .join(tenant_counts, TENANT)
    )
