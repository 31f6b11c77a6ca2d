"""Sync a source table to its landing tables.

Data and watermarks are written separately. Data is always written first, and watermarks are computed from the rows
written, never from wall-clock time. If a run stops between the two writes, the next run extracts the same rows
again, which every load method handles idempotently.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators.extract import prepare_landing_rows, filter_by_tenants
from tenantsync.operators.joins import join_by_key
from tenantsync.operators.marks import Watermarks, filter_after_watermarks, cursor_time
from tenantsync.operators.merge import (
    BLOCKS_UPDATE,
    challenged_rows,
    get_latest_versions,
    filter_unblocked_keys,
)
from tenantsync.operators.reconcile import DELETED
from tenantsync.runtime import collect_control_rows, materialize
from tenantsync.sources.catalog import LoadMethod, TableSpec
from tenantsync.warehouse import Batch, BatchId, StoredTable, Warehouse
from tenantsync.warehouse.table import POSITION

# Key in a landing version's metadata that holds a per-tenant upper bound on landed cursor values.
_LANDED_THROUGH = "landed_through"


class TenantError(ValueError):
    """Raised when a load is rejected because of specific tenants' rows or landing tables."""

    def __init__(self, tenants: Collection[str], message: str):
        super().__init__(message)
        self.tenants = tenants


class LoadResult(NamedTuple):
    """The result of one load for one tenant."""

    tenant: str
    old_mark: datetime | None
    rows_extracted: int
    new_mark: datetime | None


def sync_table(
    warehouse: Warehouse,
    table: TableSpec,
    source_df: DataFrame,
    tenants: Collection[str] | None = None,
    full: bool = False,
) -> list[LoadResult]:
    """Load new data using the table's load method, then advance the watermarks.

    If ``tenants`` is omitted, all tenants with source rows are loaded. A listed tenant with no rows gets an empty
    landing table if it has none, and a full load truncates its existing one. ``full`` forces a full load, which
    picks up the late commits and deletes that incremental loads miss.
    """
    loads = load_data(warehouse, table, source_df, tenants, full)
    store_watermarks(warehouse, table, loads)
    return loads


def load_data(
    warehouse: Warehouse,
    table: TableSpec,
    source_df: DataFrame,
    tenants: Collection[str] | None = None,
    full: bool = False,
) -> list[LoadResult]:
    """Run the load step of :func:`sync_table` without storing the watermarks."""
    landing = warehouse.landing(table)
    watermarks = warehouse.status.marks(table)
    requested_tenants = tenants or ()
    filtered_df = filter_by_tenants(source_df, tenants)
    if full or table.method is LoadMethod.FULL:
        batch = load_full(
            prepare_landing_rows(filtered_df, table), landing, requested_tenants
        )
        return _summarize_batch(landing, batch, table, watermarks, requested_tenants)

    incremental_df = prepare_landing_rows(
        filter_after_watermarks(filtered_df, table.cursor, watermarks, tenants=tenants),
        table,
    )
    if table.method is LoadMethod.MERGE:
        return merge_batch(
            warehouse, table, incremental_df, watermarks, requested_tenants
        )
    return append_pending(incremental_df, landing, table, watermarks, requested_tenants)


def store_watermarks(
    warehouse: Warehouse, table: TableSpec, loads: Collection[LoadResult]
) -> None:
    warehouse.status.advance(
        table,
        {
            load.tenant: load.new_mark
            for load in loads
            if load.new_mark != load.old_mark
        },
    )


def land_by_tenant(
    warehouse: Warehouse,
    table: TableSpec,
    source_df: DataFrame,
    tenants: Collection[str] | None = None,
) -> None:
    """Drop and re-create the landing tables from the source, for the listed tenants or for all tenants.

    Watermarks are cleared before the load and stored after it, so an interruption cannot lose data.
    """
    landing = warehouse.landing(table)
    prepared_df = prepare_landing_rows(filter_by_tenants(source_df, tenants), table)
    if tenants_to_reset := [
        tenant
        for tenant in warehouse.status.marks(table)
        if tenants is None or tenant in tenants
    ]:
        warehouse.status.reset(table, dict.fromkeys(tenants_to_reset))
    batch = (
        landing.overwrite(prepared_df)
        if tenants is None
        else load_full(prepared_df, landing, tenants)
    )
    if table.cursor:
        store_watermarks(
            warehouse, table, _summarize_loads(landing.read_batch(batch), table, {}, ())
        )


def load_full(
    df: DataFrame, landing: StoredTable, tenants: Collection[str] = ()
) -> Batch:
    """Overwrite the tables of the tenants in ``df``, and truncate those of the other listed tenants."""
    return landing.replace(df, tenants)


def load_append(
    df: DataFrame,
    landing: StoredTable,
    table: TableSpec,
    batch_id: BatchId | None = None,
) -> None:
    """Append rows to the tenants' tables. Replaying a batch with the same ``batch_id`` is a no-op."""
    if not landing.has_applied(batch_id):
        batch = landing.write(with_delete_flag(df, landing))
        check_schema_drift(landing, table, batch.partitions)
        landing.publish(batch, batch_id=batch_id)


def stage_changes(df: DataFrame, staging_table: StoredTable) -> DataFrame:
    """Overwrite the staging table and return its rows. A merge reads them repeatedly, and a live source can change."""
    return staging_table.read_batch(staging_table.overwrite(df))


def merge_batch(
    warehouse: Warehouse,
    table: TableSpec,
    df: DataFrame,
    watermarks: Watermarks | None = None,
    tenants: Collection[str] = (),
) -> list[LoadResult]:
    """Stage and merge rows already prepared for landing. New watermarks are returned but not stored."""
    table.require_keys()
    staged_df = stage_changes(df, warehouse.stage(table))
    loads = _summarize_loads(
        staged_df, table, watermarks or {}, tenants, not_null=table.keys
    )
    landing = warehouse.landing(table)
    changed_tenants = {load.tenant for load in loads if load.rows_extracted}
    load_merge(
        staged_df,
        landing,
        table,
        changed_tenants | _find_tenants_without_table(landing, tenants),
    )
    return loads


def load_merge(
    staged_df: DataFrame,
    landing: StoredTable,
    table: TableSpec,
    tenants: Collection[str],
) -> None:
    """Upsert the staged rows, which must belong to ``tenants``, keeping the latest version of each key."""
    if tenants or not landing.exists:
        landing.publish(
            write_merge(staged_df, landing, table, tenants),
            replacing=_find_tenants_without_table(landing, tenants),
        )


def write_merge(
    staged_df: DataFrame,
    landing: StoredTable,
    table: TableSpec,
    tenants: Collection[str],
) -> Batch:
    """Write the merge result without publishing it."""
    check_schema_drift(landing, table, tenants)
    return write_latest_changes(
        with_delete_flag(staged_df, landing),
        landing,
        table.row_key,
        table.version_order(),
        tenants,
    )


def write_latest_changes(
    changes: DataFrame,
    target: StoredTable,
    keys: Sequence[str],
    order_by: Sequence[Column],
    partitions: Collection[str] | None = None,
    delete_marker: str | None = None,
) -> Batch:
    """Write the changes that supersede the target rows with the same key, and record the removal of those rows.

    Only the target's key and order columns are read, in a single scan, and no existing file is rewritten. If the
    ``delete_marker`` column is true for a superseding change, its key's rows are deleted rather than replaced.
    """
    latest_changes = get_latest_versions(changes, keys, order_by)
    if delete_marker:
        latest_changes = latest_changes.filter(~F.col(delete_marker)).drop(
            delete_marker
        )
    if not target.parts(partitions):
        return target.write(latest_changes)
    matched_rows = challenged_rows(target.locate(partitions), changes, keys, order_by)
    matched_keys = materialize(
        matched_rows.select(*keys, BLOCKS_UPDATE, POSITION), "challenged-rows"
    )
    return target.write_change(
        filter_unblocked_keys(latest_changes, matched_keys, keys),
        filter_unblocked_keys(matched_keys, matched_keys, keys),
    )


def append_pending(
    df: DataFrame,
    landing: StoredTable,
    table: TableSpec,
    watermarks: Watermarks,
    tenants: Collection[str] = (),
) -> list[LoadResult]:
    """Append rows that are past the watermarks and prepared for landing. New watermarks are returned but not stored.

    An interrupted run, a backfill or a stream may have landed some of them already. Those duplicates are removed,
    and no other landed row is affected. After a normal load, the version metadata rules out such duplicates,
    so no existing file is read.
    """
    batch = landing.write(with_delete_flag(df, landing))
    check_schema_drift(landing, table, batch.partitions)
    loads = _summarize_batch(landing, batch, table, watermarks, tenants)
    cursor_bounds = {
        tenant: datetime.fromisoformat(bound)
        for tenant, bound in landing.notes.get(_LANDED_THROUGH, {}).items()
    }
    in_sync_tenants = {
        tenant
        for tenant, bound in cursor_bounds.items()
        if tenant in watermarks and bound <= watermarks[tenant]
    }
    new_bounds = {
        load.tenant: load.new_mark
        for load in loads
        if load.rows_extracted and load.new_mark
    }
    if tenants_to_check := {
        part.partition for part in landing.parts(batch.partitions - in_sync_tenants)
    }:
        overlap_df = filter_after_watermarks(
            landing.locate(tenants_to_check),
            table.cursor,
            watermarks,
            tenants=tenants_to_check,
        )
        if overlap_loads := _summarize_loads(overlap_df, table, new_bounds, ()):
            new_bounds |= {
                load.tenant: load.new_mark for load in overlap_loads if load.new_mark
            }
            duplicates = _find_already_landed_rows(
                overlap_df, landing.read_batch(batch), table
            )
            batch = batch._replace(removals=landing.write_removal(duplicates))
    new_tenants = _find_tenants_without_table(landing, tenants)
    if batch.parts or new_tenants or not landing.exists:
        serialized_bounds = {
            tenant: bound.isoformat()
            for tenant, bound in (cursor_bounds | new_bounds).items()
        }
        landing.publish(
            batch, replacing=new_tenants, notes={_LANDED_THROUGH: serialized_bounds}
        )
    return loads


def find_drifted_tenants(landing: StoredTable, table: TableSpec) -> list[str]:
    """Return the tenants whose stored schema differs from the source's in column names or landing types."""
    expected_types = table.landing_types
    metadata_columns = {TENANT, DELETED} - expected_types.keys()
    return sorted(
        tenant
        for tenant, schema in landing.schemas().items()
        if {
            field.name: field.dataType
            for field in schema
            if field.name not in metadata_columns
        }
        != expected_types
    )


def check_schema_drift(
    landing: StoredTable, table: TableSpec, tenants: Collection[str]
) -> None:
    if drifted_tenants := sorted(
        set(find_drifted_tenants(landing, table)) & set(tenants)
    ):
        raise TenantError(
            drifted_tenants,
            f"The landing tables of {drifted_tenants} no longer match {table}; reload them first",
        )


def with_delete_flag(df: DataFrame, landing: StoredTable) -> DataFrame:
    """Add a ``deleted`` column set to false if any landing table has that column and ``df`` does not."""
    has_delete_flag = any(
        DELETED in schema.names for schema in landing.schemas().values()
    )
    return (
        df.withColumn(DELETED, F.lit(False))
        if has_delete_flag and DELETED not in df.columns
        else df
    )


def _find_tenants_without_table(
    landing: StoredTable, tenants: Collection[str]
) -> set[str]:
    return set(tenants) - set(landing.partitions())


def _find_already_landed_rows(
    landed_df: DataFrame, incoming_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Return landed rows that match an incoming row by key, or by all columns if the key is null or undefined."""
    is_keyless = reduce(or_, map(F.isnull, table.keys), F.lit(not table.keys))
    fallback_key = F.when(is_keyless, F.struct(*table.column_names))
    join_keys = [TENANT, *table.keys, "_values"]
    incoming_keys = incoming_df.withColumn("_values", fallback_key).select(*join_keys)
    return join_by_key(
        landed_df.withColumn("_values", fallback_key),
        incoming_keys,
        join_keys,
        "left_semi",
    )


def _summarize_batch(
    landing: StoredTable,
    batch: Batch,
    table: TableSpec,
    watermarks: Watermarks,
    tenants: Collection[str],
) -> list[LoadResult]:
    loads = _summarize_loads(landing.read_batch(batch), table, watermarks, tenants)
    landing.remember_counts(batch, {load.tenant: load.rows_extracted for load in loads})
    return loads


def _summarize_loads(
    written_df: DataFrame,
    table: TableSpec,
    watermarks: Watermarks,
    tenants: Collection[str],
    not_null: Collection[str] = (),
) -> list[LoadResult]:
    max_cursor_expr = F.max(
        cursor_time(written_df, table.cursor) if table.cursor else F.lit(None)
    )
    null_key_count_expr = F.count_if(reduce(or_, map(F.isnull, not_null), F.lit(False)))
    loads = {
        tenant: LoadResult(tenant, watermarks.get(tenant), 0, watermarks.get(tenant))
        for tenant in tenants
    }
    tenant_stats = collect_control_rows(
        written_df.groupBy(TENANT).agg(
            F.count("*"), max_cursor_expr, null_key_count_expr
        ),
        "tenants",
    )
    if rejected_tenants := sorted(
        tenant for tenant, _, _, null_key_count in tenant_stats if null_key_count
    ):
        raise TenantError(
            rejected_tenants,
            f"Rows of {rejected_tenants} can't be merged into {table}: null key",
        )
    for tenant, row_count, max_cursor, _ in tenant_stats:
        old_watermark = watermarks.get(tenant)
        loads[tenant] = LoadResult(
            tenant,
            old_watermark,
            row_count,
            max(filter(None, (old_watermark, max_cursor)), default=None),
        )
    return [loads[tenant] for tenant in sorted(loads)]
