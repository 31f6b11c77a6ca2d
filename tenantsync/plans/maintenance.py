"""Landing table repair and maintenance, plus tenant onboarding and offboarding."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators.extract import (
    between,
    prepare_landing_rows,
    list_tenants,
    tenant_in,
)
from tenantsync.operators.reconcile import DELETED, flag_deleted
from tenantsync.plans.loading import (
    find_drifted_tenants,
    land_by_tenant,
    check_schema_drift,
    with_delete_flag,
)
from tenantsync.runtime import collect_control_rows
from tenantsync.sources.catalog import CREATED_AT, TableSpec
from tenantsync.sources.mapping import Assignment, Target
from tenantsync.warehouse import Warehouse
from tenantsync.warehouse.layout import STATUS_VERSION
from tenantsync.warehouse.table import FILE_SIZE
from tenantsync.warehouse.updates import find_matching_parts

SMALL_FILE_BYTES = 32 * 1024 * 1024
COMPACTED_FILE_BYTES = 128 * 1024 * 1024


class OffboardingResult(NamedTuple):
    """The result of ``ConsolidatedTable.retract`` for each consolidated table, and the paths to purge."""

    held_rows: dict[TableSpec, DataFrame]
    paths_to_purge: list[str]


def backfill(
    warehouse: Warehouse,
    table: TableSpec,
    source_df: DataFrame,
    start: datetime,
    end: datetime,
    column: str = CREATED_AT,
) -> None:
    """Replace the landed rows in ``[start, end)`` with the source rows, leaving watermarks unchanged.

    Tenants with no source rows keep their data. For large tables, only files with rows in the range are rewritten.
    """
    if start >= end:
        raise ValueError(f"The range from {start} to {end} is empty")
    landing = warehouse.landing(table)
    tenants = list_tenants(source_df)
    check_schema_drift(landing, table, tenants)
    backfill_df = prepare_landing_rows(
        source_df.filter(between(source_df, column, start, end)), table
    )
    backfill_df = with_delete_flag(backfill_df, landing)
    affected_parts = find_matching_parts(
        landing, lambda df: df.filter(between(df, column, start, end)), tenants
    )
    if affected_parts:
        landed_df = with_delete_flag(landing.read_parts(affected_parts), landing)
        backfill_df = backfill_df.unionByName(
            landed_df.filter(F.isnull(column) | ~between(landed_df, column, start, end))
        )
    landing.publish(landing.write(backfill_df), retiring=affected_parts)


def reload_drifted(
    warehouse: Warehouse, table: TableSpec, source_df: DataFrame
) -> list[str]:
    """Re-create the landing tables whose columns no longer match the source. Returns their tenants."""
    drifted_tenants = find_drifted_tenants(warehouse.landing(table), table)
    if drifted_tenants:
        land_by_tenant(warehouse, table, source_df, drifted_tenants)
    return drifted_tenants


def propagate_deletes(
    warehouse: Warehouse, table: TableSpec, source_df: DataFrame
) -> None:
    """Rewrite the landing tables with a ``deleted`` flag. Consolidation excludes these soft-deleted rows."""
    if DELETED in table.column_names:
        raise ValueError(f"{table} has a column of its own named {DELETED}")
    landing = warehouse.landing(table)
    check_schema_drift(landing, table, landing.partitions())
    landing.replace(
        flag_deleted(landing.read(), source_df, table), landing.partitions()
    )


def roll_back(warehouse: Warehouse, table: TableSpec) -> None:
    """Roll back the latest change to a landing table and restore the watermarks from before that change.

    Watermarks are restored first, so a failure between the two steps only causes some rows to be re-extracted.
    """
    landing = warehouse.landing(table)
    if not landing.can_roll_back:
        raise LookupError(f"The landing of {table} has no change to undo")
    warehouse.status.restore(table, landing.notes[STATUS_VERSION])
    landing.roll_back()


def compact(
    warehouse: Warehouse, table: TableSpec, small_file_bytes: int = SMALL_FILE_BYTES
) -> int:
    """Drop rows superseded by merges and compact small files. Return the number of files replaced.

    Small files are replaced atomically, and only if every tenant's row count matches. Each tenant gets one file or,
    depending on its data size, several evenly sized cursor ranges, so later reads can skip files by time.
    """
    landing = warehouse.landing(table)
    check_schema_drift(landing, table, landing.partitions())
    replaced_count = landing.fold_removals()
    small_files = landing.find_files(
        lambda df: df.filter(F.col(FILE_SIZE) < small_file_bytes)
    )
    file_counts = Counter(file.partition for file in small_files)
    files_to_compact = [file for file in small_files if file_counts[file.partition] > 1]
    if not files_to_compact:
        return replaced_count
    expected_counts, sizes = Counter(), Counter()
    for file in files_to_compact:
        expected_counts[file.partition] += small_files[file]
        sizes[file.partition] += file.size
    sort_columns = [TENANT, table.cursor] if table.cursor else [TENANT]
    is_large_tenant = tenant_in(
        [tenant for tenant, size in sizes.items() if size > COMPACTED_FILE_BYTES]
    )
    range_key = F.when(
        is_large_tenant, F.struct(*sort_columns, F.monotonically_increasing_id())
    )
    df = landing.read_parts(files_to_compact).withColumn("_place", range_key)
    partitioned_df = df.repartitionByRange(
        math.ceil(sizes.total() / COMPACTED_FILE_BYTES), TENANT, "_place"
    ).drop("_place")
    batch = landing.write(partitioned_df.sortWithinPartitions(*sort_columns))
    actual_counts = dict(
        collect_control_rows(
            landing.read_batch(batch).groupBy(TENANT).count(), "tenants"
        )
    )
    if actual_counts != expected_counts:
        raise RuntimeError(
            f"Compacting {table} would change row counts from {dict(expected_counts)} to {actual_counts}"
        )
    landing.publish(batch, retiring=files_to_compact)
    return replaced_count + len(files_to_compact)


def onboard(
    warehouse: Warehouse,
    table: TableSpec,
    target: Target,
    source_df: DataFrame,
    tenant: str,
) -> None:
    """Land one tenant and add its rows to the consolidated table. No other tenant is read or rewritten."""
    land_by_tenant(warehouse, table, source_df, [tenant])
    warehouse.consolidated(target, table).extend(
        warehouse.landing(table).read([tenant])
    )


def offboard(
    warehouse: Warehouse, assignments: Iterable[Assignment], tenant: str
) -> OffboardingResult:
    """Remove a tenant's watermarks, its staged and landed rows, and the consolidated rows no other tenant shares.

    Its landing tables are dropped last because they identify the consolidated rows to remove. The version history
    of every affected table is then cleared, so a rollback cannot restore the tenant. No files are deleted here; the
    returned paths cover every file containing the tenant's rows or watermarks and can be purged immediately.
    """
    warehouse.status.forget(tenant)
    result = OffboardingResult({}, warehouse.status.unused_paths())
    for assignment in assignments:
        table = assignment.table
        landing = warehouse.landing(table)
        shared_tables = [warehouse.stage(table), warehouse.tombstones(table)]
        affected_tables = [landing, *shared_tables]
        consolidated = assignment.target and warehouse.consolidated(
            assignment.target, table
        )
        if consolidated and consolidated.rows.exists:
            landed_df = landing.read({tenant, *assignment.consolidated_tenants})
            result.held_rows[table] = consolidated.retract(landed_df, tenant)
            affected_tables += [
                consolidated.rows,
                consolidated.quarantine,
                consolidated.changes,
            ]
        for shared_table in shared_tables:
            if shared_table.exists:
                shared_table.overwrite(
                    shared_table.read().filter(F.col(TENANT) != tenant)
                )
        landing.drop(tenant)
        for affected_table in affected_tables:
            if affected_table.exists:
                affected_table.forget_history()
                result.paths_to_purge.extend(affected_table.unused_paths())
    return result
