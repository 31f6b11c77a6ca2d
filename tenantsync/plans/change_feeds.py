"""Merge change data capture (CDC) feeds that contain both upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync.operators.columns import conform_types
from tenantsync.operators.extract import extract_full, list_tenants
from tenantsync.operators.joins import join_by_key
from tenantsync.plans.loading import (
    check_schema_drift,
    stage_changes,
    write_latest_changes,
)
from tenantsync.runtime import run_concurrently
from tenantsync.sources.catalog import TableSpec
from tenantsync.warehouse import Warehouse


def merge_feed(
    warehouse: Warehouse,
    table: TableSpec,
    changes: DataFrame,
    order_by: Sequence[str],
    delete_marker: str,
) -> None:
    """Apply a batch of changes containing the table's columns and a boolean ``delete_marker`` column, true for deletes.

    The latest change for each key, ordered by ``order_by``, is applied. Deletes are stored as tombstones in a separate
    table, so a late-arriving older version never restores a deleted key. Batches are therefore idempotent and can
    arrive in any order. No watermarks are used, and rolling back the landing table does not roll back the tombstones.
    """
    landing = warehouse.landing(table)
    keys = table.row_key
    version_order = table.ordering(order_by)
    cleaned_df = extract_full(
        changes.withColumn(delete_marker, F.col(delete_marker).eqNullSafe(True)),
        table,
        carried=[delete_marker],
    )
    conformed_df = conform_types(
        cleaned_df,
        table.landing_types
        | {delete_marker: cleaned_df.schema[delete_marker].dataType},
    )
    staged_df = stage_changes(conformed_df, warehouse.stage(table))
    if not staged_df.filter(" OR ".join(f"{key} IS NULL" for key in keys)).isEmpty():
        raise ValueError(f"Changes can't be merged into {table}: null key")
    tenants = list_tenants(staged_df)
    check_schema_drift(landing, table, tenants)

    tombstones = warehouse.tombstones(table)
    deletes = staged_df.filter(delete_marker).select(*keys, *order_by)
    tombstones.create(deletes.schema)
    prior_deletes = join_by_key(
        tombstones.read(), staged_df.select(*keys), keys, "left_semi"
    ).withColumn(delete_marker, F.lit(True))
    all_changes = staged_df.unionByName(prior_deletes, allowMissingColumns=True)
    write_tasks = [
        lambda: write_latest_changes(deletes, tombstones, keys, version_order),
        lambda: write_latest_changes(
            all_changes, landing, keys, version_order, tenants, delete_marker
        ),
    ]
    for target, batch in zip(
        (tombstones, landing),
        run_concurrently(warehouse.spark, write_tasks),
        strict=True,
    ):
        target.publish(batch)
