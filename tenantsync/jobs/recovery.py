"""Jobs that repair landing tables, and failure simulations that verify recovery from an interrupted load."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.timestamps import format_month
from tenantsync.jobs.clinic import (
    DEFAULT_TARGET,
    LOAD_TIMES,
    ClinicDataset,
    split_into_batches,
    get_load_snapshots,
    union_reports,
)
from tenantsync.operators.extract import prepare_landing_rows, list_tenants
from tenantsync.operators.marks import get_watermarks_df, with_watermarks
from tenantsync.operators.reconcile import DELETED, compute_key_churn
from tenantsync.plans import loading, maintenance, replication
from tenantsync.runtime import run_concurrently
from tenantsync.sources.catalog import TableSpec
from tenantsync.sources.mapping import Assignment
from tenantsync.sources.tenants import StackedSource
from tenantsync.warehouse import Warehouse

logger = logging.getLogger(__name__)

BACKFILL_RANGE = (datetime(2024, 2, 1), datetime(2024, 3, 1))
INTERRUPTED_AT = datetime(2024, 3, 28)
OFFLINE_TENANT = "corvane"


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill patients created in February 2024 without changing other periods or the watermarks."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_patient"])
    table = clinic.table("patient")
    maintenance.backfill(warehouse, table, clinic.rows("patient"), *BACKFILL_RANGE)
    return warehouse.landing(table).read()


def full_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a full reload of patients and report the changes in row counts, IDs and watermarks per tenant."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_patient"], marks=True)
    table = clinic.table("patient")
    landing = warehouse.landing(table)
    old_version = landing.version
    old_watermarks = get_watermarks_df(warehouse.status.read(), table)
    tenants = [
        load.tenant
        for load in loading.sync_table(
            warehouse, table, clinic.rows("patient"), full=True
        )
    ]
    return (
        compute_key_churn(
            landing.read(tenants, old_version), landing.read(tenants), "id"
        )
        .join(old_watermarks.toDF(TENANT, "old_mark"), TENANT, "left")
        .join(
            get_watermarks_df(warehouse.status.read(), table).toDF(TENANT, "new_mark"),
            TENANT,
            "left",
        )
    )


def propagate_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete landed patients that were deleted at the source, which watermark-based loads cannot detect."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_patient"])
    table = clinic.table("patient")
    maintenance.propagate_deletes(warehouse, table, clinic.rows("patient"))
    return (
        warehouse.landing(table)
        .read()
        .select(TENANT, "id", "full_name", "updated_at", DELETED)
    )


def landing_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly encounter batches, roll back the last one, and return the restored rows with their watermark."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("encounter")
    loads = []
    for batch in split_into_batches(
        prepare_landing_rows(clinic.rows("encounter"), table)
    ):
        loads = loading.merge_batch(warehouse, table, batch)
        loading.store_watermarks(warehouse, table, loads)
    # An empty batch is a no-op, so rolling back after one would undo the previous merge.
    if loads:
        maintenance.roll_back(warehouse, table)
    restored_df = (
        warehouse.landing(table)
        .read()
        .select(TENANT, "id", "status", "amount", "updated_at")
    )
    return with_watermarks(restored_df, warehouse.status.marks(table))


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land observations in weekly batches, compact the files, and aggregate the result by tenant and month."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("observation")
    landing = warehouse.landing(table)
    week = F.trunc(F.col("committed_at").cast("date"), "week")
    weekly_df = prepare_landing_rows(clinic.rows("observation"), table).withColumn(
        "week", week
    )
    landing.publish(landing.write(weekly_df, split_by="week"))
    maintenance.compact(warehouse, table)
    month = F.coalesce(format_month(F.col("created_at")), F.lit("none")).alias(
        "created_month"
    )
    by_tenant_month = landing.read().groupBy(TENANT, month)
    return by_tenant_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.coalesce(F.sum(F.length("note")), F.lit(0)).alias("note_chars"),
        F.max("committed_at").alias("last_committed_at"),
    )


def append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an observation load failing between the data write and the watermark update, then rerun it twice.

    Each tenant's landed rows and watermark must match those of a single uninterrupted run.
    """
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(marks=True)
    table = clinic.table("observation")
    pre_failure_df, observations = get_load_snapshots(
        clinic.rows("observation"), [INTERRUPTED_AT]
    )
    loading.load_data(warehouse, table, pre_failure_df)
    for _ in range(2):
        loading.sync_table(_reopen_warehouse(warehouse), table, observations)
    by_tenant = warehouse.landing(table).read().groupBy(TENANT)
    counts = by_tenant.agg(
        F.count("*").alias("rows_landed"), F.count_distinct("id").alias("ids_landed")
    )
    tenants = (
        observations.select(TENANT).distinct().join(counts, TENANT, "left").fillna(0)
    )
    return tenants.join(
        get_watermarks_df(warehouse.status.read(), table), TENANT, "left"
    )


def merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an encounter merge failing before its files are published, then retry it from the staging table.

    Returns the per-tenant totals visible to readers after the failure (``stopped``) and the retry (``restarted``).
    """
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("encounter")
    initial_df, updates_df = split_into_batches(
        prepare_landing_rows(clinic.rows("encounter"), table), LOAD_TIMES[-1:]
    )
    loading.merge_batch(warehouse, table, initial_df)
    staged_df = loading.stage_changes(updates_df, warehouse.stage(table))
    loading.write_merge(
        staged_df, warehouse.landing(table), table, list_tenants(staged_df)
    )

    warehouse = _reopen_warehouse(warehouse)
    landing = warehouse.landing(table)
    staged_df = warehouse.stage(table).read()
    pre_retry_df = landing.read()
    loading.load_merge(staged_df, landing, table, list_tenants(staged_df))
    phases = union_reports(
        "phase", {"stopped": pre_retry_df, "restarted": landing.read()}
    )
    return phases.groupBy("phase", TENANT).agg(
        F.count("*").alias("encounters"),
        F.sum("amount").alias("amount_total"),
        F.max("updated_at").alias("last_updated_at"),
    )


def replicate_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one tenant's outage while replicating three tables, then resume the run once it is back online."""
    clinic = ClinicDataset(spark, data_dir)

    def build_assignment(name: str) -> Assignment:
        tenants = list_tenants(clinic.rows(name))
        return Assignment(clinic.table(name), tenants, tenants, DEFAULT_TARGET)

    table_names = ("physician", "observation", "procedure_code")
    assignments = run_concurrently(
        spark, [partial(build_assignment, name) for name in table_names]
    )
    warehouse = clinic.new_warehouse()
    run_id = "first-load"
    try:
        replication.run_assignments(
            _OutageSource(clinic), warehouse, assignments, run_id
        )
    except replication.ReplicationFailed as exc:
        logger.warning("%s; resuming", exc)
        replication.run_assignments(
            clinic.source, _reopen_warehouse(warehouse), assignments, run_id
        )
    report = replication.landing_report(warehouse, assignments, run_id)
    return report.selectExpr(
        "source_table", TENANT, "attempt", "rows_landed", "new_mark AS mark"
    )


def _reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from persisted state only, to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.root, warehouse.database)


class _OutageSource(StackedSource):
    def __init__(self, clinic: ClinicDataset):
        super().__init__(lambda table: clinic.rows(table.name))

    def unreachable(
        self, table: TableSpec, tenants: Collection[str]
    ) -> dict[str, Exception]:
        return {
            tenant: ConnectionError("the source is offline")
            for tenant in tenants
            if tenant == OFFLINE_TENANT
        }
