"""Jobs that load a single source table into the landing layer, covering each load strategy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.jobs.clinic import (
    EXPORTED_AT,
    LOAD_TIMES,
    TABLES_WITH_CURSOR,
    ClinicDataset,
    split_into_batches,
    move_key_columns_first,
    get_load_snapshots,
)
from tenantsync.operators.extract import prepare_landing_rows, list_tenants
from tenantsync.operators.joins import union_all
from tenantsync.operators.marks import compute_high_watermarks, read_watermarks
from tenantsync.plans import loading
from tenantsync.plans.append_only import load_backlog, sync_with_lookback
from tenantsync.plans.change_feeds import merge_feed
from tenantsync.runtime import create_control_df
from tenantsync.sources.catalog import TableSpec
from tenantsync.warehouse import BatchId

PAUSED_TENANTS = {"brelwick"}
LOOKBACK = timedelta(hours=72)
CATCH_UP_ROUNDS = 8


def sync_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the landed procedure codes of all non-paused tenants to propagate updates and deletes."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_procedure_code"])
    table = clinic.table("procedure_code")
    codes_df = clinic.rows("procedure_code")
    landing = warehouse.landing(table)
    loading.sync_table(
        warehouse,
        table,
        codes_df,
        {*list_tenants(codes_df), *landing.partitions()} - PAUSED_TENANTS,
    )
    return landing.read()


def sync_incremental_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations in monthly incremental runs, each extracting rows created after the stored watermarks."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("observation")
    for snapshot_df in get_load_snapshots(clinic.rows("observation")):
        loading.sync_table(warehouse, table, snapshot_df)
    return warehouse.landing(table).read()


def sync_merge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert patients updated after the stored watermarks into their landing tables, then advance the watermarks."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_patient"], marks=True)
    table = clinic.table("patient")
    loading.sync_table(warehouse, table, clinic.rows("patient"))
    return warehouse.landing(table).read()


def merge_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge encounter versions in monthly batches, keeping the latest version of each encounter."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("encounter")
    for batch_df in split_into_batches(
        prepare_landing_rows(clinic.rows("encounter"), table)
    ):
        loading.merge_batch(warehouse, table, batch_df)
    return move_key_columns_first(warehouse.landing(table).read())


def merge_with_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge patient upserts and deletes by arrival month. Stale, late-arriving versions never restore deleted keys."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    changes_df = clinic.rows("patient_change")
    table = TableSpec.of(
        changes_df.drop("deleted", "received_at"), "care", "patient"
    ).keyed_by(["id"])
    for batch_df in split_into_batches(
        changes_df, (*LOAD_TIMES, EXPORTED_AT), "received_at"
    ):
        merge_feed(
            warehouse,
            table,
            batch_df.drop("received_at"),
            ["committed_at", "change_id"],
            "deleted",
        )
    return move_key_columns_first(warehouse.landing(table).read())


def rebuild_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate and populate each tenant's facility landing table, using column types derived from the catalog."""
    clinic = ClinicDataset(spark, data_dir)
    facilities_df, _ = clinic.open("facility", "source_columns")
    warehouse = clinic.new_warehouse()
    table = clinic.catalog_table("facility")
    loading.land_by_tenant(warehouse, table, facilities_df)
    return warehouse.landing(table).read()


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance watermarks to the maximum cursor values and return the status table. Watermarks never decrease."""
    clinic = ClinicDataset(spark, data_dir)
    sources = zip(
        clinic.open(*TABLES_WITH_CURSOR),
        map(clinic.table, TABLES_WITH_CURSOR),
        strict=True,
    )
    status = clinic.new_warehouse(marks=True).status
    status.advance_to(
        union_all(compute_high_watermarks(df, table) for df, table in sources)
    )
    return status.read()


def lookback_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations in monthly runs with a three-day lookback window and report which run loaded each row."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("observation")
    run_dfs = []
    for run, snapshot_df in enumerate(
        get_load_snapshots(clinic.rows("observation")), start=1
    ):
        version = sync_with_lookback(
            warehouse, table, snapshot_df, LOOKBACK, "committed_at"
        )
        added_df = warehouse.landing(table).read_added(version)
        run_dfs.append(
            added_df.select(TENANT, "id", "created_at", F.lit(run).alias("run"))
        )
    return union_all(run_dfs)


def catch_up_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observation backlog in eight bounded rounds and report each tenant's progress per round."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(marks=True)
    table = clinic.table("observation")
    rounds = load_backlog(warehouse, table, clinic.rows("observation"), CATCH_UP_ROUNDS)
    report_rows = [
        (load.tenant, round_number, load.old_mark, load.new_mark, load.rows_extracted)
        for round_number, loads in enumerate(rounds, start=1)
        for load in loads
    ]
    schema = "tenant string, round_no int, from_mark timestamp_ntz, to_mark timestamp_ntz, rows_loaded bigint"
    report_table = warehouse.derived("catch_up_report")
    report_table.overwrite(create_control_df(spark, report_rows, schema))
    return report_table.read()


def landed_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate one physician landing table per tenant, and set the watermarks from the loaded rows."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("physician")
    loading.land_by_tenant(warehouse, table, clinic.rows("physician"))
    return warehouse.landing(table).read()


def staged_encounter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage pending encounter changes for the next merge and return the staged rows."""
    clinic = ClinicDataset(spark, data_dir)
    versions_df, status_df = clinic.open("encounter", "processing_status")
    table = clinic.table("encounter")
    pending_df = prepare_landing_rows(
        versions_df, table, read_watermarks(status_df, table)
    )
    return loading.stage_changes(pending_df, clinic.new_warehouse().stage(table))


def replaced_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient landing table after a full load. Tenants with no source rows keep their existing data."""
    clinic = ClinicDataset(spark, data_dir)
    table = clinic.table("patient")
    landing = clinic.new_warehouse(["landed_patient"]).landing(table)
    loading.load_full(prepare_landing_rows(clinic.rows("patient"), table), landing)
    return landing.read()


def appended_encounter_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all encounter versions in monthly batches, using batch IDs to make retries idempotent."""
    clinic = ClinicDataset(spark, data_dir)
    table = clinic.table("encounter")
    landing = clinic.new_warehouse().landing(table)
    for batch_number, batch_df in enumerate(
        split_into_batches(prepare_landing_rows(clinic.rows("encounter"), table))
    ):
        loading.load_append(batch_df, landing, table, BatchId("monthly", batch_number))
    return landing.read()


def merged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient landing table after upserting every source row, ignoring watermarks."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_patient"])
    table = clinic.table("patient")
    loading.merge_batch(
        warehouse, table, prepare_landing_rows(clinic.rows("patient"), table)
    )
    return warehouse.landing(table).read()


def synced_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync from the stored watermarks and return the latest version of each loaded encounter."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(marks=True)
    table = clinic.table("encounter")
    loading.sync_table(warehouse, table, clinic.rows("encounter"))
    return move_key_columns_first(warehouse.landing(table).read())
