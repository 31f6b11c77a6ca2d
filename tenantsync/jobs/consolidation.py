"""Jobs that consolidate data across tenants. UUIDs are stored as 16 bytes and returned as uppercase hex strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync.jobs.clinic import DATABASE, DEFAULT_TARGET, ClinicDataset
from tenantsync.operators import consolidate
from tenantsync.operators.columns import binary_to_hex
from tenantsync.operators.extract import prepare_landing_rows
from tenantsync.plans import maintenance
from tenantsync.plans.loading import sync_table
from tenantsync.sources.mapping import Assignment, assign_tables, get_enabled_lines

SOLE_TENANT = "avenor"
JOINING_TENANT = "hartoln"
LEAVING_TENANT = "rookvale"


def refresh_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the consolidated procedure codes using the tenants and target configured in the table mapping."""
    clinic = ClinicDataset(spark, data_dir)
    landed_df, mapping_df = clinic.open("landed_procedure_code", "table_mapping")
    table = clinic.table("landed_procedure_code")
    matching_lines = [
        line
        for line in get_enabled_lines(mapping_df, DATABASE)
        if line.table == table.name
    ]
    [assignment] = assign_tables(matching_lines, [table])
    consolidated = clinic.new_warehouse().consolidated(
        assignment.target or DEFAULT_TARGET, table
    )
    consolidated.refresh(landed_df, assignment.consolidated_tenants)
    return consolidated.read_as_text()


def source_to_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage changed patients, merge them into the landing table, then consolidate all tenants."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_patient"], marks=True)
    table = clinic.table("patient")
    sync_table(warehouse, table, clinic.rows("patient"))
    consolidated = warehouse.consolidated(DEFAULT_TARGET, table)
    consolidated.refresh(warehouse.landing(table).read())
    return consolidated.read_as_text()


def consolidate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all observations and consolidate them into one deduplicated table."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("observation")
    sync_table(warehouse, table, clinic.rows("observation"))
    consolidated = warehouse.consolidated(DEFAULT_TARGET, table)
    consolidated.refresh(warehouse.landing(table).read())
    return consolidated.read_as_text()


def consolidate_single_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate a single tenant's patients, converting UUIDs to binary without deduplicating."""
    clinic = ClinicDataset(spark, data_dir)
    consolidated = clinic.new_warehouse().consolidated(
        DEFAULT_TARGET, clinic.table("landed_patient")
    )
    consolidated.refresh(clinic.rows("landed_patient"), [SOLE_TENANT])
    return consolidated.read_as_text()


def consolidate_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate procedure codes, recording each row's source tenants and occurrence count."""
    clinic = ClinicDataset(spark, data_dir)
    consolidated = clinic.new_warehouse().consolidated(
        DEFAULT_TARGET, clinic.table("landed_procedure_code")
    )
    consolidated.refresh_with_lineage(clinic.rows("landed_procedure_code"))
    return consolidated.read_as_text()


def consolidate_by_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate procedure codes to one row per ID, keeping the variant shared by the most tenants."""
    clinic = ClinicDataset(spark, data_dir)
    consolidated = clinic.new_warehouse().consolidated(
        DEFAULT_TARGET, clinic.table("landed_procedure_code")
    )
    consolidated.refresh_by_majority(clinic.rows("landed_procedure_code"), "id")
    return consolidated.read_as_text()


def consolidated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report procedure code IDs with conflicting rows after consolidation, and the columns that differ."""
    keyed_df = (
        ClinicDataset(spark, data_dir)
        .rows("landed_procedure_code")
        .filter("id IS NOT NULL")
    )
    return binary_to_hex(
        consolidate.find_key_conflicts(
            consolidate.filter_valid_uuid_rows(keyed_df, ["id"]), "id"
        ),
        ["id"],
    )


def consolidated_refresh_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the consolidated procedure codes from the landed to the current source state and return the changes."""
    clinic = ClinicDataset(spark, data_dir)
    landed_df, codes_df = clinic.open("landed_procedure_code", "procedure_code")
    table = clinic.table("procedure_code")
    consolidated = clinic.new_warehouse().consolidated(DEFAULT_TARGET, table)
    consolidated.refresh(landed_df)
    return binary_to_hex(
        consolidated.refresh_by_changes(prepare_landing_rows(codes_df, table)),
        table.uuid_columns,
    )


def onboard_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a tenant to the consolidated procedure codes and flag the new rows as ``added``."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_procedure_code"])
    table = clinic.table("procedure_code")
    landing = warehouse.landing(table)
    consolidated = warehouse.consolidated(DEFAULT_TARGET, table)
    consolidated.refresh(landing.read(set(landing.partitions()) - {JOINING_TENANT}))
    existing_df = consolidated.read().withColumn("added", F.lit(False))
    maintenance.onboard(
        warehouse, table, DEFAULT_TARGET, clinic.rows("procedure_code"), JOINING_TENANT
    )
    added_df = consolidated.rows.read_added(consolidated.rows.version).withColumn(
        "added", F.lit(True)
    )
    return binary_to_hex(existing_df.unionByName(added_df), table.uuid_columns)


def offboard_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove a tenant and label its consolidated procedure codes ``kept`` if shared, otherwise ``removed``."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(["landed_procedure_code"], marks=True)
    table = clinic.table("landed_procedure_code")
    landed_df = warehouse.landing(table).read()
    tenants = warehouse.landing(table).partitions()
    warehouse.consolidated(DEFAULT_TARGET, table).refresh(landed_df)
    assignment = Assignment(table, tenants, tenants, DEFAULT_TARGET)
    tenant_codes_df = maintenance.offboard(
        warehouse, [assignment], LEAVING_TENANT
    ).held_rows[table]
    outcome = F.expr("if(other_tenants = 0, 'removed', 'kept')")
    return binary_to_hex(
        tenant_codes_df.withColumn("outcome", outcome), table.uuid_columns
    )


def distinct_landed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The union of all tenants' landed patients. Rows with a malformed UUID are quarantined."""
    clinic = ClinicDataset(spark, data_dir)
    consolidated = clinic.new_warehouse().consolidated(
        DEFAULT_TARGET, clinic.table("landed_patient")
    )
    consolidated.refresh(clinic.rows("landed_patient"))
    return consolidated.read_as_text()
