"""Jobs that replicate multiple tables in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.timestamps import timestamp_ntz_literal
from tenantsync.jobs.clinic import EXPORTED_AT, SCHEMA_OF, ClinicDataset, union_reports
from tenantsync.plans import replication
from tenantsync.plans.replication import LOAD_KEY
from tenantsync.plans.snapshot import (
    CHANGED_SINCE,
    HELD_BACK,
    LANDED,
    STATE,
    SnapshotTable,
    extract_snapshot,
)
from tenantsync.sources.mapping import write_mapping_csv

RECURRING_SCHEMAS = ("org", "care")
LOOKUP_SCHEMAS = ("ref",)

_LOAD_COLUMNS = (*LOAD_KEY, "load_method", "old_mark", "rows_extracted", "new_mark")


def replicate_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and consolidate every table enabled in the mapping, and report each load.

    The run is driven by a CSV copy of the mapping, which is retained in the warehouse as an audit record.
    """
    clinic = ClinicDataset(spark, data_dir)
    mapping, *_ = clinic.open("table_mapping", "source_columns", *SCHEMA_OF)
    warehouse = clinic.new_warehouse()
    mapping_csv = f"{warehouse.root}/mapping.csv"
    write_mapping_csv(mapping, mapping_csv)
    report = replication.replicate(
        clinic.source, warehouse, clinic.catalog, mapping_csv
    )
    return report.selectExpr(
        *LOAD_KEY, "load_method", "rows_landed", "new_mark AS mark", "target"
    )


def replication_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the mapped tables and return a sorted manifest of each load's source view, method and target."""
    clinic = ClinicDataset(spark, data_dir)
    mapping, *_ = clinic.open("table_mapping", "source_columns", *SCHEMA_OF)
    report = replication.replicate(
        clinic.source, clinic.new_warehouse(), clinic.catalog, mapping
    )
    source_columns = [TENANT, "source_database", "source_schema", "source_table"]
    return report.select(
        *source_columns, "source_view", "load_method", "rows_extracted", "target"
    ).orderBy(*source_columns)


def sync_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recurring load of every table in the ``org`` and ``care`` schemas from the stored watermarks."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(
        ["landed_patient"], marks=True, describe=clinic.catalog_table
    )
    loads = replication.sync_schemas(
        clinic.source, warehouse, clinic.catalog, RECURRING_SCHEMAS
    )
    return loads.select(*_LOAD_COLUMNS)


def sync_lookup_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every lookup table in the reference data schema."""
    clinic = ClinicDataset(spark, data_dir)
    loads = replication.sync_schemas(
        clinic.source, clinic.new_warehouse(), clinic.catalog, LOOKUP_SCHEMAS
    )
    return loads.select(*_LOAD_COLUMNS)


def live_snapshot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract patients, encounters and observations as of the export time, preserving referential integrity.

    Reports, per table and tenant, how many rows were landed, held back because of a missing parent, or
    modified since the snapshot time.
    """
    clinic = ClinicDataset(spark, data_dir)
    table_names = ("patient", "encounter", "observation")
    clinic.open(*table_names)
    patient, encounter, observation = map(clinic.table, table_names)
    snapshot_tables = [
        SnapshotTable(patient, "created_at"),
        SnapshotTable(encounter, "committed_at", {"patient_id": patient}),
        SnapshotTable(
            observation,
            "committed_at",
            {"patient_id": patient, "encounter_id": encounter},
        ),
    ]
    snapshot = extract_snapshot(
        clinic.source, clinic.new_warehouse(), snapshot_tables, EXPORTED_AT
    )
    states_by_table = {
        table.name: output.read().select(TENANT, STATE)
        for table, output in snapshot.items()
    }
    by_table_tenant = union_reports("source_table", states_by_table).groupBy(
        "source_table", TENANT
    )
    return by_table_tenant.agg(
        timestamp_ntz_literal(EXPORTED_AT).alias("snapshot_at"),
        F.count_if(F.col(STATE) == LANDED).alias("rows_landed"),
        F.count_if(F.col(STATE) == HELD_BACK).alias("rows_held_back"),
        F.count_if(F.col(STATE) == CHANGED_SINCE).alias("rows_changed_since"),
    )
