"""Jobs that read, filter and clean source tables without writing to landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantsync import TENANT
from tenantsync.jobs.clinic import UUID_COLUMNS, ClinicDataset, move_key_columns_first
from tenantsync.operators import columns, extract
from tenantsync.operators.consolidate import has_usable_uuids
from tenantsync.operators.marks import join_watermarks, read_watermarks
from tenantsync.sources.tables import scan_table

CHARGE_MAPPING = [
    ("tenant", "string", "tenant", "string"),
    ("id", "bigint", "encounter_no", "string"),
    ("change_id", "bigint", "version_no", "bigint"),
    ("amount", "decimal(12,2)", "charge", "decimal(14,4)"),
    ("created_at", "timestamp_ntz", "service_day", "date"),
]


def extract_full_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all patients as the view ``care_patient_vw``, applying cleaning rules derived from the catalog."""
    clinic = ClinicDataset(spark, data_dir)
    patients_df, _ = clinic.open("patient", "source_columns")
    return extract.register_extract_view(patients_df, clinic.catalog_table("patient"))


def extract_created_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register observations created after each tenant's watermark as the view ``care_observation_vw``."""
    clinic = ClinicDataset(spark, data_dir)
    observations_df, status_df = clinic.open("observation", "processing_status")
    return extract.register_extract_view(
        observations_df, clinic.table("observation"), status_df
    )


def extract_updated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register encounter versions updated after each tenant's watermark as the view ``care_encounter_vw``."""
    clinic = ClinicDataset(spark, data_dir)
    versions_df, status_df = clinic.open("encounter", "processing_status")
    return move_key_columns_first(
        extract.register_extract_view(versions_df, clinic.table("encounter"), status_df)
    )


def procedure_codes_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the procedure codes in the Spark catalog and read them by name."""
    return scan_table(
        spark,
        ClinicDataset(spark, data_dir).new_database("procedure_code"),
        "procedure_code",
    )


def cleaned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean all observations, as for an initial load."""
    clinic = ClinicDataset(spark, data_dir)
    return extract.extract_full(clinic.rows("observation"), clinic.table("observation"))


def new_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean patients created after their tenant's watermark."""
    clinic = ClinicDataset(spark, data_dir)
    patients_df, status_df = clinic.open("patient", "processing_status")
    table = clinic.table("patient")
    return extract.extract_created(
        patients_df, table, read_watermarks(status_df, table)
    )


def changed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean patients updated after their tenant's watermark."""
    clinic = ClinicDataset(spark, data_dir)
    patients_df, status_df = clinic.open("patient", "processing_status")
    table = clinic.table("patient")
    return extract.extract_updated(
        patients_df, table, read_watermarks(status_df, table)
    )


def pending_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physicians not yet loaded, using a join so that watermarks are read lazily."""
    clinic = ClinicDataset(spark, data_dir)
    return join_watermarks(
        *clinic.open("physician", "processing_status"), clinic.table("physician")
    )


def encounters_in_landing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter versions with every column cast to timestamp, decimal or string."""
    return columns.conform_types(ClinicDataset(spark, data_dir).rows("encounter"))


def facility_services_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each facility's list of services as a JSON string."""
    facilities_df = ClinicDataset(spark, data_dir).rows("facility")
    return columns.nested_to_json(
        facilities_df.select(TENANT, "id", "services"), ["services"]
    )


def cleaned_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's date of birth, replacing invalid future dates with the sentinel value."""
    return columns.replace_future_dates(
        ClinicDataset(spark, data_dir).rows("patient").select(TENANT, "id", "dob")
    )


def physician_binary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each physician's source ID to the 16-byte keys used in consolidated tables, encoded as hex.

    Rows with a malformed UUID cannot be converted and are quarantined.
    """
    clinic = ClinicDataset(spark, data_dir)
    keys = UUID_COLUMNS["physician"]
    rejected_df = clinic.rows("physician").filter(~has_usable_uuids(keys))
    clinic.new_warehouse().derived("physician_key_quarantine").overwrite(rejected_df)
    valid_df = clinic.rows("physician").filter(has_usable_uuids(keys))
    binary_keys_df = columns.uuid_to_binary(
        valid_df.selectExpr(TENANT, "id AS source_id", *keys), keys
    )
    return columns.binary_to_hex(binary_keys_df, keys)


def encounter_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter versions with columns renamed and cast to the billing schema."""
    return columns.apply_mapping(
        ClinicDataset(spark, data_dir).rows("encounter"), CHARGE_MAPPING
    )
