"""Read-only reports on replication status and data quality."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.timestamps import format_date
from tenantsync.jobs.clinic import (
    DATABASE,
    EXPORTED_AT,
    SCHEMA_OF,
    TABLES_WITH_CURSOR,
    ClinicDataset,
    union_reports,
)
from tenantsync.operators import cursors, quality, reconcile
from tenantsync.operators.joins import union_all
from tenantsync.operators.marks import read_watermarks
from tenantsync.operators.merge import compute_daily_merge_outcomes
from tenantsync.operators.physicians import flag_record_issues
from tenantsync.runtime import run_concurrently
from tenantsync.sources.mapping import assign_tables, get_enabled_lines

KEY_CANDIDATES = {
    "physician": (["id"], [TENANT, "id"], [TENANT, "ehr_id"]),
    "encounter": ([TENANT, "id"], [TENANT, "id", "updated_at"], ["change_id"]),
    "procedure_code": ([TENANT, "id"], [TENANT, "code"]),
}
PARENT_OF = {
    ("facility", "parent_id"): "facility",
    ("physician", "facility_id"): "facility",
    ("patient", "facility_id"): "facility",
    ("encounter", "physician_id"): "physician",
    ("encounter", "patient_id"): "patient",
    ("observation", "patient_id"): "patient",
    ("observation", "encounter_id"): "encounter",
}
SPOT_CHECK_SIZE = 5


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patients that differ between source and landing, and whether the next merge will include them."""
    clinic = ClinicDataset(spark, data_dir)
    patients_df, landed_df, status_df = clinic.open(
        "patient", "landed_patient", "processing_status"
    )
    table = clinic.table("patient")
    return reconcile.compare_rows(
        patients_df, landed_df, table, read_watermarks(status_df, table)
    )


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals of source and landed patients per tenant and day to identify ranges to backfill."""
    patients_df, landed_df = ClinicDataset(spark, data_dir).open(
        "patient", "landed_patient"
    )
    created_day = F.coalesce(format_date(F.col("created_at")), F.lit("none")).alias(
        "created_day"
    )
    return reconcile.compute_control_totals(
        patients_df, landed_df, [created_day], "amount", ["id", "amount", "updated_at"]
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random patients per tenant and join them to their landed data for manual review."""
    clinic = ClinicDataset(spark, data_dir)
    patients_df, landed_df = clinic.open("patient", "landed_patient")
    report_columns = ("id", "full_name", "updated_at")
    sample_df = reconcile.spot_check(
        patients_df.select(TENANT, *report_columns),
        landed_df,
        clinic.table("patient"),
        SPOT_CHECK_SIZE,
    )
    return sample_df.select(
        TENANT,
        "sample_no",
        *report_columns,
        "landed_rows",
        "landed_updated_at",
        "tenant_rows",
    )


def late_commit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving observations that nightly loads miss because the watermark has already passed them."""
    clinic = ClinicDataset(spark, data_dir)
    return cursors.find_missed_late_commits(
        clinic.rows("observation"), clinic.table("observation"), "committed_at"
    )


def replication_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replication lag per tenant and table: the count and age of pending rows past the watermark."""
    return _build_cursor_reports(ClinicDataset(spark, data_dir), cursors.backlog)


def cursor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tenant's incremental load cursors for null, future, backdated and tied timestamps."""
    return _build_cursor_reports(ClinicDataset(spark, data_dir), cursors.cursor_hazards)


def merge_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate candidate merge keys against the data, since the catalog defines no keys."""
    tables = zip(
        KEY_CANDIDATES,
        ClinicDataset(spark, data_dir).open(*KEY_CANDIDATES),
        strict=True,
    )
    reports = {
        name: quality.check_keys(df, KEY_CANDIDATES[name]) for name, df in tables
    }
    return union_reports("source_table", reports)


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the encounter keys inserted, updated or rejected as stale per tenant and nightly merge."""
    clinic = ClinicDataset(spark, data_dir)
    table = clinic.table("encounter")
    return compute_daily_merge_outcomes(
        clinic.rows("encounter"), table.row_key, table.version_order(), "committed_at"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no parent row in the same tenant, and count the rows an inner join would drop."""
    clinic = ClinicDataset(spark, data_dir)
    clinic.open(*{child for child, _ in PARENT_OF})
    reports = {
        f"{child}.{foreign_key}": quality.orphans(
            clinic.rows(child), foreign_key, clinic.rows(parent)
        )
        for (child, foreign_key), parent in PARENT_OF.items()
    }
    return union_reports("child_column", reports)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each tenant's observation id sequence, as ranges to recheck at the source."""
    return cursors.find_id_gaps(
        ClinicDataset(spark, data_dir).rows("observation"), "id"
    )


def uuid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that can and cannot be converted to 16-byte binary in each landed column cataloged as a UUID."""
    clinic = ClinicDataset(spark, data_dir)
    landed_names = ("landed_patient", "landed_procedure_code")
    clinic.open("source_columns", *landed_names)
    reports = {
        name: quality.profile_uuid_formats(
            clinic.rows(name), clinic.catalog_table(name).uuid_columns
        )
        for name in landed_names
    }
    return union_reports("landed_table", reports)


def dob_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspect birth dates for tenants to correct, whether or not cleaning replaces them."""
    return quality.find_suspect_birth_dates(
        ClinicDataset(spark, data_dir).rows("patient"),
        [TENANT, "id"],
        EXPORTED_AT.date(),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of landed patients per tenant, including hints about their source types."""
    landed_df = ClinicDataset(spark, data_dir).rows("landed_patient")
    return quality.profile_text(
        landed_df,
        [
            name
            for name, dtype in landed_df.dtypes
            if dtype == "string" and name != TENANT
        ],
    )


def unmapped_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty tenant tables that the mapping omits from landing or consolidation."""
    clinic = ClinicDataset(spark, data_dir)
    mapping_df, *_ = clinic.open("table_mapping", "source_columns", *SCHEMA_OF)
    assignments = assign_tables(get_enabled_lines(mapping_df, DATABASE), clinic.catalog)
    return union_all(
        quality.find_mapping_gaps(clinic.rows(assignment.table.name), assignment)
        for assignment in assignments
    )


def physician_facility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every physician to their facility and flag records that would be dropped or malformed in the flat table."""
    return flag_record_issues(
        *ClinicDataset(spark, data_dir).open("physician", "facility")
    )


def _build_cursor_reports(
    clinic: ClinicDataset, report_fn: Callable[..., DataFrame]
) -> DataFrame:
    status_df = clinic.rows("processing_status")

    def build_table_report(name: str) -> tuple[str, DataFrame]:
        table = clinic.table(name)
        return name, report_fn(
            clinic.rows(name), table, read_watermarks(status_df, table), EXPORTED_AT
        )

    reports = run_concurrently(
        clinic.spark, [partial(build_table_report, name) for name in TABLES_WITH_CURSOR]
    )
    return union_reports("source_table", dict(reports))
