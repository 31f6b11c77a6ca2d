"""Jobs that transform the replicated tables for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.jobs.clinic import ClinicDataset, split_into_batches
from tenantsync.operators import history
from tenantsync.operators.columns import apply_mapping, replace_future_dates
from tenantsync.operators.graph import resolve_roots
from tenantsync.operators.joins import join_by_key, join_dimension
from tenantsync.operators.merge import get_latest_versions
from tenantsync.operators.metrics import unnest_readings
from tenantsync.operators.physicians import (
    FACILITY_LINK,
    FLAT_COLUMNS,
    build_identity_groups,
)
from tenantsync.plans.reporting import (
    add_to_metric_summary,
    denormalize,
    flatten_physicians,
)
from tenantsync.sources.tables import scan_table, write_table
from tenantsync.warehouse import BatchId

TRACKED_ENCOUNTER_COLUMNS = ("patient_id", "physician_id", "status", "amount")

RETYPED_PATIENT_MAPPING = [
    ("tenant", "string", "tenant", "string"),
    ("id", "string", "patient_id", "string"),
    ("dob", "string", "birth_date", "date"),
    ("amount", "decimal(12,2)", "balance", "decimal(12,2)"),
    ("visits", "string", "visit_count", "int"),
    ("active", "string", "is_active", "boolean"),
]
PATIENT_ROSTER_MAPPING = [
    ("tenant", "string", "tenant", "string"),
    ("full_name", "string", "patient_name", "string"),
    ("visits", "int", "visits", "string"),
    ("code", "string", "facility_code", "string"),
    ("description", "string", "facility_description", "string"),
]


def physician_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append physicians with a matching facility to a new, empty reporting table with seven string columns."""
    database = ClinicDataset(spark, data_dir).new_database("physician", "facility")
    schema_ddl = ", ".join(f"{name} STRING" for name in FLAT_COLUMNS)
    spark.sql(f"CREATE TABLE {database}.physician_flat ({schema_ddl}) USING parquet")
    target = (database, "physician_flat")
    flatten_physicians(
        spark,
        "physician_flatten",
        (database, "physician"),
        (database, "facility"),
        target,
    )
    return scan_table(spark, *target)


def encounter_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the denormalized table of current encounters with patient, physician, facility and observation count."""
    clinic = ClinicDataset(spark, data_dir)
    encounter_versions, patients, physicians, facilities, observations = clinic.open(
        "encounter", "patient", "physician", "facility", "observation"
    )
    table = clinic.table("encounter")
    by_encounter = observations.filter("encounter_id IS NOT NULL").groupBy(
        TENANT, "encounter_id"
    )
    lookups = {
        "id": by_encounter.agg(F.count_distinct("id")).toDF(
            TENANT, "id", "observation_count"
        ),
        "patient_id": replace_future_dates(patients).selectExpr(
            TENANT, "id AS patient_id", "full_name AS patient_name", "dob"
        ),
        "physician_id": join_dimension(
            physicians, facilities, FACILITY_LINK, "left"
        ).selectExpr(
            TENANT,
            "id AS physician_id",
            "npi AS physician_npi",
            "last_name AS physician_last_name",
            "code AS facility_code",
        ),
    }
    flat_df = get_latest_versions(
        encounter_versions.drop("created_at"), table.row_key, table.version_order()
    )
    for join_key, lookup_df in lookups.items():
        flat_df = join_by_key(flat_df, lookup_df, [TENANT, join_key])
    columns = (
        "status",
        "amount",
        "patient_name",
        "dob",
        "physician_npi",
        "physician_last_name",
        "facility_code",
    )
    report = clinic.new_warehouse().derived("encounter_flat")
    report.overwrite(
        flat_df.selectExpr(
            TENANT,
            "id",
            *columns,
            "coalesce(observation_count, 0) AS observation_count",
        )
    )
    return report.read()


def encounter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each encounter's patient, physician, status and amount."""
    clinic = ClinicDataset(spark, data_dir)
    scd2_df = history.build_scd2_history(
        clinic.rows("encounter"), clinic.table("encounter"), TRACKED_ENCOUNTER_COLUMNS
    )
    history_table = clinic.new_warehouse().derived("encounter_history")
    history_table.overwrite(scd2_df)
    return history_table.read()


def column_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of encounters, with one row per version and changed column."""
    clinic = ClinicDataset(spark, data_dir)
    changes = history.get_column_changes(
        clinic.rows("encounter"), clinic.table("encounter"), TRACKED_ENCOUNTER_COLUMNS
    )
    return changes.select(
        TENANT, "id", "change_id", "updated_at", "column_name", "old_value", "new_value"
    )


def observation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the encounter version in effect as of the observation's creation time."""
    clinic = ClinicDataset(spark, data_dir)
    observations, encounter_versions = clinic.open("observation", "encounter")
    return history.join_as_of(
        observations.select(TENANT, "id", "encounter_id", "created_at"),
        encounter_versions,
        clinic.table("encounter"),
        on=["encounter_id"],
        at="created_at",
        attach=["change_id", "physician_id", "status"],
    )


def metric_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily statistics per metric from monthly observation batches."""
    clinic = ClinicDataset(spark, data_dir)
    summary = clinic.new_warehouse().derived("daily_metrics")
    for batch_number, batch in enumerate(
        split_into_batches(clinic.rows("observation"))
    ):
        add_to_metric_summary(
            summary, batch, [TENANT, "id"], "metrics", BatchId("monthly", batch_number)
        )
    return summary.read().withColumn("value_mean", F.expr("value_sum / readings"))


def retype_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the landed patients' string columns to their target types, listing the columns that failed in each row."""
    landed_df = ClinicDataset(spark, data_dir).rows("landed_patient")
    return apply_mapping(landed_df, RETYPED_PATIENT_MAPPING, failures="failed_columns")


def metrics_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed patients' metrics JSON into one typed row per reading, quarantining rows with invalid JSON."""
    clinic = ClinicDataset(spark, data_dir)
    readings, invalid_df = unnest_readings(
        clinic.rows("landed_patient"), [TENANT, "id"], "metrics"
    )
    clinic.new_warehouse().derived("patient_metrics_quarantine").overwrite(invalid_df)
    return readings


def facility_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each facility's root, with outcome ``rooted``, ``detached`` (missing ancestor) or ``loop`` (cycle)."""
    facilities = (
        ClinicDataset(spark, data_dir)
        .rows("facility")
        .select(TENANT, "id", "parent_id", "code")
    )
    return resolve_roots(facilities, "id", "parent_id").selectExpr(
        TENANT,
        "id",
        "root.id AS root_id",
        "root.code AS root_code",
        "depth",
        "CASE WHEN root IS NULL THEN 'loop' WHEN root.parent_id IS NULL THEN 'rooted' ELSE 'detached' END AS outcome",
    )


def physician_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve physician identities across tenants by grouping records transitively linked by shared identifiers."""
    return build_identity_groups(ClinicDataset(spark, data_dir).rows("physician"))


def patients_with_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every patient with their facility's code and bed count, or nulls if no facility matches."""
    patients, facilities = ClinicDataset(spark, data_dir).open("patient", "facility")
    joined_df = join_dimension(patients, facilities, FACILITY_LINK, "left")
    return joined_df.select(TENANT, "id", "full_name", "facility_id", "code", "beds")


def patient_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized roster of patients with a matching facility, with all columns as strings."""
    return denormalize(
        *ClinicDataset(spark, data_dir).open("patient", "facility"),
        FACILITY_LINK,
        PATIENT_ROSTER_MAPPING,
    )


def published_fee_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every tenant's procedure fees as a Spark catalog table."""
    clinic = ClinicDataset(spark, data_dir)
    database = clinic.new_database()
    write_table(
        clinic.rows("procedure_code").select(TENANT, "code", "fee", "valid_from"),
        database,
        "fee_schedule",
    )
    return scan_table(spark, database, "fee_schedule")
