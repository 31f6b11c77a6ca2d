"""Jobs that publish views and tables and keep them up to date for downstream consumers."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.jobs.clinic import (
    DATABASE,
    DEFAULT_TARGET,
    LOAD_TIMES,
    ClinicDataset,
    split_into_batches,
    union_reports,
)
from tenantsync.operators.extract import (
    between,
    prepare_landing_rows,
    register_extract_view,
)
from tenantsync.operators.marks import MARK, get_watermarks_df
from tenantsync.plans import loading, maintenance
from tenantsync.plans.reporting import flatten_consolidated
from tenantsync.runtime import materialize, clone_session, run_concurrently
from tenantsync.sources.catalog import TableSpec
from tenantsync.sources.mapping import Target
from tenantsync.warehouse import StoredTable
from tenantsync.warehouse.names import catalog_name, register_catalog_views

ENCOUNTER_TARGET = Target("insight", "bedside")
PARTIAL_LOAD_BEFORE = datetime(2024, 3, 28)
RESET_TENANT = "corvane"


def publish_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate landed and consolidated encounters, read by catalog name, after a load, a merge and its rollback."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse(named=True)
    table = clinic.table("encounter")
    landing = warehouse.landing(table)
    consolidated = warehouse.consolidated(ENCOUNTER_TARGET, table)

    def refresh_and_aggregate() -> DataFrame:
        consolidated.follow(landing)
        names = {
            name: name
            for name in (
                warehouse.landing_name(table, tenant) for tenant in landing.partitions()
            )
        }
        names[".".join([*ENCOUNTER_TARGET, table.name])] = warehouse.consolidated_name(
            ENCOUNTER_TARGET, table
        )
        table_dfs = run_concurrently(
            spark, [partial(spark.table, name) for name in names.values()]
        )
        combined_df = union_reports(
            "table_name", dict(zip(names, table_dfs, strict=True))
        )
        agg_exprs = (
            "count(*) AS row_count",
            "sum(amount) AS amount_total",
            "max(updated_at) AS last_updated_at",
        )
        return materialize(
            combined_df.groupBy("table_name").agg(*map(F.expr, agg_exprs)), "totals"
        )

    initial_df, incremental_df = split_into_batches(
        prepare_landing_rows(clinic.rows("encounter"), table), LOAD_TIMES[-1:]
    )
    loading.merge_batch(warehouse, table, initial_df)
    totals_by_phase = {"loaded": refresh_and_aggregate()}
    merged = loading.merge_batch(warehouse, table, incremental_df)
    totals_by_phase["merged"] = refresh_and_aggregate()
    if merged:
        maintenance.roll_back(warehouse, table)
    return union_reports(
        "phase", totals_by_phase | {"restored": refresh_and_aggregate()}
    )


def load_through_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load patients and observations from watermark-filtered views and report the pending rows after each phase."""
    session = clone_session(spark)
    clinic = ClinicDataset(session, data_dir)
    warehouse = clinic.new_warehouse(marks=True)
    tables = [clinic.table("patient"), clinic.table("observation")]
    status_view = catalog_name(f"{DATABASE}_{uuid.uuid4().hex}", "processing_status")
    register_catalog_views(warehouse.status.stored, lambda _: status_view)
    for table in tables:
        register_extract_view(clinic.rows(table.name), table, status_view)

    def summarize_pending(table: TableSpec) -> DataFrame:
        agg_exprs = F.count("*").alias("offered_rows"), F.min(table.cursor).alias(
            "oldest_cursor"
        )
        pending_stats_df = (
            session.table(table.view_name).groupBy(TENANT).agg(*agg_exprs)
        )
        tenants_df = clinic.rows(table.name).select(TENANT).distinct()
        watermarks_df = tenants_df.join(
            get_watermarks_df(session.table(status_view), table), TENANT, "left"
        ).select(TENANT, MARK)
        return watermarks_df.join(pending_stats_df, TENANT, "left").fillna(
            {"offered_rows": 0}
        )

    def load_pending(table: TableSpec, before: datetime | None) -> None:
        pending_df = session.table(table.view_name)
        should_load = F.isnull(table.cursor) | between(
            pending_df, table.cursor, None, before
        )
        loading.sync_table(warehouse, table, pending_df.filter(should_load))

    steps = {
        "start": lambda table: None,
        "partial": partial(load_pending, before=PARTIAL_LOAD_BEFORE),
        "drained": partial(load_pending, before=None),
        "reset": lambda table: warehouse.status.reset(table, {RESET_TENANT: None}),
    }
    report_table = warehouse.derived("offered_rows")
    for phase, step in steps.items():
        run_concurrently(session, [partial(step, table) for table in tables])
        summary_df = union_reports(
            "view_name", {table.view_name: summarize_pending(table) for table in tables}
        )
        report_table.append(summary_df.select(F.lit(phase).alias("phase"), "*"))
    return StoredTable(spark, report_table.path).read()


def refresh_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized physician table after each of two loads, refreshing only stale consolidated inputs."""
    clinic = ClinicDataset(spark, data_dir)
    physicians_df, facilities_df = clinic.open("physician", "facility")
    warehouse = clinic.new_warehouse()
    physician_spec = clinic.table("physician")
    facility_spec = clinic.table("facility")
    flat_table = warehouse.derived("physician_flat")
    unmatched_table = warehouse.derived("physician_unmatched")
    loading.load_full(
        prepare_landing_rows(facilities_df, facility_spec),
        warehouse.landing(facility_spec),
    )
    in_first_batch = F.isnull("created_at") | between(
        physicians_df, "created_at", None, LOAD_TIMES[-1]
    )
    for batch_df in (
        physicians_df.filter(in_first_batch),
        physicians_df.filter(~in_first_batch),
    ):
        loading.merge_batch(
            warehouse, physician_spec, prepare_landing_rows(batch_df, physician_spec)
        )
        flatten_consolidated(
            warehouse,
            DEFAULT_TARGET,
            physician_spec,
            facility_spec,
            {"facility_id": "id"},
            flat_table,
            unmatched_table,
        )
    return flat_table.read()
