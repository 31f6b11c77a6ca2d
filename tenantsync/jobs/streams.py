"""Jobs that replay a table as a stream of micro-batches and return the final state of the target table."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenantsync import TENANT
from tenantsync.jobs.clinic import DEFAULT_TARGET, ClinicDataset, move_key_columns_first
from tenantsync.streaming import landing, monitors
from tenantsync.streaming.parent_wait import ParentChildBuffer
from tenantsync.streaming.replay import replay
from tenantsync.warehouse import StoredTable

RESTART_AFTER = 2
LATE_AFTER = timedelta(hours=1)
OUTAGE_AFTER = timedelta(hours=2)
PARENT_PATIENCE = timedelta(hours=24)


def stream_append_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each observation exactly once, despite duplicate deliveries, late-arriving rows and a query restart."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("observation")
    start_query = partial(landing.start_appending, warehouse, table)
    replay([clinic.rows("observation")], start_query, restart_after=RESTART_AFTER)
    return warehouse.landing(table).read()


def stream_merge_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of encounter versions into the landing tables, resuming after a query restart."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    table = clinic.table("encounter")
    replay(
        [clinic.rows("encounter")],
        partial(landing.start_merging, warehouse, table),
        restart_after=RESTART_AFTER,
    )
    return move_key_columns_first(warehouse.landing(table).read())


def stream_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the consolidated procedure codes as landed rows arrive, resuming after a query restart."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    target_table = warehouse.consolidated(
        DEFAULT_TARGET, clinic.table("landed_procedure_code")
    )
    start_query = partial(
        landing.start_consolidating,
        target_table,
        warehouse.checkpoint("consolidate_procedure_code"),
    )
    replay(
        [clinic.rows("landed_procedure_code")], start_query, restart_after=RESTART_AFTER
    )
    return target_table.read_as_text()


def stream_physician_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize streamed physicians across a query restart, routing those with no facility to an unmatched table."""
    clinic = ClinicDataset(spark, data_dir)
    physicians, facilities = clinic.open("physician", "facility")
    warehouse = clinic.new_warehouse()
    flat = warehouse.derived("physician_flat")
    unmatched = warehouse.derived("physician_unmatched")
    start_query = partial(
        landing.start_flattening,
        facilities,
        flat,
        unmatched,
        warehouse.checkpoint("physician_flat"),
    )
    replay([physicians], start_query, restart_after=RESTART_AFTER)
    return flat.read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming observations by tenant and creation hour, and how many arrived more than an hour late."""
    clinic = ClinicDataset(monitors.create_monitor_session(spark), data_dir)
    warehouse = clinic.new_warehouse()
    counts_table = warehouse.derived("hourly_load")
    start_query = partial(
        monitors.start_load_monitor,
        counts_table,
        warehouse.checkpoint("hourly_load"),
        LATE_AFTER,
    )
    replay(
        [clinic.rows("observation").select(TENANT, "created_at", "committed_at")],
        start_query,
    )
    return StoredTable(spark, counts_table.path).read()


def stream_feed_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each tenant's observation feed into periods of activity. Gaps between sessions are outages."""
    clinic = ClinicDataset(spark, data_dir)
    warehouse = clinic.new_warehouse()
    sessions = warehouse.derived("feed_spells")
    start_query = partial(
        monitors.start_spell_tracker,
        sessions,
        warehouse.checkpoint("feed_spells"),
        OUTAGE_AFTER,
    )
    replay([clinic.rows("observation").select(TENANT, "committed_at")], start_query)
    return sessions.read()


def stream_parent_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each observation until its encounter is committed, or flag it as an orphan after a 24-hour timeout."""
    clinic = ClinicDataset(spark, data_dir)
    observations, encounters = clinic.open("observation", "encounter")
    buffer = ParentChildBuffer.stored_in(
        clinic.new_warehouse(), "observation_release", "encounter_id", PARENT_PATIENCE
    )
    commit_columns = (TENANT, "id", "committed_at")
    replay(
        [
            observations.select(*commit_columns, "encounter_id"),
            encounters.select(*commit_columns),
        ],
        buffer.start,
    )
    return buffer.outcomes.read().select(
        TENANT, "id", "encounter_id", "outcome", "released_at"
    )
