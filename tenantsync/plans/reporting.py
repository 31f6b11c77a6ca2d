"""Writing and maintaining reporting tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync.operators.columns import apply_mapping
from tenantsync.operators.joins import join_by_key, join_dimension
from tenantsync.operators.merge import ACTION, compare_by_key
from tenantsync.operators.metrics import (
    SUMMARY_KEY,
    combine_summaries,
    summarize_readings,
)
from tenantsync.operators.physicians import FACILITY_LINK, FLAT_MAPPING, with_facility
from tenantsync.runtime import materialize, materialize_with_aggregate, run_concurrently
from tenantsync.sources.catalog import TableSpec
from tenantsync.sources.mapping import Target
from tenantsync.sources.tables import scan_table, write_table
from tenantsync.warehouse import BatchId, StoredTable, Warehouse
from tenantsync.warehouse.updates import delete_and_insert, rewrite_parts

CatalogName = tuple[str, str]


def denormalize(
    df: DataFrame,
    dimension_df: DataFrame,
    on: Mapping[str, str],
    mappings: Sequence[tuple[str, str, str, str]],
    target: CatalogName | None = None,
) -> DataFrame:
    """Join ``df`` to a dimension and apply the column mappings. Append the result to ``target`` if given."""
    flat_df = apply_mapping(join_dimension(df, dimension_df, on), mappings)
    if target:
        write_table(flat_df, *target)
    return flat_df


def flatten_physicians(
    spark: SparkSession,
    job_name: str,
    physician_table: CatalogName,
    facility_table: CatalogName,
    target: CatalogName,
    on: Mapping[str, str] = FACILITY_LINK,
) -> None:
    """Append a denormalized row to ``target`` for every physician with a matching facility.

    Tables are given as (database, table) names, and ``on`` maps physician join keys to facility join keys.
    """
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(job_name)
    try:
        joined_df = with_facility(
            scan_table(spark, *physician_table), scan_table(spark, *facility_table), on
        )
        write_table(apply_mapping(joined_df, FLAT_MAPPING), *target)
    finally:
        sc.setJobDescription(previous_description)


def flatten_consolidated(
    warehouse: Warehouse,
    target: Target,
    physician_table: TableSpec,
    facility_table: TableSpec,
    on: Mapping[str, str],
    flat_table: StoredTable,
    unmatched_table: StoredTable,
) -> None:
    """Rebuild the denormalized physician table from the consolidated tables, refreshing stale inputs first.

    Consolidated tables have no tenant column, so a join key may match several facilities. Physicians with multiple
    matches or none go to ``unmatched_table``. Nothing is written if neither input has changed since the last run.
    """
    inputs = {
        table: warehouse.consolidated(target, table)
        for table in (physician_table, facility_table)
    }
    refresh_tasks = [
        partial(consolidated.follow, warehouse.landing(table))
        for table, consolidated in inputs.items()
    ]
    run_concurrently(warehouse.spark, refresh_tasks)
    input_state = {
        "inputs": {stored.rows.path: stored.rows.version for stored in inputs.values()},
        "on": dict(on),
    }
    if flat_table.notes == input_state:
        return
    physicians_df = inputs[physician_table].read()
    facilities_df = inputs[facility_table].read()
    keys = list(on.values())
    duplicate_keys_df = facilities_df.groupBy(*keys).count().filter("count > 1")
    unique_facilities_df = join_by_key(
        facilities_df, duplicate_keys_df, keys, "left_anti"
    )
    joined_df = materialize(
        with_facility(physicians_df, unique_facilities_df, on, "left"),
        "physicians-with-facility",
    )
    unmatched_table.overwrite(
        joined_df.filter("has_facility IS NULL").select(*physicians_df.columns)
    )
    flat_df = apply_mapping(joined_df.filter("has_facility"), FLAT_MAPPING)
    flat_table.publish(
        flat_table.write(flat_df), dropping=flat_table.partitions(), notes=input_state
    )


def refresh_by_key(
    table: StoredTable, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sync a keyed table to ``source_df`` with inserts, updates and deletes. Return each key's ``action``."""
    table.create(source_df.schema)
    is_changed = f"{ACTION} <> 'unchanged'"
    diff_df = compare_by_key(table.read(), source_df, keys)
    actions_df, change_count = materialize_with_aggregate(
        diff_df, "actions", f"count_if({is_changed})"
    )
    if change_count:
        upserts_df = actions_df.filter(F.col(ACTION).isin("inserted", "updated")).drop(
            ACTION
        )
        delete_and_insert(
            table, actions_df.filter(is_changed).select(*keys), upserts_df
        )
    return actions_df


def add_to_metric_summary(
    summary: StoredTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    column: str,
    batch_id: BatchId,
) -> None:
    """Merge a batch of new rows into the stored daily statistics, exactly once per batch ID.

    Earlier batches are never reread: late-arriving rows update their day's statistics via the stored counts and sums.
    """
    increment_df = summarize_readings(batch_df, keys, column)
    summary.create(increment_df.schema)
    group_keys_df = increment_df.select(*SUMMARY_KEY)
    rewrite_parts(
        summary,
        group_keys_df,
        lambda df: combine_summaries(df.unionByName(increment_df)),
        batch_id=batch_id,
    )
