"""Streaming queries that land, consolidate and flatten rows with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenantsync.operators.columns import apply_mapping
from tenantsync.operators.extract import prepare_landing_rows
from tenantsync.operators.physicians import KEYED_FLAT_MAPPING, with_facility
from tenantsync.plans.loading import load_append, merge_batch
from tenantsync.runtime import run_concurrently
from tenantsync.sources.catalog import TableSpec
from tenantsync.streaming.feeds import estimate_batch_bytes, for_each_batch
from tenantsync.warehouse import BatchId, ConsolidatedTable, StoredTable, Warehouse
from tenantsync.warehouse.updates import filter_new_rows


def start_appending(
    warehouse: Warehouse, table: TableSpec, feed: DataFrame
) -> StreamingQuery:
    """Load an append-only feed, deduplicating by key regardless of arrival time or differences in other columns."""
    landing = warehouse.landing(table)
    prepared_df = prepare_landing_rows(feed, table)
    landing.create(prepared_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_df = filter_new_rows(
            landing, batch_df, table.row_key, batch_bytes=estimate_batch_bytes(batch_df)
        )
        load_append(new_df, landing, table, batch_id)

    return for_each_batch(
        prepared_df,
        warehouse.checkpoint(f"append_{table.schema}_{table.name}"),
        write_batch,
    )


def start_merging(
    warehouse: Warehouse, table: TableSpec, feed: DataFrame
) -> StreamingQuery:
    """Upsert a feed, keeping the latest version per key so that arrival order and replays don't affect the result."""
    table.require_keys()
    prepared_df = prepare_landing_rows(feed, table)
    warehouse.landing(table).create(prepared_df.schema)
    checkpoint = warehouse.checkpoint(f"merge_{table.schema}_{table.name}")
    return for_each_batch(
        prepared_df,
        checkpoint,
        lambda batch_df, _: merge_batch(warehouse, table, batch_df),
    )


def start_consolidating(
    consolidated: ConsolidatedTable, checkpoint: str, landed: DataFrame
) -> StreamingQuery:
    """Append the distinct rows of a landing feed to a consolidated table. Replays are idempotent."""
    consolidated.create(landed)
    return for_each_batch(
        landed, checkpoint, lambda batch_df, _: consolidated.extend(batch_df)
    )


def start_flattening(
    facilities: DataFrame,
    flat: StoredTable,
    unmatched: StoredTable,
    checkpoint: str,
    physicians: DataFrame,
) -> StreamingQuery:
    """Join incoming physicians to facilities, appending matches to ``flat`` and the rest to ``unmatched``."""
    joined_df = with_facility(physicians, facilities, how="left")
    flat.create(apply_mapping(joined_df, KEYED_FLAT_MAPPING).schema)
    unmatched.create(physicians.schema)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        matched_df = apply_mapping(batch_df.filter("has_facility"), KEYED_FLAT_MAPPING)
        unmatched_df = batch_df.filter("has_facility IS NULL").select(
            *physicians.columns
        )
        appends = [
            lambda: flat.append(matched_df, batch_id),
            lambda: unmatched.append(unmatched_df, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, appends)

    return for_each_batch(joined_df, checkpoint, write_batch)
