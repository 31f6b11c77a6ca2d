"""Alternative load strategies for append-only tables: a lookback window before the watermark, or bounded batches."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators.extract import prepare_landing_rows
from tenantsync.operators.joins import filter_new_keys
from tenantsync.operators.marks import (
    Watermarks,
    filter_after_watermarks,
    cursor_time,
    compute_high_watermarks,
    filter_not_after_watermarks,
)
from tenantsync.operators.ordered import Ordering
from tenantsync.plans.loading import (
    LoadResult,
    append_pending,
    load_append,
    store_watermarks,
)
from tenantsync.runtime import (
    MAX_CONTROL_ROWS,
    collect_control_rows,
    create_control_df,
    materialize,
)
from tenantsync.sources.catalog import TableSpec
from tenantsync.warehouse import Warehouse

_LOOKAHEAD_ROWS = 32


def sync_with_lookback(
    warehouse: Warehouse,
    table: TableSpec,
    source_df: DataFrame,
    lookback: timedelta,
    commit_time_column: str,
) -> int:
    """Load from ``lookback`` before the watermark to catch late commits, skipping keys that have already landed.

    Keys are deduplicated only against landed rows in the same window. A cursor later than the row's commit time
    indicates clock skew: the row is loaded but doesn't advance the watermark. Returns the new landing table version.
    """
    landing = warehouse.landing(table)
    watermarks = warehouse.status.marks(table)
    cursor = table.cursor
    extracted_df = prepare_landing_rows(
        filter_after_watermarks(source_df, cursor, watermarks, lookback), table
    )
    landing.create(extracted_df.schema)
    overlap_df = filter_after_watermarks(
        landing.read(), cursor, watermarks, lookback, landing.partitions()
    )
    load_append(
        filter_new_keys(extracted_df, overlap_df, table.row_key), landing, table
    )
    after_watermarks = filter_after_watermarks(
        landing.read(), cursor, watermarks, tenants=landing.partitions()
    )
    warehouse.status.advance_to(
        compute_high_watermarks(
            after_watermarks.filter(F.col(cursor) <= F.col(commit_time_column)), table
        )
    )
    return landing.version


def load_backlog(
    warehouse: Warehouse, table: TableSpec, source_df: DataFrame, max_batches: int
) -> list[list[LoadResult]]:
    """Load each tenant's backlog in at most ``max_batches`` batches of about equal size, oldest rows first.

    Each batch is a separate write, with counts and watermarks computed from the rows written. Rows that share a
    cursor value stay in the same batch, since the exclusive watermark filter would skip any left for the next one.
    Rows with a null cursor are not loaded.
    """
    landing = warehouse.landing(table)
    watermarks = dict(warehouse.status.marks(table))
    cursor = table.cursor
    eligible_df = source_df.filter(F.isnotnull(cursor))
    batch_results = []
    for planned_loads in plan_backlog_batches(
        filter_after_watermarks(eligible_df, cursor, watermarks),
        cursor,
        watermarks,
        max_batches,
    ):
        upper_bounds = {load.tenant: load.new_mark for load in planned_loads}
        batch_df = filter_not_after_watermarks(
            filter_after_watermarks(eligible_df, cursor, watermarks),
            cursor,
            upper_bounds,
        )
        loads = append_pending(
            prepare_landing_rows(batch_df, table), landing, table, watermarks
        )
        store_watermarks(warehouse, table, loads)
        watermarks |= {load.tenant: load.new_mark for load in loads}
        batch_results.append(loads)
    return batch_results


def plan_backlog_batches(
    backlog_df: DataFrame, cursor: str, watermarks: Watermarks, max_batches: int
) -> list[list[LoadResult]]:
    """Plan each tenant's batches, ending each at the cursor value that reaches the target size, including ties.

    Distinct cursor values are ranked once. Ties shift later boundaries, so each lookup fetches the values at and
    just after every multiple of the batch size. One lookup resolves all boundaries unless many rows are tied, and
    always resolves at least the next one.
    """
    cursor_times = backlog_df.select(
        TENANT, cursor_time(backlog_df, cursor).alias("at")
    )
    cursor_counts = cursor_times.groupBy(TENANT, "at").agg(F.count("*").alias("tied"))
    running_totals = Ordering.fit(cursor_times, [TENANT], ["at"]).scan(
        cursor_counts, total_before={"before": F.col("tied")}
    )
    ranks = materialize(
        running_totals.withColumn("through", F.expr("before + tied")), "backlog-ranks"
    )
    totals = dict(
        collect_control_rows(ranks.groupBy(TENANT).agg(F.max("through")), "tenants")
    )
    batch_sizes = {
        tenant: (total + max_batches - 1) // max_batches
        for tenant, total in totals.items()
    }
    offsets = dict.fromkeys(totals, 0)
    planned_watermarks = dict(watermarks)
    planned_loads = defaultdict(list)
    while pending_tenants := [
        tenant for tenant in totals if offsets[tenant] < totals[tenant]
    ]:
        progress = [
            (tenant, offsets[tenant], batch_sizes[tenant], totals[tenant])
            for tenant in pending_tenants
        ]
        lookahead = min(
            _LOOKAHEAD_ROWS, MAX_CONTROL_ROWS // (4 * max_batches * len(progress))
        )
        progress_df = create_control_df(
            ranks.sparkSession,
            progress,
            f"{TENANT} string, loaded long, quota long, total long",
        )
        near_boundary_sql = f"through > loaded AND (through = total OR (through - loaded) % quota < tied + {lookahead})"
        candidates = (
            ranks.join(F.broadcast(progress_df), TENANT)
            .filter(near_boundary_sql)
            .select(TENANT, "before", "through", "at")
        )
        for tenant, start_offset, end_offset, cursor_value in sorted(
            collect_control_rows(candidates, "round boundaries")
        ):
            if (
                start_offset
                < min(offsets[tenant] + batch_sizes[tenant], totals[tenant])
                <= end_offset
            ):
                planned_loads[tenant].append(
                    LoadResult(
                        tenant,
                        planned_watermarks.get(tenant),
                        end_offset - offsets[tenant],
                        cursor_value,
                    )
                )
                offsets[tenant], planned_watermarks[tenant] = end_offset, cursor_value
    return [
        [load for load in loads if load]
        for loads in zip_longest(*planned_loads.values())
    ]
