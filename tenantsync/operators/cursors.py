"""Diagnostics for watermark-based incremental loads: backlog, unsafe cursor values and missed rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.timestamps import timestamp_ntz_literal, whole_units_between
from tenantsync.operators.joins import join_by_key
from tenantsync.operators.marks import MARK, Watermarks, cursor_time, with_watermarks
from tenantsync.operators.ordered import Ordering
from tenantsync.runtime import materialize, materialize_lookup
from tenantsync.sources.catalog import CREATED_AT, TableSpec


def backlog(
    rows: DataFrame, table: TableSpec, marks: Watermarks, now: datetime
) -> DataFrame:
    """Count the rows and keys pending after each tenant's watermark, with the age of the oldest row in whole hours."""
    cursor_df = rows.select(
        TENANT,
        F.struct(*table.keys).alias("key"),
        cursor_time(rows, table.cursor).alias("at"),
    )
    watermarked = with_watermarks(cursor_df, marks)
    pending = watermarked.selectExpr(
        TENANT, MARK, "if(mark IS NULL OR at > mark, struct(key, at), NULL) AS pending"
    )
    backlog_stats = pending.groupBy(TENANT, MARK).agg(
        F.expr("count(pending) AS pending_rows"),
        F.expr("count(DISTINCT pending.key) AS pending_ids"),
        F.expr("min(pending.at) AS oldest_pending"),
    )
    lag_hours = whole_units_between(
        F.col("oldest_pending"), timestamp_ntz_literal(now), timedelta(hours=1)
    )
    return backlog_stats.withColumn(
        "behind_hours", F.when(lag_hours < 0, 0).otherwise(lag_hours)
    )


def cursor_hazards(
    rows: DataFrame, table: TableSpec, marks: Watermarks, now: datetime
) -> DataFrame:
    """Count the cursor values that are unsafe for watermark-based loading, per tenant.

    Null cursors are never extracted once a watermark exists. Future cursors advance the watermark past rows that have
    not arrived yet. Backward cursors precede the row's creation time. Tied cursors may commit before and after a load.
    """
    created_column = CREATED_AT if CREATED_AT in rows.columns else table.cursor
    cursor_counts = rows.groupBy(
        TENANT, cursor_time(rows, table.cursor).alias("at")
    ).agg(
        F.count("*").alias("tied"),
        F.expr(f"count_if({table.cursor} < {created_column}) AS backward"),
    )
    watermarked = with_watermarks(cursor_counts, marks).withColumn(
        "now", timestamp_ntz_literal(now)
    )
    return watermarked.groupBy(TENANT).agg(
        F.expr("sum(tied) AS row_count"),
        F.expr("sum(if(at IS NULL, tied, 0)) AS null_rows"),
        F.expr("sum(if(at >= now, tied, 0)) AS future_rows"),
        F.expr("sum(if(at = mark, tied, 0)) AS at_mark_rows"),
        F.expr("sum(backward) AS backward_rows"),
        F.expr("max(if(at IS NULL, 0, tied)) AS largest_tie"),
    )


def find_missed_late_commits(
    rows: DataFrame, table: TableSpec, committed_at: str
) -> DataFrame:
    """Return the distinct rows that daily midnight loads would miss, each with the watermark in effect at its commit.

    There is one watermark per tenant and day. Unless there are too many to broadcast, only missed rows are shuffled.
    """
    commits = rows.select(
        *table.row_key,
        table.cursor,
        committed_at,
        F.to_date(committed_at).alias("_day"),
    )
    daily_max = commits.groupBy(TENANT, "_day").agg(
        F.max(table.cursor).alias("_greatest")
    )
    prior_days_window = (
        Window.partitionBy(TENANT)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marks = daily_max.select(
        TENANT, "_day", F.max("_greatest").over(prior_days_window).alias(MARK)
    )
    watermark_lookup = materialize_lookup(
        marks.filter(F.isnotnull(MARK)), "daily-marks"
    )
    watermarked = join_by_key(commits, watermark_lookup, [TENANT, "_day"], "inner")
    return (
        watermarked.filter(f"({table.cursor} > {MARK}) IS NOT TRUE")
        .drop("_day")
        .distinct()
    )


def find_id_gaps(
    rows: DataFrame, id_column: str, created_at: str = CREATED_AT
) -> DataFrame:
    """Return the gaps in each tenant's id sequence, with the creation times of the rows before and after each gap.

    Ids are grouped into blocks of 1,024 consecutive values. Only ids that start or end a contiguous run within their
    block are passed to the sort across blocks.
    """
    entry = F.struct(F.col(id_column).alias("id"), F.col(created_at).alias("created"))
    blocks = rows.groupBy(TENANT, F.shiftright(id_column, 10)).agg(
        F.sort_array(F.collect_set(entry)).alias("block")
    )
    flagged = blocks.selectExpr(
        TENANT, "block", "posexplode(block) AS (at, entry)"
    ).selectExpr(
        TENANT,
        "entry",
        "get(block, at - 1).id + 1 IS DISTINCT FROM entry.id AS starts_run",
        "get(block, at + 1).id - 1 IS DISTINCT FROM entry.id AS ends_run",
    )
    boundaries = materialize(flagged.filter("starts_run OR ends_run"), "run-edges")
    with_previous = Ordering.fit(boundaries, [TENANT], ["entry"]).scan(
        boundaries, previous={"below": F.col("entry")}
    )
    return with_previous.filter(
        "starts_run AND try_add(below.id, 1) < entry.id"
    ).selectExpr(
        TENANT,
        "below.id + 1 AS gap_start",
        "entry.id - 1 AS gap_end",
        "below.created AS created_before",
        "entry.created AS created_after",
    )
