"""Streaming queries that monitor a feed's volume, late arrivals and outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantsync import TENANT
from tenantsync.functions.timestamps import hour_start, time_bucket_index
from tenantsync.operators.merge import get_latest_versions
from tenantsync.runtime import clone_session
from tenantsync.streaming.feeds import for_each_batch
from tenantsync.warehouse import BatchId, StoredTable
from tenantsync.warehouse.updates import rewrite_parts

_COUNT_STORES = 8


def create_monitor_session(spark: SparkSession) -> SparkSession:
    """Create a session for reading a load monitor's feed that limits the number of state stores.

    A stream gets one state store per shuffle partition, and that setting is normally sized for full tables. Each
    store writes files on every batch, no matter how little state it holds.
    """
    session = clone_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", _COUNT_STORES)
    return session


def start_load_monitor(
    counts: StoredTable, checkpoint: str, late_after: timedelta, feed: DataFrame
) -> StreamingQuery:
    """Maintain ``counts`` of total and late-committed rows per tenant and ``created_at`` hour.

    Streaming state holds one row per tenant and hour regardless of volume, and each batch emits only updated
    hours. Counts increase monotonically, so the row with the highest ``delivered_rows`` is the latest.
    """
    keys = [TENANT, "hour_start"]
    created_at = F.col("created_at")
    committed_at = F.col("committed_at")
    grouped = feed.filter(created_at.isNotNull()).groupBy(
        TENANT, hour_start(created_at).alias("hour_start")
    )
    hourly_df = grouped.agg(
        F.count("*").alias("delivered_rows"),
        F.count_if(committed_at - created_at > late_after).alias("late_rows"),
        F.max(committed_at).alias("last_committed_at"),
    )
    counts.create(hourly_df.schema)

    def write_batch(updates_df: DataFrame, _: BatchId) -> None:
        def merge(existing_df: DataFrame) -> DataFrame:
            return get_latest_versions(
                existing_df.unionByName(updates_df), keys, [F.col("delivered_rows")]
            )

        rewrite_parts(counts, updates_df.select(*keys), merge)

    return for_each_batch(hourly_df, checkpoint, write_batch, output_mode="update")


def start_spell_tracker(
    spells: StoredTable, checkpoint: str, gap: timedelta, feed: DataFrame
) -> StreamingQuery:
    """Sessionize each tenant's commits into ``spells``, grouping consecutive commits at most ``gap`` apart."""
    spells.create(compute_activity_spans(feed, gap).schema)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        def merge(existing_df: DataFrame) -> DataFrame:
            return merge_spans(
                existing_df.unionByName(compute_activity_spans(batch_df, gap)), gap
            )

        rewrite_parts(
            spells, batch_df.select(TENANT).distinct(), merge, batch_id=batch_id
        )

    return for_each_batch(feed.select(TENANT, "committed_at"), checkpoint, write_batch)


def compute_activity_spans(df: DataFrame, gap: timedelta) -> DataFrame:
    """Return one span per tenant and time bucket of length ``gap``. Commits in a bucket always share a session."""
    committed_at = F.col("committed_at")
    spans_df = df.groupBy(
        TENANT, time_bucket_index(committed_at, gap).alias("_period")
    ).agg(
        F.min(committed_at).alias("first_committed_at"),
        F.max(committed_at).alias("last_committed_at"),
        F.count("*").alias("delivered_rows"),
    )
    return spans_df.drop("_period")


def merge_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart. Elapsed time bounds the span count per tenant."""
    window = Window.partitionBy(TENANT).orderBy("first_committed_at")
    max_previous_end = F.max("last_committed_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "_opens", F.col("first_committed_at") - max_previous_end > gap
    )
    grouped = flagged_df.withColumn(
        "_spell", F.count_if("_opens").over(window)
    ).groupBy(TENANT, "_spell")
    return grouped.agg(
        F.min("first_committed_at").alias("first_committed_at"),
        F.max("last_committed_at").alias("last_committed_at"),
        F.sum("delivered_rows").alias("delivered_rows"),
    ).drop("_spell")
