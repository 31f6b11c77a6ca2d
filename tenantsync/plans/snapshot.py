"""Point-in-time extraction of related tables from a live source."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.text import identifier_sql
from tenantsync.operators.extract import between, prepare_landing_rows
from tenantsync.operators.joins import join_by_key
from tenantsync.runtime import (
    materialize_lookup,
    clone_session,
    run_concurrently,
    new_scratch_path,
)
from tenantsync.sources.catalog import UPDATED_AT, TableSpec
from tenantsync.sources.tenants import Source
from tenantsync.warehouse import StoredTable, Warehouse

STATE = "state"
LANDED = "landed"
HELD_BACK = "held_back"
CHANGED_SINCE = "changed_since"
STATES = (LANDED, HELD_BACK, CHANGED_SINCE)

# A foreign key value shared by more rows than this is a hot key: its rows are never shuffled into a single task.
HOT_REFERENCE_ROWS = 50_000


@dataclass(frozen=True)
class SnapshotTable:
    """A table to include in a snapshot.

    ``visible_at`` names the column recording when a row became visible; null means it was always visible.
    ``parents`` maps foreign key columns to their parent tables, which must have a single-column key and come
    earlier in the snapshot.
    """

    table: TableSpec
    visible_at: str
    parents: Mapping[str, TableSpec] = field(default_factory=dict)


def extract_snapshot(
    source: Source,
    warehouse: Warehouse,
    members: Sequence[SnapshotTable],
    as_of: datetime,
    tenants: Collection[str] | None = None,
) -> dict[TableSpec, StoredTable]:
    """Snapshot related tables as of just before the past timestamp ``as_of``, preserving referential integrity.

    The tables are read concurrently over many connections, so no single transaction spans them. Instead, the
    source filters every read by the same timestamp, which excludes anything committed during the extraction.
    PostgreSQL sources are also read within one shared snapshot.

    A row updated at or after ``as_of`` is not landed, because its earlier values are lost. A child row whose parent
    is not in the snapshot is held back, along with its descendants. Each stored table is partitioned into
    LANDED, CHANGED_SINCE and HELD_BACK, and parent tables are published before their children.
    """
    for position, member in enumerate(members):
        preceding_tables = {other.table for other in members[:position]}
        if not preceding_tables.issuperset(member.parents.values()):
            raise ValueError(f"The parents of {member.table} must come before it")

    # Allow more concurrent file writers than there are states; otherwise Spark sorts each task's rows before writing.
    session = clone_session(warehouse.spark)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(STATES) + 1)

    def extract_table(frozen_source: Source, member: SnapshotTable) -> DataFrame:
        source_df = frozen_source.read(member.table, tenants)
        visible_df = source_df.filter(
            F.isnull(member.visible_at)
            | between(source_df, member.visible_at, None, as_of)
        )
        extract_df = prepare_landing_rows(visible_df, member.table)
        path = new_scratch_path(warehouse.spark, "snapshot")
        extract_df.write.parquet(path)
        return session.read.schema(extract_df.schema).parquet(path)

    with source.frozen(tenants) as frozen_source:
        extracts = run_concurrently(
            warehouse.spark,
            [partial(extract_table, frozen_source, member) for member in members],
        )
    snapshot: dict[TableSpec, StoredTable] = {}
    for member, extract_df in zip(members, extracts, strict=True):
        is_changed = (
            between(extract_df, UPDATED_AT, as_of, None)
            if UPDATED_AT in extract_df.columns
            else F.lit(False)
        )
        df = extract_df.withColumn(
            STATE, F.when(is_changed, CHANGED_SINCE).otherwise(LANDED)
        )
        for column, parent in member.parents.items():
            parent_keys_df = (
                snapshot[parent]
                .read([LANDED])
                .select(*parent.row_key)
                .toDF(TENANT, column)
            )
            df = _exclude_orphans(
                df,
                column,
                _find_hot_or_missing_references(extract_df, column, parent_keys_df),
            )
        stored_table = warehouse.derived(
            f"snapshot_{member.table.schema}_{member.table.name}", STATE
        )
        stored_table.overwrite(df)
        snapshot[member.table] = stored_table
    return snapshot


def _find_hot_or_missing_references(
    child_df: DataFrame, foreign_key: str, parent_keys_df: DataFrame
) -> DataFrame:
    """Return the distinct foreign key values that are skewed (``_hot``) or have no parent (``_missing``).

    A null foreign key never counts as missing. Only keys are shuffled, after map-side partial aggregation.
    """
    child_keys_df = child_df.select(TENANT, foreign_key, F.lit(True).alias("_is_child"))
    all_keys_df = child_keys_df.unionByName(
        parent_keys_df.withColumn("_is_child", F.lit(False))
    )
    flagged_keys_df = all_keys_df.groupBy(TENANT, foreign_key).agg(
        (F.count_if("_is_child") > HOT_REFERENCE_ROWS).alias("_hot"),
        (F.isnotnull(foreign_key) & F.every("_is_child")).alias("_missing"),
    )
    return materialize_lookup(
        flagged_keys_df.filter("_hot OR _missing"), "snapshot-references"
    )


def _exclude_orphans(
    df: DataFrame, foreign_key: str, flagged_keys_df: DataFrame
) -> DataFrame:
    """Mark LANDED rows as HELD_BACK if their parent is missing.

    Hot keys are few by definition, so they are broadcast. The rows are shuffled only if the remaining keys are too
    many to broadcast. Rows with hot keys are already resolved by then, and are salted to avoid skew.
    """
    join_keys = [TENANT, foreign_key]
    hot_keys_df = flagged_keys_df.filter("_hot").select(
        *join_keys, F.col("_missing").alias("_hot_missing")
    )
    cold_keys_df = flagged_keys_df.filter("NOT _hot").select(
        *join_keys, F.lit(0).cast("long").alias("_salt"), "_missing"
    )
    salt = F.when(
        F.isnotnull("_hot_missing"), F.xxhash64(*map(identifier_sql, df.columns))
    ).otherwise(0)
    salted_df = join_by_key(df, F.broadcast(hot_keys_df), join_keys).withColumn(
        "_salt", salt
    )
    joined_df = join_by_key(salted_df, cold_keys_df, [*join_keys, "_salt"])
    is_orphan = F.coalesce("_hot_missing", "_missing") & (F.col(STATE) == LANDED)
    result_df = joined_df.withColumn(
        STATE, F.when(is_orphan, HELD_BACK).otherwise(F.col(STATE))
    )
    return result_df.drop("_hot_missing", "_salt", "_missing")
