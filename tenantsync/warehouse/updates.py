"""Key-based updates to stored tables that minimize the data read and rewritten."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tenantsync.functions.text import identifier_sql, string_sql
from tenantsync.operators.joins import join_by_key, filter_new_keys
from tenantsync.warehouse.table import RowFilter, StoredTable
from tenantsync.warehouse.versions import BatchId, Part

# Below this table size, pruning costs more than it saves.
SEARCH_FROM_BYTES = 256 * 1024 * 1024
# Pruning reads the incoming batch two more times and only saves work on the stored key columns, which are a fraction
# of the table's bytes. The table must therefore also be this many times the size of the batch.
SEARCH_FROM_RATIO = 8

_MAX_KEY_RANGES = 256


def build_key_filter(keys: DataFrame) -> RowFilter:
    """Build a filter that semi-joins rows with the distinct ``keys`` on all columns of ``keys``."""
    return lambda df: join_by_key(df, keys, keys.columns, "left_semi")


def find_matching_parts(
    table: StoredTable, row_filter: RowFilter, partitions: Collection[str] | None = None
) -> list[Part]:
    """Return parts that cover every row matching the filter. A large table is pruned to the files with matches."""
    return (
        list(table.find_files(row_filter, partitions))
        if _is_large(table, partitions)
        else table.parts(partitions)
    )


def rewrite_parts(
    table: StoredTable,
    keys: DataFrame,
    change: RowFilter,
    partitions: Collection[str] | None = None,
    batch_id: BatchId | None = None,
) -> None:
    """Rewrite the parts that contain any of the distinct ``keys``, applying ``change`` to all their rows.

    Does nothing if ``batch_id`` has already been applied.
    """
    if not table.has_applied(batch_id):
        affected_parts = find_matching_parts(table, build_key_filter(keys), partitions)
        table.publish(
            table.write(change(table.read_parts(affected_parts))),
            retiring=affected_parts,
            batch_id=batch_id,
        )


def delete_and_insert(
    table: StoredTable, keys: DataFrame, inserts: DataFrame | None = None
) -> None:
    """Atomically delete the rows that match any of the distinct ``keys`` and add ``inserts`` (copy-on-write)."""

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        retained_df = join_by_key(existing_df, keys, keys.columns, "left_anti")
        return retained_df if inserts is None else retained_df.unionByName(inserts)

    rewrite_parts(table, keys, apply_changes)


def upsert_merge_on_read(
    table: StoredTable, keys: DataFrame, inserts: DataFrame, notes: dict | None = None
) -> None:
    """Like :func:`delete_and_insert`, but write position deletes instead of rewriting data files."""
    table.publish(
        table.write_change(inserts, build_key_filter(keys)(table.locate())), notes=notes
    )


def filter_new_rows(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str] = (),
    find_by: Sequence[str] = (),
    batch_bytes: int = 0,
) -> DataFrame:
    """Return one row for each key that isn't already in the table. Without ``keys``, whole rows are compared.

    A large table is first pruned to the incoming keys. When those are few enough to broadcast, this avoids
    shuffling the table for the anti join. ``find_by`` may name a few selective columns for file pruning; only those
    columns are then read from files that can't contain a match.

    Pruning recomputes ``df``. If its size is given as ``batch_bytes``, only a table many times larger is pruned.
    """
    if find_by:
        existing_df = table.read_parts(
            find_matching_parts(table, build_key_filter(df.select(*find_by).distinct()))
        )
    else:
        existing_df = read_key_ranges(table, df, keys, batch_bytes)
    if not keys:
        df, existing_df = (
            frame.select(F.struct(*df.columns).alias("_row"))
            for frame in (df, existing_df)
        )
    join_keys = list(keys) or ["_row"]
    if _is_large(table, batch_bytes=batch_bytes):
        existing_df = existing_df.join(
            df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    return filter_new_keys(df, existing_df, join_keys).select("*" if keys else "_row.*")


def read_key_ranges(
    table: StoredTable, df: DataFrame, keys: Sequence[str], batch_bytes: int = 0
) -> DataFrame:
    """Read a superset of the stored rows that match ``df`` on ``keys``. Key values must not be null.

    For a large table, the min/max range of the last key column, grouped by the others, is pushed down to the scan.
    With sequential ids, Parquet statistics then skip nearly all historical data.
    """
    existing_df = table.read()
    is_comparable = all(
        isinstance(df.schema[name].dataType, (IntegralType, StringType))
        for name in keys
    )
    if not (keys and is_comparable and _is_large(table, batch_bytes=batch_bytes)):
        return existing_df
    *group_keys, range_key = map(identifier_sql, keys)
    ranges = (
        df.groupBy(*group_keys)
        .agg(F.min(range_key), F.max(range_key))
        .take(_MAX_KEY_RANGES + 1)
    )
    if len(ranges) > _MAX_KEY_RANGES:
        group_keys, ranges = [], df.agg(F.min(range_key), F.max(range_key)).collect()
    comparisons = [
        *(f"{name} =" for name in group_keys),
        f"{range_key} >=",
        f"{range_key} <=",
    ]
    literals = (
        [string_sql(str(value)) for value in bounds]
        for bounds in ranges
        if None not in bounds
    )
    return existing_df.filter(
        " OR ".join(
            " AND ".join(map(" ".join, zip(comparisons, values))) for values in literals
        )
        or "false"
    )


def _is_large(
    table: StoredTable, partitions: Collection[str] | None = None, batch_bytes: int = 0
) -> bool:
    return sum(part.size for part in table.parts(partitions)) >= max(
        SEARCH_FROM_BYTES, SEARCH_FROM_RATIO * batch_bytes
    )
