"""Catalog views that expose a stored table's current rows to plain SQL queries."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql.types import StructType

from tenantsync.functions.text import identifier_sql, string_sql
from tenantsync.runtime import run_concurrently
from tenantsync.warehouse.table import (
    POSITION,
    POSITION_SQL,
    UNPARTITIONED,
    StoredTable,
)
from tenantsync.warehouse.versions import Version


def catalog_name(database: str, table: str) -> str:
    """Return ``database.table``, escaping characters that a catalog might reject or lowercase as ``_<hex code>_``."""
    return ".".join(
        re.sub("[^a-z0-9_]", lambda match: f"_{ord(match[0]):x}_", name)
        for name in (database, table)
    )


def register_catalog_views(
    table: StoredTable, get_view_name: Callable[[str], str]
) -> None:
    """Register and maintain a view of each partition, or of the whole table, under its :func:`catalog_name`.

    A view lists the files of one version and is redefined atomically after every commit that changes its rows. If the
    process stops between the two steps, readers see the previous version until this is called again.
    """

    def sync_views(before: Version, after: Version) -> None:
        partitions = (
            {*before.partition_schemas, *after.partition_schemas}
            if table.partition_by
            else {UNPARTITIONED}
        )
        tasks = [
            partial(_sync_view, table, get_view_name(partition), query)
            for partition in partitions
            if (query := _build_view_query(table, after, partition))
            != _build_view_query(table, before, partition)
        ]
        run_concurrently(table.spark, tasks)

    table.watch(sync_views)


def _sync_view(table: StoredTable, name: str, query: str | None) -> None:
    spark, (database, view) = table.spark, map(identifier_sql, name.split("."))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {string_sql(f'{table.path}/views')}"
    )
    if query is None:
        spark.sql(f"DROP VIEW IF EXISTS {database}.{view}")
    else:
        command = (
            "ALTER" if spark.catalog.tableExists(f"{database}.{view}") else "CREATE"
        )
        spark.sql(f"{command} VIEW {database}.{view} AS {query}")


def _build_view_query(
    table: StoredTable, snapshot: Version, partition: str
) -> str | None:
    schema = snapshot.partition_schemas.get(
        partition, None if table.partition_by else snapshot.schema
    )
    if not schema:
        return None
    fields = [
        field
        for field in StructType.fromJson(json.loads(schema))
        if field.name != table.partition_by
    ]
    parts = snapshot.parts_of([partition])
    if not parts:
        nulls = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {identifier_sql(field.name)}"
            for field in fields
        )
        return f"SELECT {', '.join(nulls)} WHERE false"
    source_sql = _build_parquet_source_sql(table, (part.path for part in parts))
    if removals := snapshot.removal_folders(parts):
        subquery = f"(SELECT *, {POSITION_SQL} AS {POSITION} FROM {source_sql})"
        source_sql = f"{subquery} LEFT ANTI JOIN {_build_parquet_source_sql(table, removals)} USING ({POSITION})"
    return f"SELECT {', '.join(identifier_sql(field.name) for field in fields)} FROM {source_sql}"


def _build_parquet_source_sql(table: StoredTable, paths: Iterable[str]) -> str:
    escaped_paths = ",".join(
        re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path) for path in sorted(paths)
    )
    return "parquet." + identifier_sql(f"{table.path}/{{{escaped_paths}}}")
