"""Persistent storage for watermarks."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators.extract import tenant_in
from tenantsync.operators.joins import union_all
from tenantsync.operators.marks import (
    STATUS_SCHEMA,
    Watermarks,
    advance_watermarks,
    status_matches_table,
    read_watermarks,
)
from tenantsync.runtime import create_control_df, create_empty_df
from tenantsync.sources.catalog import TableSpec
from tenantsync.warehouse.table import StoredTable


class StatusTable:
    """Stores one watermark per tenant and source table. Every update overwrites the whole table."""

    def __init__(self, stored: StoredTable):
        self.stored = stored
        self._lock = threading.Lock()
        self._waiting: dict[object, DataFrame] = {}
        self._fetched: dict[TableSpec, tuple[int, Watermarks]] = {}

    def read(self, version: int | None = None) -> DataFrame:
        version = self.stored.version if version is None else version
        return (
            self.stored.read(version=version)
            if version
            else create_empty_df(self.stored.spark, STATUS_SCHEMA)
        )

    def marks(self, table: TableSpec) -> Watermarks:
        """Return the watermark of each tenant that has one. A table without a cursor has no watermarks."""
        version = self.stored.version if table.cursor else 0
        cached_version, watermarks = self._fetched.get(table, (0, {}))
        if cached_version != version:
            watermarks = read_watermarks(self.read(version), table)
            self._fetched[table] = (version, watermarks)
        return watermarks

    def adopt(self, status_df: DataFrame) -> None:
        """Initialize the table from another loader's status rows."""
        with self._lock:
            self.stored.overwrite(status_df.select(*STATUS_SCHEMA.names))

    def advance_to(self, updates_df: DataFrame) -> None:
        """Advance watermarks to the given status rows, never backwards. Queued updates are batched into one write."""
        request_id = object()
        self._waiting[request_id] = updates_df
        with self._lock:
            pending = self._waiting.copy()
            if self._waiting.pop(request_id, None) is not None:
                self.stored.overwrite(
                    advance_watermarks(self.read(), union_all(pending.values()))
                )
                for committed_id in pending:
                    self._waiting.pop(committed_id, None)

    def advance(
        self, table: TableSpec, watermarks: Mapping[str, datetime | None]
    ) -> None:
        """Advance one table's watermarks. Call only after the data they cover has been published."""
        if any(watermarks.values()):
            self.advance_to(self._rows(table, watermarks))

    def reset(
        self, table: TableSpec, watermarks: Mapping[str, datetime | None]
    ) -> None:
        """Set watermarks to match re-created landing tables, even if that moves them backwards."""
        is_replaced = status_matches_table(table) & tenant_in(watermarks)
        with self._lock:
            self.stored.overwrite(
                self.read()
                .filter(~is_replaced)
                .unionByName(self._rows(table, watermarks))
            )

    def restore(self, table: TableSpec, version: int) -> None:
        """Restore one table's watermarks from an earlier version."""
        matches_table = status_matches_table(table)
        with self._lock:
            self.stored.overwrite(
                self.read()
                .filter(~matches_table)
                .unionByName(self.read(version).filter(matches_table))
            )

    def forget(self, tenant: str) -> None:
        """Delete a tenant's watermarks and expire earlier versions so that they can't be restored."""
        with self._lock:
            self.stored.overwrite(self.read().filter(F.col(TENANT) != tenant))
            self.stored.forget_history()

    def unused_paths(self) -> list[str]:
        """Return the paths that no unexpired version references. A rollback may need any unexpired version."""
        return (
            self.stored.unused_paths(keep_versions=self.stored.version)
            if self.stored.exists
            else []
        )

    def _rows(
        self, table: TableSpec, watermarks: Mapping[str, datetime | None]
    ) -> DataFrame:
        records = [
            (tenant, table.schema, table.name, watermark)
            for tenant, watermark in watermarks.items()
        ]
        return create_control_df(self.stored.spark, records, STATUS_SCHEMA)
