"""Warehouse tables and their directory layout."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from urllib.parse import quote

from pyspark.sql import SparkSession

from tenantsync import TENANT
from tenantsync.operators.marks import STATUS_SCHEMA
from tenantsync.sources.catalog import TableSpec
from tenantsync.sources.mapping import Target
from tenantsync.warehouse.consolidated import ConsolidatedTable
from tenantsync.warehouse.files import Folder
from tenantsync.warehouse.names import catalog_name, register_catalog_views
from tenantsync.warehouse.status import StatusTable
from tenantsync.warehouse.table import StoredTable

STATUS_VERSION = "status_version"

# The status table is excluded because a rollback also needs its older versions.
_PURGEABLE_AREAS = (
    "landing",
    "stage",
    "tombstones",
    "load_log",
    "consolidated",
    "quarantine",
    "changes",
    "derived",
)


class Warehouse:
    """Storage for all data replicated from one source database, under a root accessible to all executors.

    Set ``cluster_by_tenant`` when there are hundreds of tenants. This adds a shuffle to landing writes, but
    produces a few full-sized files per tenant instead of one file per tenant per task.

    Set ``named`` to register Spark catalog views that let any session query the current landing tables
    (:meth:`landing_name`), consolidated tables (:meth:`consolidated_name`) and watermarks (``status_name``).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        cluster_by_tenant: bool = False,
        named: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._cluster_by_tenant = cluster_by_tenant
        self._tables: dict[str, StoredTable] = {}
        self._named = named
        self.status_name = catalog_name(database, "processing_status")
        self.status = StatusTable(
            self._table("status", database, name_of=lambda _: self.status_name)
        )
        if named:
            self.status.stored.create(STATUS_SCHEMA)

    def landing(self, table: TableSpec) -> StoredTable:
        """Return the landing table for a source table, partitioned by tenant.

        Each version records the status table's version at write time, so that data and watermarks can be
        rolled back together.
        """
        return self._table(
            "landing",
            self.database,
            table.schema,
            table.name,
            name_of=partial(self.landing_name, table),
            partition_by=TENANT,
            annotate=lambda: {STATUS_VERSION: self.status.stored.version},
            cluster_writes=self._cluster_by_tenant,
        )

    def landing_name(self, table: TableSpec, tenant: str) -> str:
        return catalog_name(f"{self.database}_{tenant}_{table.schema}", table.name)

    def consolidated_name(self, target: Target, table: TableSpec) -> str:
        return catalog_name("_".join(target), table.name)

    def tombstones(self, table: TableSpec) -> StoredTable:
        """Return the tombstone table, which holds the latest change feed delete for each key."""
        return self._table("tombstones", self.database, table.schema, table.name)

    def stage(self, table: TableSpec) -> StoredTable:
        """Return the staging table, shared by all tenants, for the batch being merged into the landing table."""
        return self._table("stage", self.database, table.schema, f"stage_{table.name}")

    def load_log(self) -> StoredTable:
        """Return the table that logs the outcome of every load, partitioned by replication run."""
        return self._table("load_log", self.database, partition_by="run_id")

    def consolidated(self, target: Target, table: TableSpec) -> ConsolidatedTable:
        """Return the cross-tenant consolidated table ``<target database>.<target schema>.<table>``."""
        main_table = self._table(
            "consolidated",
            *target,
            table.name,
            name_of=lambda _: self.consolidated_name(target, table),
        )
        quarantine, changes = (
            self._table(area, *target, table.name) for area in ("quarantine", "changes")
        )
        return ConsolidatedTable(main_table, quarantine, changes, table)

    def derived(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a table derived from the replicated data, such as a report, summary or model."""
        return self._table("derived", self.database, name, partition_by=partition_by)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self._path("checkpoints", self.database, stream_name)

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """List paths under the root that no retained table version needs; see ``StoredTable.unused_paths``."""
        root = Folder(self.spark, self.root)
        unused = self.status.unused_paths()
        folders = list(_PURGEABLE_AREAS)
        while folders:
            folder = folders.pop()
            table = StoredTable(self.spark, f"{self.root}/{folder}")
            if table.exists:
                unused += table.unused_paths(keep_versions)
            else:
                folders += [
                    f"{folder}/{name}"
                    for name in root.entries(folder)
                    if "=" not in name and "." not in name
                ]
        return sorted(unused)

    def _table(
        self, *segments: str, name_of: Callable[[str], str] | None = None, **options
    ) -> StoredTable:
        path = self._path(*segments)
        if path not in self._tables:
            self._tables[path] = StoredTable(self.spark, path, **options)
            if self._named and name_of:
                register_catalog_views(self._tables[path], name_of)
        return self._tables[path]

    def _path(self, *segments: str) -> str:
        """Build a path under the root, escaping each segment to one directory as they come from hand-edited mappings."""
        return "/".join(
            [
                self.root,
                *(quote(segment, safe="").replace(".", "%2E") for segment in segments),
            ]
        )
