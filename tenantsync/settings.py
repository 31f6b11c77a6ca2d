"""The CLI settings file: source and warehouse locations, and table keys."""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tenantsync.sources.catalog import TableSpec, read_catalog
from tenantsync.sources.jdbc import Connection, Slicing, scan_catalog
from tenantsync.sources.tenants import DatabaseSource, Source, StackedSource
from tenantsync.warehouse import Warehouse


@dataclass(frozen=True)
class TableSettings:
    keys: list[str] | None = None
    tie_breakers: list[str] = field(default_factory=list)
    slice_by: str | None = None
    slices: int = 8


@dataclass(frozen=True)
class Settings:
    """Source, warehouse and per-table configuration.

    The source is, in order of precedence, ``connections``, ``source_folder`` or the Spark catalog.
    ``catalog`` is a Parquet copy of the source's column metadata; if unset, the first tenant's database is
    queried. ``default_keys`` apply to every table that has those columns and no explicitly configured keys.
    """

    database: str
    warehouse: str
    source_folder: str | None = None
    catalog: str | None = None
    cluster_by_tenant: bool = False
    publish_names: bool = False
    default_keys: list[str] = field(default_factory=list)
    tables: dict[str, TableSettings] = field(default_factory=dict)
    connections: dict[str, Connection] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Settings:
        """Load a TOML file, expanding ``$NAME`` environment variables in connection values."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        tables = {
            name: TableSettings(**section)
            for name, section in config.pop("tables", {}).items()
        }
        connections = {}
        for tenant, section in config.pop("connections", {}).items():
            options = {
                name: os.path.expandvars(str(value)) for name, value in section.items()
            }
            connections[tenant] = Connection(options.pop("url"), options)
        return cls(**config, tables=tables, connections=connections)

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(
            spark,
            self.warehouse,
            self.database,
            self.cluster_by_tenant,
            self.publish_names,
        )

    def open_source(self, spark: SparkSession) -> Source:
        if self.connections:
            slicings = {
                name: Slicing(cfg.slice_by, cfg.slices)
                for name, cfg in self.tables.items()
                if cfg.slice_by
            }
            return DatabaseSource(spark, self.connections, slicings)
        if self.source_folder:
            return StackedSource.in_folder(spark, self.source_folder)
        return StackedSource.in_catalog(spark)

    def read_tables(self, spark: SparkSession) -> dict[str, TableSpec]:
        """Return the source's base tables with their configured keys, indexed by ``schema.table``."""
        if self.catalog:
            columns_df = spark.read.parquet(self.catalog)
        elif self.connections:
            columns_df = scan_catalog(spark, next(iter(self.connections.values())))
        else:
            raise ValueError(
                "The settings need a catalog or a connection to describe the source"
            )
        tables = {str(table): self._keyed(table) for table in read_catalog(columns_df)}
        if unknown_tables := sorted(self.tables.keys() - tables.keys()):
            raise ValueError(
                f"The settings name tables that the source doesn't have: {unknown_tables}"
            )
        return tables

    def _keyed(self, table: TableSpec) -> TableSpec:
        cfg = self.tables.get(str(table), TableSettings())
        default_keys = (
            self.default_keys
            if set(self.default_keys) <= set(table.column_names)
            else []
        )
        return table.keyed_by(
            default_keys if cfg.keys is None else cfg.keys, cfg.tie_breakers
        )
