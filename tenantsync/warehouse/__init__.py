"""Storage layer for landing, staging, status and consolidated tables, stored as Parquet under one root."""

from tenantsync.warehouse.consolidated import ConsolidatedTable
from tenantsync.warehouse.layout import Warehouse
from tenantsync.warehouse.status import StatusTable
from tenantsync.warehouse.table import StoredTable

__all__ = ["ConsolidatedTable", "StatusTable", "StoredTable", "Warehouse"]
