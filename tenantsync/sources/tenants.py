"""Sources for reading tenant data from Parquet, the Spark catalog or JDBC."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators.extract import list_tenants, filter_by_tenants
from tenantsync.operators.joins import union_all
from tenantsync.operators.marks import Watermarks
from tenantsync.runtime import run_concurrently
from tenantsync.sources.catalog import CREATED_AT, ColumnSpec, TableSpec
from tenantsync.sources.jdbc import (
    Connection,
    Slicing,
    build_after_predicate,
    quoted,
    scan_jdbc,
    shared_snapshot,
)
from tenantsync.sources.tables import scan_table

# Rows to read per JDBC partition (one connection each) for tables with no explicit slicing config.
DEFAULT_SLICE_ROWS = 500_000


class Source(ABC):
    """Interface for reading each tenant's copy of a source database."""

    @abstractmethod
    def tenants(self, table: TableSpec) -> list[str]:
        """Return the tenants that have this table."""

    @abstractmethod
    def read(
        self,
        table: TableSpec,
        tenants: Collection[str] | None = None,
        marks: Watermarks | None = None,
    ) -> DataFrame:
        """Read the rows of the given tenants (all by default), including a tenant column.

        If ``marks`` is given, the source may skip rows that are not past those watermarks.
        """

    @abstractmethod
    def unreachable(
        self, table: TableSpec, tenants: Collection[str]
    ) -> dict[str, Exception]:
        """Return the error for each of the given tenants whose table cannot currently be opened."""

    @contextmanager
    def frozen(self, tenants: Collection[str] | None = None) -> Iterator[Source]:
        """Yield a source that reads from a consistent snapshot, or this source if snapshots are unsupported."""
        yield self


class StackedSource(Source):
    """A source in which all tenants share each table and a tenant column identifies their rows."""

    def __init__(self, read_table: Callable[[TableSpec], DataFrame]):
        self._open_table = read_table

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> StackedSource:
        """Create a source for tables stored as ``<folder>/<table>.parquet``."""
        return cls(lambda table: spark.read.parquet(f"{folder}/{table.name}.parquet"))

    @classmethod
    def in_catalog(cls, spark: SparkSession) -> StackedSource:
        """Create a source for Spark catalog tables named ``<schema>.<table>``."""
        return cls(lambda table: scan_table(spark, table.schema, table.name))

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        connection: Connection,
        slicings: Mapping[str, Slicing],
    ) -> StackedSource:
        """Create a source for one JDBC database. ``slicings`` overrides the read partitioning per ``schema.table``."""
        return cls(
            lambda table: _scan_table(
                spark,
                connection,
                table,
                resolve_slicing(table, slicings),
                with_tenant=True,
            )
        )

    def tenants(self, table: TableSpec) -> list[str]:
        return list_tenants(self._open_table(table))

    def read(
        self,
        table: TableSpec,
        tenants: Collection[str] | None = None,
        marks: Watermarks | None = None,
    ) -> DataFrame:
        return filter_by_tenants(self._open_table(table), tenants)

    def unreachable(
        self, table: TableSpec, tenants: Collection[str]
    ) -> dict[str, Exception]:
        return {}


class DatabaseSource(Source):
    """A source in which every tenant has its own database.

    Each tenant's watermark filter is pushed down to its database. Large reads are partitioned using the
    ``schema.table`` entry in ``slicings``, or the default from :func:`resolve_slicing`.
    """

    def __init__(
        self,
        spark: SparkSession,
        connections: Mapping[str, Connection],
        slicings: Mapping[str, Slicing] | None = None,
    ):
        self._spark = spark
        self._connections = connections
        self._slicings = slicings or {}

    def tenants(self, table: TableSpec) -> list[str]:
        return sorted(self._connections)

    def read(
        self,
        table: TableSpec,
        tenants: Collection[str] | None = None,
        marks: Watermarks | None = None,
    ) -> DataFrame:
        tenants = self.tenants(table) if tenants is None else tenants
        slicing = resolve_slicing(table, self._slicings)
        predicates = {
            tenant: build_after_predicate(table.cursor, watermark)
            for tenant, watermark in (marks or {}).items()
        }
        scans = [
            partial(self._scan, table, tenant, slicing, predicates.get(tenant))
            for tenant in tenants
        ]
        return union_all(run_concurrently(self._spark, scans))

    def unreachable(
        self, table: TableSpec, tenants: Collection[str]
    ) -> dict[str, Exception]:
        def get_scan_error(tenant: str) -> Exception | None:
            try:
                self._scan(table, tenant)
            except Exception as error:
                return error
            return None

        errors = run_concurrently(
            self._spark, [partial(get_scan_error, tenant) for tenant in tenants]
        )
        return {
            tenant: error
            for tenant, error in zip(tenants, errors, strict=True)
            if error
        }

    @contextmanager
    def frozen(self, tenants: Collection[str] | None = None) -> Iterator[Source]:
        with ExitStack() as stack:
            snapshot_connections = {
                tenant: stack.enter_context(shared_snapshot(self._spark, connection))
                for tenant, connection in self._connections.items()
                if _is_postgres(connection) and (tenants is None or tenant in tenants)
            }
            yield DatabaseSource(
                self._spark,
                {**self._connections, **snapshot_connections},
                self._slicings,
            )

    def _scan(
        self,
        table: TableSpec,
        tenant: str,
        slicing: Slicing | None = None,
        predicate: str | None = None,
    ) -> DataFrame:
        if tenant not in self._connections:
            raise LookupError(f"No connection is configured for tenant {tenant!r}")
        df = _scan_table(
            self._spark, self._connections[tenant], table, slicing, predicate
        )
        return df.select(F.lit(tenant).alias(TENANT), "*")


def resolve_slicing(
    table: TableSpec, slicings: Mapping[str, Slicing]
) -> Slicing | None:
    """The table's entry in ``slicings``, else slices of DEFAULT_SLICE_ROWS by the steadiest column that it has.

    Slices are read at slightly different times, so the column should be one that updates leave alone: an integer or
    UUID key, else the creation time, else another key, else the first integer or UUID. None if there is no such column.
    """
    if str(table) in slicings:
        return slicings[str(table)]
    id_columns = [
        column.name for column in table.columns if column.is_integer or column.is_uuid
    ]
    candidates = [
        *(key for key in table.keys if key in id_columns),
        CREATED_AT,
        *table.keys,
        *id_columns,
    ]
    partition_column = next(
        (name for name in candidates if name in table.column_names), None
    )
    return (
        None
        if partition_column is None
        else Slicing(partition_column, slice_rows=DEFAULT_SLICE_ROWS)
    )


def build_select_list(table: TableSpec, connection: Connection) -> list[str]:
    """Build the SELECT expressions for the source query.

    Metric arrays are serialized to JSON in PostgreSQL, because JDBC would lose their field names. High-precision
    numerics are downcast in the database, because Spark's reader would round them.
    """

    def build_select_expr(column: ColumnSpec) -> str:
        name = quoted(column.name)
        if column.is_metric_array and _is_postgres(connection):
            return f"CAST(to_json({name}) AS text) AS {name}"
        return (
            f"CAST({name} AS {column.landing_type.simpleString()}) AS {name}"
            if column.is_narrowed
            else name
        )

    return [build_select_expr(column) for column in table.columns]


def _is_postgres(connection: Connection) -> bool:
    return connection.url.startswith("jdbc:postgresql:")


def _scan_table(
    spark: SparkSession,
    connection: Connection,
    table: TableSpec,
    slicing: Slicing | None,
    predicate: str | None = None,
    with_tenant: bool = False,
) -> DataFrame:
    columns = [quoted(TENANT)] * with_tenant + build_select_list(table, connection)
    return scan_jdbc(
        spark,
        connection,
        f"{quoted(table.schema)}.{quoted(table.name)}",
        slicing,
        predicate,
        columns,
    )
