"""Table access for the clinical database, plus metadata that the source catalog does not record."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import cached_property, partial
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.text import string_sql
from tenantsync.operators.columns import conform_types
from tenantsync.operators.extract import between
from tenantsync.operators.joins import union_all
from tenantsync.runtime import run_concurrently, new_scratch_path
from tenantsync.sources.catalog import TableSpec, read_catalog
from tenantsync.sources.mapping import Target
from tenantsync.sources.tables import table_name
from tenantsync.sources.tenants import StackedSource
from tenantsync.warehouse import Warehouse

DATABASE = "clinic"
DEFAULT_TARGET = Target("insight", "consolidated")

SCHEMA_OF = {
    "facility": "org",
    "physician": "org",
    "patient": "care",
    "encounter": "care",
    "observation": "care",
    "procedure_code": "ref",
}
UUID_COLUMNS = {
    "facility": ("id", "parent_id"),
    "physician": ("id", "facility_id"),
    "patient": ("id", "facility_id"),
    "encounter": ("patient_id", "physician_id"),
    "observation": ("patient_id",),
    "procedure_code": ("id",),
}
TIE_BREAKER_COLUMNS = {"encounter": ("committed_at", "change_id")}
TABLES_WITH_CURSOR = ("physician", "patient", "encounter", "observation")

# Timestamps of the monthly loads and of the table export.
LOAD_TIMES = (datetime(2024, 2, 1), datetime(2024, 3, 1))
EXPORTED_AT = datetime(2024, 4, 1)


class ClinicDataset:
    """A directory of source, landing and control tables, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.source = StackedSource(lambda table: self.rows(table.name))
        self._folder = (
            str(data_dir)
            if urlparse(str(data_dir)).scheme
            else os.path.abspath(data_dir)
        )
        self._opened: dict[str, DataFrame] = {}

    def rows(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self._path(name))
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Open several tables concurrently, since each schema read triggers a separate Spark job."""
        return run_concurrently(
            self.spark, [partial(self.rows, name) for name in names]
        )

    def table(self, name: str) -> TableSpec:
        """Build a table spec from the Spark schema of a source table or its ``landed_`` copy."""
        source_name = name.removeprefix("landed_")
        return _keyed(
            TableSpec.of(
                self.rows(name),
                SCHEMA_OF[source_name],
                source_name,
                UUID_COLUMNS[source_name],
            )
        )

    @cached_property
    def catalog(self) -> list[TableSpec]:
        """Table specs for the base tables in the source catalog."""
        return [_keyed(table) for table in read_catalog(self.rows("source_columns"))]

    def catalog_table(self, name: str) -> TableSpec:
        """Look up the catalog spec for a source table or its ``landed_`` copy."""
        source_name = name.removeprefix("landed_")
        return {(table.schema, table.name): table for table in self.catalog}[
            SCHEMA_OF[source_name], source_name
        ]

    def new_warehouse(
        self,
        landed_names: Iterable[str] = (),
        marks: bool = False,
        describe: Callable[[str], TableSpec] | None = None,
        named: bool = False,
    ) -> Warehouse:
        """Create a warehouse seeded with the given landing tables and, if ``marks`` is set, existing watermarks.

        Landing tables keep their column types unless ``describe`` is given to map each name to a table spec.
        """
        warehouse = Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), DATABASE, named=named
        )

        def seed_landing_table(name: str) -> None:
            table = (describe or self.table)(name)
            df = self.rows(name).select(TENANT, *table.column_names)
            warehouse.landing(table).overwrite(conform_types(df, table.landing_types))

        tasks = [partial(seed_landing_table, name) for name in landed_names]
        if marks:
            tasks.append(lambda: warehouse.status.adopt(self.rows("processing_status")))
        run_concurrently(self.spark, tasks)
        return warehouse

    def new_database(self, *names: str) -> str:
        """Create a Spark catalog database, register the named tables as external tables, and return its name."""
        database = f"{DATABASE}_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE DATABASE {database} LOCATION {string_sql(new_scratch_path(self.spark, 'database'))}"
        )
        for name in names:
            self.spark.catalog.createTable(
                table_name(database, name), path=self._path(name), source="parquet"
            )
        return database

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


def get_load_snapshots(
    df: DataFrame, load_times: Sequence[datetime] = LOAD_TIMES
) -> list[DataFrame]:
    """Return a snapshot of the rows committed before each load time, followed by the full table."""
    return [
        df.filter(between(df, "committed_at", None, load_time))
        for load_time in (*load_times, None)
    ]


def split_into_batches(
    df: DataFrame,
    load_times: Sequence[datetime] = LOAD_TIMES,
    column: str = "committed_at",
) -> list[DataFrame]:
    """Split all rows into batches at the given load times. A row on a boundary belongs to the later batch."""
    return [
        df.filter(between(df, column, *bounds))
        for bounds in pairwise((None, *load_times, None))
    ]


def move_key_columns_first(df: DataFrame) -> DataFrame:
    """Reorder columns so that ``tenant`` and ``id`` come first."""
    return df.select(
        TENANT, "id", *(name for name in df.columns if name not in (TENANT, "id"))
    )


def union_reports(label_column: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Union reports with the same schema, prepending a ``label_column`` that holds each report's name."""
    return union_all(
        report_df.select(F.lit(name).alias(label_column), "*")
        for name, report_df in reports.items()
    )


def _keyed(table: TableSpec) -> TableSpec:
    return table.keyed_by(["id"], TIE_BREAKER_COLUMNS.get(table.name, ()))
