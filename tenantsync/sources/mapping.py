"""Parse the manually maintained mapping of source tables to tenants and replication targets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync.runtime import collect_control_rows
from tenantsync.sources.catalog import TableSpec

ALL_TABLES = "*"
_CSV_FORMAT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Target(NamedTuple):
    """Target database and schema of a consolidated table."""

    database: str
    schema: str


@dataclass(frozen=True)
class MappingLine:
    line_no: int
    schema: str | None
    table: str | None
    landed_tenants: tuple[str, ...]
    consolidated_tenants: tuple[str, ...]
    target: Target | None

    def covers(self, table: TableSpec) -> bool:
        return self.schema == table.schema and self.table in (table.name, ALL_TABLES)


@dataclass(frozen=True)
class Assignment:
    """Replication settings for one table: the tenants to land and, if a target is set, to consolidate."""

    table: TableSpec
    landed_tenants: Sequence[str] = ()
    consolidated_tenants: Sequence[str] = ()
    target: Target | None = None

    @property
    def target_name(self) -> str | None:
        """Fully qualified name of the consolidated table, or None if the table is only landed."""
        return (
            ".".join([*self.target, self.table.name])
            if self.target and self.consolidated_tenants
            else None
        )


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a mapping CSV with a header, numbering non-blank lines in order if it has no ``line_no`` column."""
    mapping_df = spark.read.options(**_CSV_FORMAT).csv(path)
    if "line_no" in mapping_df.columns:
        return mapping_df.withColumn("line_no", F.col("line_no").cast("bigint"))
    # A multi-line CSV file is not splittable, so the IDs follow file order. The header is line 1.
    return mapping_df.withColumn("line_no", F.monotonically_increasing_id() + 2)


def write_mapping_csv(mapping_df: DataFrame, path: str) -> None:
    """Export a mapping table for editing, in the format that :func:`read_mapping_csv` expects."""
    mapping_df.write.options(**_CSV_FORMAT).csv(path)


def get_enabled_lines(mapping_df: DataFrame, database: str) -> list[MappingLine]:
    """Return the enabled mapping lines for a database, in file order. All string comparisons are exact."""
    enabled_df = mapping_df.filter(
        (F.col("source_database") == database) & (F.col("generate_code") == "y")
    )
    lines = []
    for row in collect_control_rows(enabled_df, "mapping lines"):
        target = Target(row.target_database, row.target_schema)
        lines.append(
            MappingLine(
                row.line_no,
                row.source_schema,
                row.source_table,
                _parse_tenant_list(row.load_source_data_clients),
                _parse_tenant_list(row.dynamic_table_clients),
                target if all(target) else None,
            )
        )
    return sorted(lines, key=lambda line: line.line_no)


def assign_tables(
    lines: Sequence[MappingLine], tables: Iterable[TableSpec]
) -> list[Assignment]:
    """Resolve each table's mapping line. An exact name takes precedence over ``*``, and later lines break ties.

    A table with no matching line is assigned no tenants.
    """
    assignments = []
    for table in tables:
        if matching_lines := [line for line in lines if line.covers(table)]:
            line = max(
                matching_lines,
                key=lambda line: (line.table != ALL_TABLES, line.line_no),
            )
            assignments.append(
                Assignment(
                    table, line.landed_tenants, line.consolidated_tenants, line.target
                )
            )
        else:
            assignments.append(Assignment(table))
    return assignments


def find_unmatched_lines(
    lines: Sequence[MappingLine], tables: Sequence[TableSpec]
) -> list[MappingLine]:
    """Return the enabled lines that match no base table, usually because they contain a typo or name a view."""
    return [line for line in lines if not any(line.covers(table) for table in tables)]


def _parse_tenant_list(text: str | None) -> tuple[str, ...]:
    return tuple(dict.fromkeys(name for name in (text or "").split("|") if name))
