"""Parallel JDBC reads and appends for relational databases."""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tenantsync.runtime import collect_control_rows
from tenantsync.sources.catalog import TableSpec

_READ_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_WRITE_DEFAULTS = {"batchsize": "10000"}
_BUCKETS_PER_SLICE = 64
_STAGING_ATTEMPTS = 3
_ROW_NUMBER = "staged_row_no"

_CATALOG_QUERY = """
    SELECT c.table_schema, c.table_name, t.table_type, c.column_name, c.ordinal_position,
           c.data_type, c.numeric_precision, c.numeric_scale, c.udt_name
    FROM information_schema.columns c
    JOIN information_schema.tables t ON t.table_schema = c.table_schema AND t.table_name = c.table_name
"""


@dataclass(frozen=True)
class Connection:
    """A JDBC URL with Spark JDBC options and driver properties, such as ``user`` and ``password``.

    Both fields are excluded from ``repr`` because they may contain secrets.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Slicing:
    """Range partitioning for a JDBC read, where each slice is read over its own connection.

    The column may hold numbers, dates, timestamps, UUIDs or strings. ``cuts`` are the inclusive upper bounds of all
    slices but the last; strings must be in the database's collation order. If omitted, the database is queried for
    ``slices`` ranges of roughly equal row count, or fewer if that still keeps each within ``slice_rows``.
    """

    column: str
    slices: int = 8
    cuts: Sequence[int | date | str] | None = None
    slice_rows: int | None = None


class _HistogramBucket(NamedTuple):
    low: int
    high: int
    rows: int


def quoted(name: str) -> str:
    """Quote an identifier using standard SQL double quotes."""
    return '"' + name.replace('"', '""') + '"'


def build_after_predicate(column: str, timestamp: datetime) -> str:
    """Build a ``column > timestamp`` predicate for ``where``, using portable JDBC escape syntax."""
    return f"{quoted(column)} > {_to_sql_literal(timestamp)}"


def scan_jdbc(
    spark: SparkSession,
    connection: Connection,
    table: str,
    slicing: Slicing | None = None,
    where: str | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read a table, in parallel if ``slicing`` is given.

    ``table``, ``columns`` and ``where`` use the database's SQL dialect and are pushed down, so only matching
    rows are transferred and the slices are balanced over those rows.
    """
    where_clause = f" WHERE {where}" if where else ""
    query = f"SELECT {', '.join(columns)} FROM {table}{where_clause}"
    if slicing is None:
        return _read_query(spark, connection, query)
    split_points = (
        _compute_split_points(spark, connection, query, slicing)
        if slicing.cuts is None
        else slicing.cuts
    )
    sorted_points = (
        split_points
        if any(isinstance(point, str) for point in split_points)
        else sorted(split_points)
    )
    literals = list(dict.fromkeys(map(_to_sql_literal, sorted_points)))
    return _read_query(
        spark,
        connection,
        query,
        _build_range_predicates(quoted(slicing.column), literals),
    )


def discover_tables(
    spark: SparkSession, connection: Connection, schemas: Collection[str]
) -> list[TableSpec]:
    """Build specs for the base tables in ``schemas`` from JDBC metadata, regardless of the database's catalog format."""
    _register_jar(spark, connection)
    tables = []
    with closing(_connect(spark, connection)) as jdbc_conn:
        metadata = jdbc_conn.getMetaData()
        for schema in sorted(set(schemas)):
            table_rows = _fetch_string_rows(
                metadata.getTables(None, schema, "%", None),
                "TABLE_SCHEM",
                "TABLE_TYPE",
                "TABLE_NAME",
            )
            for name in sorted(
                name
                for *schema_and_type, name in table_rows
                if schema_and_type == [schema, "TABLE"]
            ):
                column_rows = _fetch_string_rows(
                    metadata.getColumns(None, schema, name, "%"),
                    "TABLE_NAME",
                    "TYPE_NAME",
                    "COLUMN_NAME",
                )
                uuid_columns = [
                    column
                    for table, dtype, column in column_rows
                    if table == name and dtype.lower() == "uuid"
                ]
                df = scan_jdbc(spark, connection, f"{quoted(schema)}.{quoted(name)}")
                tables.append(TableSpec.of(df, schema, name, uuid_columns))
    return tables


def scan_catalog(spark: SparkSession, connection: Connection) -> DataFrame:
    """Read a database's column metadata in the format that ``read_catalog`` expects."""
    columns_df = _read_query(spark, connection, _CATALOG_QUERY)
    return columns_df.toDF(*(name.lower() for name in columns_df.columns))


def append_jdbc(
    df: DataFrame, connection: Connection, table: str, max_connections: int = 8
) -> None:
    """Append rows to an existing table atomically and exactly once, matching columns by name.

    Tasks write to a staging table over at most ``max_connections`` connections, and a single statement copies it
    to the target. A task is retried if its executor is lost just after committing, so staging restarts if any
    row was written twice. The database user must have permission to create tables.
    """
    spark = df.sparkSession
    columns = _read_query(spark, connection, f"SELECT * FROM {table}").columns
    if sorted(columns) != sorted(df.columns):
        raise ValueError(
            f"{table} has columns {columns}, but the rows have {df.columns}"
        )
    numbered_df = df.withColumn(_ROW_NUMBER, F.monotonically_increasing_id())
    options = {
        **_WRITE_DEFAULTS,
        "numPartitions": str(max_connections),
        **connection.options,
    }
    column_list = ", ".join(map(quoted, columns))
    for _ in range(_STAGING_ATTEMPTS):
        staging_table = f"tenantsync_{uuid.uuid4().hex[:16]}"
        numbered_df.limit(0).write.jdbc(
            connection.url, staging_table, properties=options
        )
        try:
            numbered_df.write.jdbc(
                connection.url, staging_table, mode="append", properties=options
            )
            duplicates_sql = f"SELECT COUNT(*) - COUNT(DISTINCT {quoted(_ROW_NUMBER)}) AS surplus FROM {staging_table}"
            if not _read_query(spark, connection, duplicates_sql).first()[0]:
                execute(
                    spark,
                    connection,
                    f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}",
                )
                return
        finally:
            execute(spark, connection, f"DROP TABLE {staging_table}")
    raise RuntimeError(
        f"Tasks kept repeating rows while staging them; {table} is unchanged"
    )


def execute(spark: SparkSession, connection: Connection, statement: str) -> None:
    """Execute a single SQL statement that returns no rows."""
    with closing(_connect(spark, connection)) as jdbc_conn:
        jdbc_conn.createStatement().executeUpdate(statement)


@contextmanager
def shared_snapshot(
    spark: SparkSession, connection: Connection
) -> Iterator[Connection]:
    """Export a PostgreSQL snapshot and yield a connection whose reads share it across all tables and slices.

    The exporting transaction ends when the ``with`` block exits, so all reads must finish inside the block.
    """
    _register_jar(spark, connection)
    with closing(_connect(spark, connection)) as export_conn:
        export_conn.setAutoCommit(False)
        result_set = export_conn.createStatement().executeQuery(
            "VALUES (pg_export_snapshot())"
        )
        result_set.next()
        init_sql = f"SET TRANSACTION ISOLATION LEVEL REPEATABLE READ; SET TRANSACTION SNAPSHOT '{result_set.getString(1)}'"
        try:
            yield Connection(
                connection.url, {**connection.options, "sessionInitStatement": init_sql}
            )
        finally:
            export_conn.rollback()


def _register_jar(spark: SparkSession, connection: Connection) -> None:
    """Issue a dummy read so Spark registers a JDBC driver passed with --jars, enabling direct connections."""
    _read_query(spark, connection, "VALUES (1)")


def _fetch_string_rows(result_set, *columns: str) -> list[list[str]]:
    rows = []
    while result_set.next():
        rows.append([result_set.getString(column) for column in columns])
    return rows


def _to_sql_literal(value: object) -> str:
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(sep=' ')}'}}"
    if isinstance(value, date):
        return f"{{d '{value}'}}"
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def _connect(spark: SparkSession, connection: Connection):
    java = spark._jvm.java
    properties = java.util.Properties()
    for name, value in connection.options.items():
        properties.setProperty(name, value)
    return java.sql.DriverManager.getConnection(connection.url, properties)


def _read_query(
    spark: SparkSession,
    connection: Connection,
    query: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    options = {**_READ_DEFAULTS, **connection.options}
    return spark.read.jdbc(
        connection.url,
        f"({query}) source_rows",
        predicates=predicates,
        properties=options,
    )


def _count_rows(spark: SparkSession, connection: Connection, query: str) -> int:
    return _read_query(
        spark, connection, f"SELECT COUNT(*) AS total FROM ({query}) counted"
    ).first()[0]


def _compute_split_points(
    spark: SparkSession, connection: Connection, query: str, slicing: Slicing
) -> list:
    if slicing.slice_rows:
        required_slices = math.ceil(
            _count_rows(spark, connection, query) / slicing.slice_rows
        )
        slicing = replace(slicing, slices=min(slicing.slices, required_slices))
    if slicing.slices <= 1:
        return []
    is_integer = isinstance(
        _read_query(spark, connection, query).schema[slicing.column].dataType,
        IntegralType,
    )
    return (_split_points_by_histogram if is_integer else _split_points_by_rank)(
        spark, connection, query, slicing
    )


def _split_points_by_rank(
    spark: SparkSession, connection: Connection, query: str, slicing: Slicing
) -> list:
    """Rank the column's values in the database, using its sort order, and fetch only the slice upper bounds."""
    column = quoted(slicing.column)
    values_sql = (
        f"SELECT {column} AS id FROM ({query}) passing WHERE {column} IS NOT NULL"
    )
    total_rows = _count_rows(spark, connection, values_sql)
    ranks = ", ".join(
        str(total_rows * i // slicing.slices) for i in range(slicing.slices)
    )
    ranked_sql = f"SELECT ROW_NUMBER() OVER () AS place, id FROM ({values_sql} ORDER BY {column} OFFSET 0 ROWS) ordered"
    bounds_df = _read_query(
        spark,
        connection,
        f"SELECT place, id FROM ({ranked_sql}) numbered WHERE place IN ({ranks})",
    )
    return [value for _, value in sorted(collect_control_rows(bounds_df, "slice ends"))]


def _split_points_by_histogram(
    spark: SparkSession, connection: Connection, query: str, slicing: Slicing
) -> list[int]:
    """Compute split points that balance row counts, using a histogram whose dense buckets are subdivided."""
    values_sql = f"SELECT {quoted(slicing.column)} AS id FROM ({query}) passing"
    select_clause = "SELECT MIN(id) AS low, MAX(id) AS high, COUNT(id) AS bucket_rows"

    def fetch_buckets(statement: str) -> list[_HistogramBucket]:
        return [
            _HistogramBucket(*row)
            for row in collect_control_rows(
                _read_query(spark, connection, statement), "histogram buckets"
            )
        ]

    pending = fetch_buckets(f"{select_clause} FROM ({values_sql}) ids")
    buckets = []
    total_rows = pending[0].rows
    while pending:
        bucket = pending.pop()
        if bucket.low == bucket.high or 4 * bucket.rows * slicing.slices <= total_rows:
            buckets.append(bucket)
            continue
        width = (bucket.high - bucket.low) // (slicing.slices * _BUCKETS_PER_SLICE) + 1
        range_predicate = f"id BETWEEN {bucket.low} AND {bucket.high}"
        bucketed_sql = f"SELECT id, FLOOR(id / {width}) AS bucket FROM ({values_sql}) ids WHERE {range_predicate}"
        sub_buckets = fetch_buckets(
            f"{select_clause} FROM ({bucketed_sql}) numbered GROUP BY bucket"
        )
        (pending if len(sub_buckets) > 1 else buckets).extend(sub_buckets)
    split_points, cumulative_rows = [], 0
    for bucket in sorted(buckets)[:-1]:
        cumulative_rows += bucket.rows
        if cumulative_rows * slicing.slices >= total_rows * (len(split_points) + 1):
            split_points.append(bucket.high)
    return split_points


def _build_range_predicates(
    column: str, split_points: Sequence[str]
) -> list[str] | None:
    """Build partition predicates so that each row matches exactly one, including null and out-of-range values."""
    if not split_points:
        return None
    inner_predicates = [
        f"{column} > {low} AND {column} <= {high}"
        for low, high in pairwise(split_points)
    ]
    return [
        f"({column} <= {split_points[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} > {split_points[-1]}",
    ]
