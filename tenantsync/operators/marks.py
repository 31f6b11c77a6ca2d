"""Watermarks for incremental loads: the highest cursor value loaded for each tenant and table.

A row is *pending* if its tenant has no watermark or its cursor is strictly greater than the watermark. Rows
with a null cursor are therefore loaded only while no watermark exists, and the cursor has no upper bound.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tenantsync import TENANT
from tenantsync.functions.cleaning import to_landing_type
from tenantsync.functions.text import identifier_sql, string_sql
from tenantsync.functions.timestamps import timestamp_sql
from tenantsync.operators.joins import join_by_key
from tenantsync.runtime import collect_control_rows, create_control_df
from tenantsync.sources.catalog import TableSpec

Watermarks = Mapping[str, datetime]

MARK = "mark"
STATUS_KEY = (TENANT, "schema_name", "table_name")
STATUS_MARK = "last_processed_timestamp"
STATUS_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in STATUS_KEY),
        StructField(STATUS_MARK, TimestampNTZType()),
    ]
)

MAX_INLINED_MARKS = 256


def status_matches_table(table: TableSpec) -> Column:
    """Return a predicate that selects the table's status rows by exact, case-sensitive name."""
    return F.expr(
        f"schema_name = {string_sql(table.schema)} AND table_name = {string_sql(table.name)}"
    )


def read_watermarks(status: DataFrame, table: TableSpec) -> Watermarks:
    """Collect a table's watermarks by tenant. Null watermarks are treated as missing."""
    rows = collect_control_rows(
        status.filter(status_matches_table(table)), f"status rows of {table}"
    )
    if duplicates := sorted(
        name
        for name, count in Counter(row[TENANT] for row in rows).items()
        if count > 1
    ):
        raise ValueError(f"Repeated status keys for {table}: {duplicates}")
    return {
        row[TENANT]: row[STATUS_MARK] for row in rows if row[STATUS_MARK] is not None
    }


def get_watermarks_df(status: DataFrame, table: TableSpec) -> DataFrame:
    """A table's marks as columns ``tenant`` and ``mark``. Repeated status keys fail the job that uses it."""
    watermark = _fail_on_duplicate_status(F.count("*"), F.max(STATUS_MARK))
    return (
        status.filter(status_matches_table(table))
        .groupBy(TENANT)
        .agg(watermark.alias(MARK))
    )


def with_watermarks(df: DataFrame, marks: Watermarks, name: str = MARK) -> DataFrame:
    """Add each row's watermark, or null. Watermarks are collected under a size limit, so broadcasting is safe."""
    lookup_df = create_control_df(
        df.sparkSession, list(marks.items()), f"{TENANT} string, {name} timestamp_ntz"
    )
    return join_by_key(df, F.broadcast(lookup_df), [TENANT])


def cursor_time(df: DataFrame, cursor: str) -> Column:
    """Convert the cursor to ``timestamp_ntz`` in UTC, matching how watermarks are stored."""
    return to_landing_type(
        F.col(cursor), df.schema[cursor].dataType, TimestampNTZType()
    )


def join_watermarks(df: DataFrame, status: DataFrame, table: TableSpec) -> DataFrame:
    """Return pending rows by joining the status table. Fully lazy, and scales to any number of tenants."""
    watermarks_df = get_watermarks_df(status, table).withColumnRenamed(MARK, "_mark")
    is_pending = F.isnull("_mark") | (cursor_time(df, table.cursor) > F.col("_mark"))
    return join_by_key(df, watermarks_df, [TENANT]).filter(is_pending).drop("_mark")


def filter_after_watermarks(
    df: DataFrame,
    cursor: str,
    marks: Watermarks,
    lookback: timedelta | None = None,
    tenants: Collection[str] | None = None,
) -> DataFrame:
    """Return pending rows, subtracting the optional ``lookback`` from each watermark.

    Pass ``tenants`` if the tenants in ``df`` are known. When the tenant is a partition column, the cursor
    predicate can be pushed down to Parquet only if every tenant is known to have a watermark.
    """
    if tenants is not None:
        marks = {tenant: marks[tenant] for tenant in tenants if tenant in marks}
    lookback_sql = (
        f" - INTERVAL '{lookback.total_seconds():.6f}' SECOND" if lookback else ""
    )
    may_lack_watermark = tenants is None or not marks.keys() >= set(tenants)
    return _filter_by_watermarks(
        df,
        cursor,
        marks,
        "{cursor} > {mark}" + lookback_sql,
        keep_unmarked=may_lack_watermark,
    )


def filter_not_after_watermarks(
    df: DataFrame, cursor: str, marks: Watermarks
) -> DataFrame:
    """Return exactly the rows that are not pending."""
    return _filter_by_watermarks(
        df, cursor, marks, "{cursor} <= {mark} OR {cursor} IS NULL", keep_unmarked=False
    )


def compute_high_watermarks(loaded: DataFrame, table: TableSpec) -> DataFrame:
    """Return status rows with each tenant's maximum cursor, omitting tenants with only null cursors."""
    with_cursor_df = loaded.filter(F.isnotnull(table.cursor))
    max_cursor_df = with_cursor_df.groupBy(TENANT).agg(
        F.max(cursor_time(loaded, table.cursor)).alias(STATUS_MARK)
    )
    status_df = max_cursor_df.withColumns(
        {"schema_name": F.lit(table.schema), "table_name": F.lit(table.name)}
    )
    return status_df.select(*STATUS_SCHEMA.names)


def advance_watermarks(status: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert status rows without decreasing any watermark. Duplicate keys in ``status`` fail the job."""
    combined_df = status.withColumn("stored", F.lit(True)).unionByName(
        updates_df, allowMissingColumns=True
    )
    watermark = _fail_on_duplicate_status(F.count("stored"), F.max(STATUS_MARK))
    return combined_df.groupBy(*STATUS_KEY).agg(watermark.alias(STATUS_MARK))


def _fail_on_duplicate_status(row_count: Column, mark: Column) -> Column:
    error = F.raise_error(F.format_string("Repeated status keys for tenant %s", TENANT))
    return F.when(row_count > 1, error).otherwise(mark)


def _filter_by_watermarks(
    df: DataFrame, cursor: str, marks: Watermarks, template: str, keep_unmarked: bool
) -> DataFrame:
    """Filter rows using a SQL predicate template that compares ``{cursor}`` to each tenant's ``{mark}``.

    Watermarks are inlined because only literals are pushed down to Parquet and databases. If there are too
    many for one expression, they are joined instead, and the scan is prefiltered using the minimum and
    maximum watermarks.
    """
    if not marks:
        return df if keep_unmarked else df.filter("false")
    is_tz_aware = isinstance(df.schema[cursor].dataType, TimestampType)

    def build_predicate(mark: datetime) -> str:
        return f"({template.format(cursor=identifier_sql(cursor), mark=timestamp_sql(mark, is_tz_aware))})"

    no_watermark_filters = (
        [f"{TENANT} NOT IN ({', '.join(map(string_sql, marks))})"]
        if keep_unmarked
        else []
    )
    if len(marks) <= MAX_INLINED_MARKS:
        tenant_filters = [
            f"{TENANT} = {string_sql(tenant)} AND {build_predicate(mark)}"
            for tenant, mark in marks.items()
        ]
        return df.filter(" OR ".join(no_watermark_filters + tenant_filters))
    prefiltered_df = df.filter(
        " OR ".join(
            [
                *no_watermark_filters,
                build_predicate(min(marks.values())),
                build_predicate(max(marks.values())),
            ]
        )
    )
    joined_df = with_watermarks(
        prefiltered_df.withColumn("_cursor", cursor_time(df, cursor)), marks, "_mark"
    )
    exact_filter = f"if(_mark IS NULL, {keep_unmarked}, {template.format(cursor='_cursor', mark='_mark')})"
    return joined_df.filter(exact_filter).select(*df.columns)
