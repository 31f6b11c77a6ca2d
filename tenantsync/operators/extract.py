"""Extract and clean the source rows that have not been loaded yet."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tenantsync import TENANT
from tenantsync.functions.text import identifier_sql, string_sql
from tenantsync.functions.timestamps import timestamp_sql
from tenantsync.operators.columns import (
    conform_types,
    nested_to_json,
    replace_future_dates,
)
from tenantsync.operators.marks import (
    STATUS_MARK,
    Watermarks,
    filter_after_watermarks,
    cursor_time,
    read_watermarks,
)
from tenantsync.runtime import collect_control_rows
from tenantsync.sources.catalog import CREATED_AT, UPDATED_AT, LoadMethod, TableSpec

BIRTH_DATE = "dob"


def list_tenants(df: DataFrame) -> list[str]:
    return sorted(
        row[TENANT]
        for row in collect_control_rows(df.select(TENANT).distinct(), "tenants")
    )


def tenant_in(tenants: Collection[str]) -> Column:
    """Return a predicate equivalent to ``isin``, built in a single call regardless of the number of tenants."""
    return F.expr(
        f"{TENANT} IN ({', '.join(map(string_sql, sorted(tenants)))})"
        if tenants
        else "false"
    )


def filter_by_tenants(df: DataFrame, tenants: Collection[str] | None) -> DataFrame:
    """Return the rows of the listed tenants, or all rows if ``tenants`` is None."""
    return df if tenants is None else df.filter(tenant_in(tenants))


def between(
    df: DataFrame, column: str, start: datetime | None, end: datetime | None
) -> Column:
    """Return whether a timestamp column is in the half-open range ``[start, end)``. None leaves that side unbounded."""
    is_tz_aware = isinstance(df.schema[column].dataType, TimestampType)
    bounds = [(op, bound) for op, bound in ((">=", start), ("<", end)) if bound]
    predicates = [
        f"{identifier_sql(column)} {op} {timestamp_sql(bound, is_tz_aware)}"
        for op, bound in bounds
    ]
    return F.expr(" AND ".join(predicates) or "true")


def extract_full(
    df: DataFrame, table: TableSpec, carried: Collection[str] = ()
) -> DataFrame:
    """Return all rows, with metric arrays serialized to JSON and invalid birth dates replaced by the sentinel.

    The tenant column comes first, then the table's columns in catalog order. Columns that aren't cleaned keep their
    type. ``carried`` lists extra passthrough columns that are not in the table's schema.
    """
    table.check(df.drop(*carried) if carried else df)
    json_columns = [column.name for column in table.columns if column.is_metric_array]
    birth_date_columns = [
        name
        for name in table.column_names
        if name == BIRTH_DATE and name not in json_columns
    ]
    projected = df.select(TENANT, *table.column_names, *carried)
    return replace_future_dates(
        nested_to_json(projected, json_columns), birth_date_columns
    )


def extract_created(
    df: DataFrame, table: TableSpec, watermarks: Watermarks
) -> DataFrame:
    """Return the cleaned rows created after their tenant's watermark."""
    return extract_full(filter_after_watermarks(df, CREATED_AT, watermarks), table)


def extract_updated(
    df: DataFrame, table: TableSpec, watermarks: Watermarks
) -> DataFrame:
    """Return the cleaned rows updated after their tenant's watermark, regardless of creation time."""
    return extract_full(filter_after_watermarks(df, UPDATED_AT, watermarks), table)


def extract(df: DataFrame, table: TableSpec, watermarks: Watermarks) -> DataFrame:
    """Return the cleaned rows to load, according to the table's load method."""
    if table.method is LoadMethod.MERGE:
        return extract_updated(df, table, watermarks)
    if table.method is LoadMethod.INCREMENTAL:
        return extract_created(df, table, watermarks)
    return extract_full(df, table)


def register_extract_view(
    df: DataFrame, table: TableSpec, status: DataFrame | str | None = None
) -> DataFrame:
    """Register the extract as the view ``<schema>_<table>_vw``.

    If ``status`` is a table or view name, the current watermarks are looked up each time the view is queried by name.
    If it is a DataFrame, a snapshot of the watermarks is inlined in the view's filter and pushed down to the scan.
    """
    spark = df.sparkSession
    if isinstance(status, str) and table.cursor:
        cleaned = extract_full(df, table).withColumn(
            "_cursor", cursor_time(df, table.cursor)
        )
        cleaned.createOrReplaceTempView(
            source_view := identifier_sql(f"{table.view_name}_source")
        )
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY VIEW {identifier_sql(table.view_name)} AS
                SELECT * EXCEPT (_cursor, _mark) FROM {source_view} LEFT JOIN (
                    SELECT {TENANT}, if(count(*) > 1, raise_error('Repeated status keys'), max({STATUS_MARK})) AS _mark
                    FROM {status} WHERE schema_name = {string_sql(table.schema)}
                    AND table_name = {string_sql(table.name)} GROUP BY {TENANT}) USING ({TENANT})
                WHERE _mark IS NULL OR _cursor > _mark"""
        )
    else:
        watermarks = (
            read_watermarks(status, table)
            if status is not None and table.cursor
            else {}
        )
        extract(df, table, watermarks).createOrReplaceTempView(table.view_name)
    return spark.table(table.view_name)


def prepare_landing_rows(
    df: DataFrame, table: TableSpec, watermarks: Watermarks | None = None
) -> DataFrame:
    """Clean source rows and cast them to landing types. If ``watermarks`` is given, return only pending rows."""
    return conform_types(extract(df, table, watermarks or {}), table.landing_types)
