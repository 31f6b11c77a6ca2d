"""Source table metadata and the load rules derived from it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tenantsync import TENANT
from tenantsync.functions.cleaning import landing_type
from tenantsync.runtime import collect_control_rows

# Source column and type names that determine how a table is loaded.
CREATED_AT = "created_at"
UPDATED_AT = "updated_at"
METRIC_ARRAY_TYPE = "_metric_value"

UNBOUNDED_NUMERIC = DecimalType(38, 18)
_MAX_PRECISION = 38
_INTEGER_TYPES = ("smallint", "integer", "bigint")


class LoadMethod(StrEnum):
    FULL = "full"
    INCREMENTAL = "incremental"
    MERGE = "merge"


@dataclass(frozen=True)
class ColumnSpec:
    """Source column metadata. ``is_narrowed`` flags a numeric whose source precision exceeds its landing type's."""

    name: str
    landing_type: DataType
    is_uuid: bool = False
    is_integer: bool = False
    is_metric_array: bool = False
    is_narrowed: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A source table definition shared by all tenants.

    ``keys`` identify a row within a tenant. ``tie_breakers`` order the versions of a row that share a cursor
    value. The source catalog provides neither, so they are set with :meth:`keyed_by`.
    """

    schema: str
    name: str
    columns: tuple[ColumnSpec, ...]
    keys: tuple[str, ...] = ()
    tie_breakers: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, schema: str, name: str, uuid_columns: Collection[str] = ()
    ) -> TableSpec:
        """Build a spec from a DataFrame's schema. Spark treats UUIDs as strings, so list them in ``uuid_columns``."""
        columns = tuple(
            ColumnSpec(
                field.name,
                landing_type(field.dataType),
                is_uuid=field.name in uuid_columns,
                is_integer=isinstance(field.dataType, IntegralType),
                is_metric_array=field.dataType.simpleString().startswith(
                    "array<struct<"
                ),
            )
            for field in df.schema
            if field.name != TENANT
        )
        return cls(schema, name, columns)._having(uuid_columns)

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    def keyed_by(
        self, keys: Sequence[str], tie_breakers: Sequence[str] = ()
    ) -> TableSpec:
        return replace(
            self, keys=tuple(keys), tie_breakers=tuple(tie_breakers)
        )._having([*keys, *tie_breakers])

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def landing_types(self) -> dict[str, DataType]:
        return {column.name: column.landing_type for column in self.columns}

    @property
    def uuid_columns(self) -> list[str]:
        return [column.name for column in self.columns if column.is_uuid]

    @property
    def view_name(self) -> str:
        return f"{self.schema}_{self.name}_vw"

    @property
    def cursor(self) -> str | None:
        """The column compared against the watermark, detected by exact name match."""
        return next(
            (name for name in (UPDATED_AT, CREATED_AT) if name in self.column_names),
            None,
        )

    @property
    def method(self) -> LoadMethod:
        method_by_cursor = {
            UPDATED_AT: LoadMethod.MERGE,
            CREATED_AT: LoadMethod.INCREMENTAL,
            None: LoadMethod.FULL,
        }
        return method_by_cursor[self.cursor]

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row across all tenants."""
        self.require_keys()
        return [TENANT, *self.keys]

    def require_keys(self) -> None:
        if not self.keys:
            raise ValueError(
                f"{self} has no keys; its rows can't be merged or matched without them"
            )

    def version_order(self) -> list[Column]:
        """Return the sort expressions that order a row's versions from oldest to newest."""
        return self.ordering(
            [self.cursor, *self.tie_breakers] if self.cursor else self.tie_breakers
        )

    def ordering(self, names: Sequence[str]) -> list[Column]:
        """Return sort expressions for the named columns, casting landed integers so they sort numerically."""
        integer_columns = {column.name for column in self.columns if column.is_integer}
        return [
            F.col(name).cast("bigint") if name in integer_columns else F.col(name)
            for name in names
        ]

    def check(self, df: DataFrame) -> None:
        """Validate that ``df`` has exactly this table's columns plus the tenant column."""
        expected = {TENANT, *self.column_names}
        actual = set(df.columns)
        if actual != expected:
            raise ValueError(
                f"Rows of {self} don't match the catalog: "
                f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )

    def _having(self, names: Collection[str]) -> TableSpec:
        if unknown_columns := sorted(set(names) - set(self.column_names)):
            raise ValueError(f"{self} has no columns {unknown_columns}")
        return self


def read_catalog(
    columns_df: DataFrame, unbounded_type: DecimalType = UNBOUNDED_NUMERIC
) -> list[TableSpec]:
    """Build base table specs from a DataFrame shaped like ``information_schema.columns`` plus ``table_type``.

    Views are skipped. A ``numeric`` column without precision or scale lands as ``unbounded_type``. One that exceeds
    Spark's maximum precision keeps its scale, so values are never rounded and an overflow fails the load.
    """
    table_columns = defaultdict(list)
    base_columns = collect_control_rows(
        columns_df.filter("table_type = 'BASE TABLE'"), "catalog columns"
    )
    for column in sorted(base_columns, key=lambda column: column.ordinal_position):
        table_columns[column.table_schema, column.table_name].append(
            _build_column_spec(column, unbounded_type)
        )
    return [
        TableSpec(schema, name, tuple(table_columns[schema, name]))
        for schema, name in sorted(table_columns)
    ]


def _build_column_spec(column: Row, unbounded_type: DecimalType) -> ColumnSpec:
    precision = column.numeric_precision
    scale = column.numeric_scale
    is_bounded = column.data_type == "numeric" and None not in (precision, scale)
    if is_bounded and scale > _MAX_PRECISION:
        raise ValueError(
            f"{column.table_name}.{column.column_name} has more decimal places than Spark can keep"
        )
    if column.data_type == "numeric":
        spark_type = (
            DecimalType(min(precision, _MAX_PRECISION), scale)
            if is_bounded
            else unbounded_type
        )
    else:
        spark_type = (
            TimestampNTZType()
            if column.data_type.startswith("timestamp")
            else StringType()
        )
    return ColumnSpec(
        column.column_name,
        spark_type,
        is_uuid=column.data_type == "uuid",
        is_integer=column.data_type in _INTEGER_TYPES,
        is_metric_array=column.udt_name.lower() == METRIC_ARRAY_TYPE,
        is_narrowed=is_bounded and precision > _MAX_PRECISION,
    )
