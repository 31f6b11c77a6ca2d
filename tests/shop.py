"""Three minimal source tables, one for each load method."""

from pyspark.sql.types import StringType, TimestampNTZType

from tenantsync.sources.catalog import ColumnSpec, TableSpec

_ID = ColumnSpec("id", StringType(), is_integer=True)
_NOTE = ColumnSpec("note", StringType())

COLOURS = TableSpec("sales", "colours", (_ID, _NOTE))
CLICKS = TableSpec(
    "sales", "clicks", (_ID, ColumnSpec("created_at", TimestampNTZType())), keys=("id",)
)
ORDERS = TableSpec(
    "sales",
    "orders",
    (_ID, _NOTE, ColumnSpec("updated_at", TimestampNTZType())),
    keys=("id",),
)

COLOUR_SCHEMA = "tenant string, id int, note string"
CLICK_SCHEMA = "tenant string, id int, created_at timestamp_ntz"
ORDER_SCHEMA = "tenant string, id int, note string, updated_at timestamp_ntz"
STATUS_SCHEMA = "tenant string, schema_name string, table_name string, last_processed_timestamp timestamp_ntz"
