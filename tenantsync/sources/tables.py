"""Read and write Spark catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantsync.functions.text import identifier_sql


def table_name(database: str, table: str) -> str:
    return f"{identifier_sql(database)}.{identifier_sql(table)}"


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table by its catalog name. Filters and projections on the result are pushed down to the scan."""
    return spark.table(table_name(database, table))


def write_table(df: DataFrame, database: str, table: str, mode: str = "append") -> None:
    """Append to or overwrite a catalog table, creating it if it does not exist.

    An existing table keeps its definition, regardless of format. Columns are matched by name, and a column
    mismatch raises ValueError before anything is written.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', got {mode!r}")
    spark = df.sparkSession
    name = table_name(database, table)
    if not spark.catalog.tableExists(name):
        df.write.saveAsTable(name)
        return
    columns = spark.table(name).columns
    if sorted(columns) != sorted(df.columns):
        raise ValueError(
            f"{database}.{table} has columns {columns}, but the rows have {df.columns}"
        )
    df.select(*columns).write.insertInto(name, overwrite=mode == "overwrite")
