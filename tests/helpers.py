"""Test helpers for creating small DataFrames and comparing results as multisets."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantsync.operators import marks, ordered
from tenantsync.warehouse import updates


def start_session(work_dir: Path) -> SparkSession:
    """Start a local SparkSession in a time zone with DST to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(work_dir / "catalog"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    return session


def day(day_of_month: float) -> datetime:
    """Return the timestamp for a possibly fractional day of January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_month - 1)


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(2)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, with nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its Spark tasks read from files."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().nextJobId()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the Parquet tables in a directory and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(
    columns: list[str], rows: Counter, data_dir: str, statement: str
) -> None:
    expected_columns, expected_rows = run_sql(data_dir, statement)
    expected = Counter(expected_rows)
    assert columns == expected_columns, f"{columns} instead of {expected_columns}"
    assert (
        rows == expected
    ), f"missing {list(expected - rows)[:3]}, unexpected {list(rows - expected)[:3]}"


@contextmanager
def as_if_large() -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "PLAIN_WINDOW_ROWS", 0)
        patch.setattr(ordered, "MIN_SLICE_ROWS", 3)
        patch.setattr(ordered, "MAX_SLICE_ROWS", 3)
        patch.setattr(marks, "MAX_INLINED_MARKS", 1)
        patch.setattr(updates, "SEARCH_FROM_BYTES", 0)
        yield
