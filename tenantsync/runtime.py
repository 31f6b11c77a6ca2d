"""Spark session utilities for shared scratch space, small control data and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONTROL_ROWS = 200_000
MAX_CONCURRENT_JOBS = 8


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which all executors share and outlive."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenantsync-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back. This truncates its lineage and survives executor loss."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, purpose: str, agg_expr: str
) -> tuple[DataFrame, int | None]:
    """Like :func:`materialize`, but also compute a SQL aggregate over the rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"{agg_expr} AS measured")), purpose
    )
    return materialized_df, observation.get["measured"]


def materialize_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the lookup side of a join, adding a broadcast hint if it is small enough."""
    materialized_df, row_count = materialize_with_aggregate(df, purpose, "count(*)")
    return (
        F.broadcast(materialized_df)
        if row_count <= MAX_CONTROL_ROWS
        else materialized_df
    )


def get_observed_metrics(observation: Observation) -> dict | None:
    """Return a completed action's metrics, or None if Spark pruned the observed node due to an empty result."""
    try:
        return observation.get
    except Py4JJavaError:
        return None


def collect_control_rows(
    df: DataFrame, description: str, limit: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect control data, such as tenant names or watermarks, to the driver. Raise if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_control_df(
    spark: SparkSession, records: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not records:
        return create_empty_df(spark, struct)
    columns = {
        name: list(values)
        for name, values in zip(struct.names, zip(*records), strict=True)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and config, but isolated temporary views and later config changes."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in the order of ``tasks``. A failure is raised only after all tasks have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
