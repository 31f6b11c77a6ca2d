"""Helpers for streaming file sources and ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tenantsync.warehouse import BatchId

# Spark estimates a source of unknown size in exabytes, though projections scale that estimate down.
_UNKNOWN_SIZE_THRESHOLD_BYTES = 2**50


def read_feed(
    spark: SparkSession, path: str, schema: StructType | str, max_files: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a directory recursively, reading at most ``max_files`` per micro-batch."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, BatchId], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. After a restart, the last batch may be replayed with the same ID and rows.

    The batch ID includes the query ID, which is unique to each checkpoint, so a stream that starts over at
    batch 0 is not mistaken for a replay.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, BatchId(query_id, batch_number))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch).start()


def estimate_batch_bytes(batch_df: DataFrame) -> int:
    """Return Spark's size estimate for a micro-batch without scanning it, or 0 if the size is unknown."""
    size_bytes = int(
        batch_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return size_bytes if size_bytes < _UNKNOWN_SIZE_THRESHOLD_BYTES else 0
