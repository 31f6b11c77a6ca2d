"""Replay a stored table as a stream to bootstrap its targets or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantsync.runtime import new_scratch_path
from tenantsync.streaming.feeds import read_feed
from tenantsync.warehouse.files import Folder


def replay(
    source_dfs: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    deliveries: int = 3,
    restart_after: int | None = None,
) -> None:
    """Replay the DataFrames as file streams, in arbitrary row order, and block until all rows are processed.

    ``start_query`` is called with one feed per DataFrame. If ``restart_after`` is set, the query is stopped after
    that many deliveries and restarted for the rest.
    """
    feeds = [_StagedDeliveries(df, deliveries) for df in source_dfs]
    restart_index = deliveries if restart_after is None else restart_after
    for delivery_ids in filter(
        None, (range(restart_index), range(restart_index, deliveries))
    ):
        query = start_query(*(feed.read() for feed in feeds))
        try:
            for delivery_id in delivery_ids:
                for feed in feeds:
                    feed.deliver(delivery_id)
                query.processAllAvailable()
        finally:
            query.stop()


class _StagedDeliveries:
    """Randomly splits a DataFrame into batches of files, staged next to the stream's input directory."""

    def __init__(self, df: DataFrame, count: int):
        self._rows = df
        self._folder = Folder(
            df.sparkSession, new_scratch_path(df.sparkSession, "feed")
        )
        staged_df = df.withColumn("delivery", F.floor(F.rand(seed=1) * count))
        staged_df.write.partitionBy("delivery").parquet(f"{self._folder.path}/waiting")
        self._folder.create_folder("arrived")

    def read(self) -> DataFrame:
        return read_feed(
            self._rows.sparkSession, f"{self._folder.path}/arrived", self._rows.schema
        )

    def deliver(self, delivery_id: int) -> None:
        staged_path = f"waiting/delivery={delivery_id}"
        if self._folder.holds(staged_path):
            self._folder.rename(staged_path, f"arrived/{delivery_id}")
