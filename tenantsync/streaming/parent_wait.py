"""Join two feeds, buffering each child row until its parent has been committed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantsync import TENANT
from tenantsync.operators.joins import join_by_key
from tenantsync.streaming.feeds import for_each_batch
from tenantsync.warehouse import BatchId, StoredTable, Warehouse
from tenantsync.warehouse.updates import filter_new_rows, read_key_ranges, rewrite_parts

READY = "ready"
WAITED = "waited"
ORPHAN = "orphan"


@dataclass(frozen=True)
class ParentChildBuffer:
    """Classifies child rows by commit time, independent of arrival order.

    Both feeds have tenant, ``id`` and ``committed_at`` columns; ``link`` names the child's foreign key column.
    A child is READY if its parent was committed at or before the child, WAITED if the parent was committed
    up to ``patience`` later, and ORPHAN otherwise. ``outcomes`` is partitioned by this classification.

    A late-arriving parent version can only lower the parent's earliest commit time. READY is therefore final,
    while other children are reclassified whenever a version of their parent arrives.
    """

    parents: StoredTable
    outcomes: StoredTable
    checkpoint: str
    link: str
    patience: timedelta

    @classmethod
    def stored_in(
        cls, warehouse: Warehouse, name: str, foreign_key: str, max_wait: timedelta
    ) -> ParentChildBuffer:
        outcomes = warehouse.derived(f"{name}_outcomes", partition_by="outcome")
        return cls(
            warehouse.derived(f"{name}_parents"),
            outcomes,
            warehouse.checkpoint(name),
            foreign_key,
            max_wait,
        )

    def released(self) -> DataFrame:
        return self.outcomes.read([READY, WAITED])

    def orphans(self) -> DataFrame:
        return self.outcomes.read([ORPHAN])

    def start(self, child_feed: DataFrame, parent_feed: DataFrame) -> StreamingQuery:
        child_df = child_feed.filter(F.isnotnull(self.link)).select(
            TENANT, "id", self.link, "committed_at"
        )
        parent_df = parent_feed.select(
            TENANT,
            F.col("id").alias(self.link),
            F.col("committed_at").alias("parent_at"),
        )
        self.parents.create(parent_df.schema)
        self.outcomes.create(
            self._judge(child_df.withColumn("parent_at", F.col("committed_at"))).schema
        )
        return for_each_batch(
            child_df.unionByName(parent_df, allowMissingColumns=True),
            self.checkpoint,
            self._write,
        )

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        parent_key = [TENANT, self.link]
        child_key = [TENANT, "id"]

        def get_first_commits(versions_df: DataFrame) -> DataFrame:
            return versions_df.groupBy(*parent_key).agg(
                F.min("parent_at").alias("parent_at")
            )

        incoming_parent_df = get_first_commits(batch_df.filter("parent_at IS NOT NULL"))
        self.parents.append(incoming_parent_df, batch_id)
        incoming_child_df = batch_df.filter("parent_at IS NULL").drop("parent_at")

        def reclassify(existing_df: DataFrame) -> DataFrame:
            pending_df = existing_df.select(*incoming_child_df.columns)
            keys_df = (
                incoming_child_df.unionByName(pending_df).select(*parent_key).distinct()
            )
            parent_df = get_first_commits(
                read_key_ranges(self.parents, keys_df, parent_key).join(
                    keys_df, parent_key, "left_semi"
                )
            )
            child_df = filter_new_rows(
                self.outcomes, incoming_child_df, child_key
            ).unionByName(pending_df)
            return self._judge(join_by_key(child_df, parent_df, parent_key))

        rewrite_parts(
            self.outcomes,
            incoming_parent_df.select(*parent_key),
            reclassify,
            [WAITED, ORPHAN],
            batch_id,
        )

    def _judge(self, child_df: DataFrame) -> DataFrame:
        delay = F.col("parent_at") - F.col("committed_at")
        outcome = (
            F.when(delay <= timedelta(0), READY)
            .when(delay <= self.patience, WAITED)
            .otherwise(ORPHAN)
        )
        released_at = F.when(
            delay <= self.patience, F.greatest("parent_at", "committed_at")
        )
        return child_df.withColumns(
            {"outcome": outcome, "released_at": released_at}
        ).drop("parent_at")
