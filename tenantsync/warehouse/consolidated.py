"""A materialized union of tenant data, with full and incremental refresh strategies."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators import consolidate
from tenantsync.operators.columns import binary_to_hex
from tenantsync.operators.consolidate import CHANGE
from tenantsync.operators.extract import filter_by_tenants
from tenantsync.operators.reconcile import drop_soft_deleted
from tenantsync.runtime import (
    materialize,
    materialize_lookup,
    get_observed_metrics,
    run_concurrently,
)
from tenantsync.sources.catalog import TableSpec
from tenantsync.warehouse.table import StoredTable
from tenantsync.warehouse.updates import (
    delete_and_insert,
    build_key_filter,
    filter_new_rows,
    upsert_merge_on_read,
)
from tenantsync.warehouse.versions import Batch

# Version metadata key indicating that the table holds a single tenant's rows, including duplicates.
_DUPLICATES = "repeats"


@dataclass(frozen=True)
class ConsolidatedTable:
    """A consolidated table (``rows``) with 16-byte binary UUIDs, plus two auxiliary tables.

    ``quarantine`` holds landed rows rejected for a malformed UUID, with their original values and tenant.
    ``changes`` holds the inserts and deletes from the latest :meth:`refresh_by_changes`.

    Methods take landed rows, which have string UUIDs and a tenant column. These are aligned to the schema of
    ``table`` by column name, with missing columns set to null. Soft-deleted rows are ignored.
    """

    rows: StoredTable
    quarantine: StoredTable
    changes: StoredTable
    table: TableSpec

    def read(self) -> DataFrame:
        return self.rows.read()

    def read_as_text(self) -> DataFrame:
        """Read the table with UUIDs formatted as 32 uppercase hex digits."""
        return binary_to_hex(self.read(), self.table.uuid_columns)

    def create(self, landed_df: DataFrame) -> None:
        """Create empty consolidated and quarantine tables if missing, deriving their schemas from ``landed_df``."""
        if not self.rows.exists:
            self.quarantine.create(self._malformed(landed_df).schema)
            self.rows.create(self._united(landed_df).schema)

    def refresh(
        self,
        landed_df: DataFrame,
        tenants: Collection[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the table with the union of the given tenants (all by default).

        Only tenants with malformed UUIDs observed during the union are rescanned to populate the quarantine.
        """
        notes = {_DUPLICATES: consolidate.should_keep_duplicates(tenants)} | (
            notes or {}
        )
        observation = Observation()
        union_batch = self.rows.write(self._united(landed_df, tenants, observation))
        rescan_df = filter_by_tenants(landed_df, tenants)
        if metrics := get_observed_metrics(observation):
            rescan_df = rescan_df.filter(
                F.coalesce(TENANT, F.lit("")).isin(metrics["tenants"])
            )
        self._publish(
            union_batch, self.quarantine.write(self._malformed(rescan_df)), notes=notes
        )

    def extend(
        self,
        landed_df: DataFrame,
        keep_duplicates: bool = False,
        notes: dict | None = None,
    ) -> None:
        """Append rows that are not already in the table, or all rows if ``keep_duplicates`` is set.

        Existing data is rewritten only if the table kept a single tenant's duplicates and must now be deduplicated.
        """
        self.create(landed_df)
        if self.rows.notes.get(_DUPLICATES) and not keep_duplicates:
            self.rows.overwrite(self.read().distinct())
        incoming_df = self._converted(landed_df).drop(TENANT)
        notes = {_DUPLICATES: keep_duplicates} | (notes or {})
        new_df = (
            incoming_df
            if keep_duplicates
            else filter_new_rows(self.rows, incoming_df, find_by=self.table.keys)
        )
        self._store(
            new_df,
            filter_new_rows(self.quarantine, self._malformed(landed_df)),
            replace=False,
            notes=notes,
        )

    def follow(
        self, landing: StoredTable, tenants: Collection[str] | None = None
    ) -> None:
        """Sync from the landing tables, incrementally where possible, with the same result as :meth:`refresh`.

        This is a no-op if they are unchanged since the last call. After appends and merges, only the added or
        replaced rows are written.
        """
        config = [
            landing.path,
            tenants and sorted(tenants),
            self.table.column_names,
            self.table.uuid_columns,
        ]
        keep_duplicates = consolidate.should_keep_duplicates(tenants)
        previous = self.rows.notes
        notes = {
            "basis": config,
            "landing_version": landing.version,
            _DUPLICATES: keep_duplicates,
        }
        changes = (
            landing.changes_since(previous["landing_version"], tenants)
            if previous.get("basis") == config
            else None
        )
        if changes is None:
            self.refresh(landing.read(tenants), tenants, notes)
            return
        appended_parts, removed_df = changes
        if removed_df is not None:
            changed_df = landing.read_parts(appended_parts).unionByName(
                removed_df, allowMissingColumns=True
            )
            self._recount(changed_df, landing.read(tenants), keep_duplicates, notes)
        elif appended_parts:
            self.extend(landing.read_parts(appended_parts), keep_duplicates, notes)

    def refresh_with_lineage(self, landed_df: DataFrame) -> None:
        """Overwrite the table with the distinct rows, each annotated with its source tenants."""
        self._store(
            consolidate.with_lineage(self._converted(landed_df)),
            self._malformed(landed_df),
        )

    def refresh_by_majority(self, landed_df: DataFrame, key: str) -> None:
        """Overwrite the table with one row per key, by majority vote. Rows with a null key are also quarantined."""
        is_valid = consolidate.has_usable_uuids(self.table.uuid_columns) & F.isnotnull(
            key
        )
        valid_df = self._converted(landed_df.filter(F.isnotnull(key)))
        self._store(
            consolidate.resolve_by_majority(valid_df, key),
            self._aligned(landed_df).filter(~is_valid),
        )

    def refresh_by_changes(self, landed_df: DataFrame) -> DataFrame:
        """Diff the union of ``landed_df`` against the table, then store, apply and return the changes."""
        diff_df = consolidate.diff_rows(
            self.read(), self._converted(landed_df).drop(TENANT)
        )
        rejected_df = self._malformed(landed_df)
        writes = [
            lambda: self.changes.overwrite(diff_df),
            lambda: self.quarantine.overwrite(rejected_df),
        ]
        run_concurrently(self.rows.spark, writes)
        changes_df = self.changes.read()
        inserts_df, deletes_df = (
            changes_df.filter(F.col(CHANGE) == op).drop(CHANGE)
            for op in ("insert", "delete")
        )
        delete_and_insert(self.rows, deletes_df, inserts_df)
        return changes_df

    def retract(self, landed_df: DataFrame, tenant: str) -> DataFrame:
        """Delete the rows exclusive to this tenant, including soft-deleted ones, and its quarantined rows.

        These rows, and any superseded by earlier merges, are purged from the current files, and ``changes`` is
        truncated. Returns every row the tenant held, with a count of the ``other_tenants`` that still have it.
        """
        is_tenant = F.col(TENANT) == tenant
        tenant_df = consolidate.align_columns(landed_df.filter(is_tenant), self.table)
        all_tenants_df = self._converted(
            tenant_df.unionByName(self._aligned(landed_df.filter(~is_tenant)))
        )
        overlap_df = materialize(
            consolidate.get_tenant_rows_with_overlap(all_tenants_df, tenant),
            "held-rows",
        )
        exclusive_df = overlap_df.filter("other_tenants = 0").drop("other_tenants")
        quarantine_df = self.quarantine.read().filter(~is_tenant)
        writes = [
            lambda: delete_and_insert(self.rows, exclusive_df),
            lambda: self.quarantine.overwrite(quarantine_df),
        ]
        run_concurrently(self.rows.spark, writes)
        self.rows.fold_removals()
        if self.changes.exists:
            self.changes.overwrite(self.changes.read().limit(0))
        return overlap_df

    def _recount(
        self,
        changed_df: DataFrame,
        landed_df: DataFrame,
        keep_duplicates: bool,
        notes: dict,
    ) -> None:
        """Reconcile the copies of each changed row with ``landed_df``. Another tenant may still have a replaced row."""
        changed_df = materialize(changed_df, "changed-rows")
        valid_df = materialize_lookup(
            self._converted(changed_df).drop(TENANT).distinct(), "rows-to-recount"
        )
        rejected_df = self._malformed(changed_df).distinct()
        if not rejected_df.isEmpty():
            upsert_merge_on_read(
                self.quarantine,
                rejected_df,
                build_key_filter(rejected_df)(self._malformed(landed_df)),
            )
        current_df = build_key_filter(valid_df)(self._converted(landed_df).drop(TENANT))
        upsert_merge_on_read(
            self.rows,
            valid_df,
            current_df if keep_duplicates else current_df.distinct(),
            notes,
        )

    def _aligned(self, landed_df: DataFrame) -> DataFrame:
        return consolidate.align_columns(
            drop_soft_deleted(landed_df, self.table), self.table
        )

    def _united(
        self,
        landed_df: DataFrame,
        tenants: Collection[str] | None = None,
        observation: Observation | None = None,
    ) -> DataFrame:
        converted_df = self._converted(
            filter_by_tenants(landed_df, tenants), observation
        )
        return consolidate.union_tenants(converted_df, tenants=tenants or None)

    def _converted(
        self, landed_df: DataFrame, observation: Observation | None = None
    ) -> DataFrame:
        return consolidate.filter_valid_uuid_rows(
            self._aligned(landed_df), self.table.uuid_columns, observation
        )

    def _malformed(self, landed_df: DataFrame) -> DataFrame:
        return self._aligned(landed_df).filter(
            ~consolidate.has_usable_uuids(self.table.uuid_columns)
        )

    def _store(
        self,
        valid_df: DataFrame,
        rejected_df: DataFrame,
        replace: bool = True,
        notes: dict | None = None,
    ) -> None:
        """Write the consolidated and quarantine tables concurrently, then publish both."""
        writes = [
            lambda: self.rows.write(valid_df),
            lambda: self.quarantine.write(rejected_df),
        ]
        self._publish(*run_concurrently(self.rows.spark, writes), replace, notes)

    def _publish(
        self,
        valid_batch: Batch,
        rejected_batch: Batch,
        replace: bool = True,
        notes: dict | None = None,
    ) -> None:
        """Publish both batches, quarantine first, so that a row is never missing from both tables."""
        for table, batch in (
            (self.quarantine, rejected_batch),
            (self.rows, valid_batch),
        ):
            table.publish(
                batch, dropping=table.partitions() if replace else (), notes=notes
            )
