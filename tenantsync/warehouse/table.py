"""Versioned Parquet tables with atomic commits.

Spark can neither overwrite Parquet files that it is reading nor swap several folders atomically. Each write
therefore goes to a new batch folder, and a small version file records which folders make up the table::

    <table>/data/_batch=<id>/tenant=<name>/part-*.parquet
    <table>/removed/<id>/part-*.parquet
    <table>/versions/000042.json

Readers always see a consistent snapshot, a failed write leaves the table unchanged, and earlier versions stay
readable. This module never deletes files. A table supports one writer at a time.

Row-level deletes are merge-on-read: position deletes are written under ``removed`` and anti-joined by readers.
A change thus writes only as many rows as it affects, regardless of how they are distributed across files.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenantsync.functions.text import identifier_sql, string_sql
from tenantsync.operators.joins import union_all
from tenantsync.runtime import (
    collect_control_rows,
    create_control_df,
    create_empty_df,
    run_concurrently,
)
from tenantsync.warehouse.files import Folder
from tenantsync.warehouse.versions import (
    Batch,
    BatchId,
    Part,
    Removal,
    Version,
    VersionLog,
)

RowFilter = Callable[[DataFrame], DataFrame]

FILE_SIZE = "_file_size"
POSITION = "_position"
POSITION_SQL = "struct(xxhash64(substring_index(_metadata.file_path, '/_batch=', -1)) AS file, _metadata.row_index)"
UNPARTITIONED = ""

_BATCH = "_batch"
_POSITION_TYPE = "struct<file: bigint, row_index: bigint>"
_LISTING_THREADS = 4
_MAX_FILES = 5_000_000
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class StoredTable:
    """A versioned Parquet table. With ``partition_by``, each partition has its own schema.

    ``annotate`` supplies metadata that is stored with every version published through this object. With
    ``cluster_writes``, rows are shuffled by partition before they are written. The shuffle pays off when there are
    so many partitions that each task would otherwise write many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        annotate: Callable[[], dict] = dict,
        cluster_writes: bool = False,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._log = VersionLog(self._folder)
        self._annotate = annotate
        self._cluster_writes = cluster_writes
        self._watchers: list[Callable[[Version, Version], None]] = []
        self._counted: dict[Part, int] = {}

    @property
    def version(self) -> int:
        return self._log.latest()

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        return self._log.load().notes

    def watch(self, on_change: Callable[[Version, Version], None]) -> None:
        """Register a callback that receives the old and new snapshots after every commit through this object.

        If the table already exists, the callback is also invoked once on registration.
        """
        self._watchers.append(on_change)
        if self.exists:
            on_change(Version(), self._log.load())

    def schemas(self) -> dict[str, StructType]:
        """Return the stored schema of each partition, including empty partitions."""
        json_schemas = self._log.load().partition_schemas
        parsed = {
            schema_json: _parse_schema(schema_json)
            for schema_json in set(json_schemas.values())
        }
        return {
            partition: parsed[schema_json]
            for partition, schema_json in json_schemas.items()
        }

    def partitions(self) -> list[str]:
        return sorted(self._log.load().partition_schemas)

    def parts(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> list[Part]:
        return self._log.load(version).parts_of(partitions)

    def has_applied(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and batch_id.number <= self._log.load().progress.get(batch_id.writer, -1)
        )

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the current or an earlier version. Later writes don't change the result.

        Partitions with different schemas are unioned by column name, with null for missing columns.
        """
        if version is not None and version < self._log.load().oldest:
            raise LookupError(f"Version {version} of {self.path} has been given up")
        snapshot = self._log.load(version)
        return self._scan(snapshot, snapshot.parts_of(partitions))

    def locate(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows with the POSITION column that :meth:`write_change` needs to delete them."""
        if parts := self.parts(partitions):
            return self._scan(
                self._log.load(), parts, [f"{POSITION_SQL} AS {POSITION}"]
            )
        return self.read(partitions).withColumn(
            POSITION, F.lit(None).cast(_POSITION_TYPE)
        )

    def changes_since(
        self, version: int, partitions: Collection[str] | None = None
    ) -> tuple[list[Part], DataFrame | None] | None:
        """Return the parts added since a version and the rows deleted from that version, if any.

        Return None if files have since been replaced and the changes can't be determined.
        """
        previous = self._log.load(version)
        current = self._log.load()
        previous_parts = previous.parts_of(partitions)
        current_parts = current.parts_of(partitions)
        deletes_before = previous.removal_folders(previous_parts)
        deletes_now = current.removal_folders(previous_parts)
        if not (
            set(previous_parts) <= set(current_parts) and deletes_before <= deletes_now
        ):
            return None
        added_parts = list(set(current_parts) - set(previous_parts))
        if deletes_before == deletes_now:
            return added_parts, None
        return added_parts, self._scan(
            previous, previous_parts, only=self._positions(deletes_now - deletes_before)
        )

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(self._log.load(), parts)

    def read_batch(self, batch: Batch) -> DataFrame:
        return self._scan(
            Version().adding(Batch(batch.schema, batch.parts)), batch.parts
        )

    def read_added(self, version: int) -> DataFrame:
        """Read the rows written in one version, so downstream jobs can consume an append-only table incrementally."""
        snapshot = self._log.load(version)
        previous_batches = self._log.load(version - 1).batch_folders
        return self._scan(
            snapshot,
            [part for part in snapshot.parts if part.batch not in previous_batches],
        )

    def remember_counts(self, batch: Batch, row_counts: Mapping[str, int]) -> None:
        """Cache the latest batch's per-partition row counts so that :meth:`partial_counts` can skip scanning it."""
        self._counted = {
            part: row_counts.get(part.partition, 0) for part in batch.parts
        }

    def partial_counts(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return partial counts. Summing ``rows`` by ``partition`` gives each partition's current row count."""
        snapshot = self._log.load()
        parts = snapshot.parts_of(partitions)
        dirty_partitions = {removal.partition for removal in snapshot.removals}
        cached_parts = {
            part
            for part in parts
            if part in self._counted and part.partition not in dirty_partitions
        }
        records = [(part.partition, self._counted[part]) for part in cached_parts]
        counts_df = create_control_df(
            self.spark, records, "partition string, rows bigint"
        ).coalesce(1)
        uncounted_df = self._scan(
            snapshot, [part for part in parts if part not in cached_parts]
        )
        return counts_df.unionByName(
            uncounted_df.selectExpr(f"{self._partition_sql} AS partition", "1L AS rows")
        )

    def find_files(
        self, row_filter: RowFilter, partitions: Collection[str] | None = None
    ) -> dict[Part, int]:
        """Count the rows that match a filter in each file. The filter may also use the FILE_SIZE column."""
        return self._find_files(self._log.load(), row_filter, partitions)

    def fold_removals(self) -> int:
        """Compact position deletes by rewriting the affected data files. Return the number of files rewritten."""
        snapshot = self._log.load()
        if not snapshot.removals:
            return 0
        partitions, folders = map(set, zip(*snapshot.removals))
        unfiltered = dataclasses.replace(snapshot, removals=[])
        files = list(
            self._find_files(
                unfiltered, lambda df: df, partitions, self._positions(folders)
            )
        )
        self.publish(
            self.write(self._scan(snapshot, files)),
            retiring=files,
            folded=snapshot.removals,
        )
        return len(files)

    def forget_history(self) -> None:
        """Permanently expire all earlier versions, so that files only they reference can be purged immediately."""
        version = self.version
        self._store(
            version + 1,
            dataclasses.replace(
                self._log.load(version), parent=version, oldest=version + 1
            ),
        )

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """Return the folders and files that the latest versions don't reference, for a retention job to purge.

        Call only while no write is in progress: an unpublished batch counts as unused.
        """
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept")
        latest = self.version
        retained = list(
            map(
                self._log.load,
                range(
                    max(1, self._log.load().oldest, latest - keep_versions + 1),
                    latest + 1,
                ),
            )
        )
        used = {part.path for snapshot in retained for part in snapshot.parts}
        used |= {
            removal.folder for snapshot in retained for removal in snapshot.removals
        }
        ancestors = {
            path[:end] for path in used for end, char in enumerate(path) if char == "/"
        }
        unused, folders = [], ["data", "removed"]
        while folders:
            folder = folders.pop()
            paths = {f"{folder}/{name}" for name in self._folder.entries(folder)} - used
            folders += paths & ancestors
            unused += paths - ancestors
        return sorted(f"{self.path}/{path}" for path in unused)

    def write(self, df: DataFrame, split_by: str | None = None) -> Batch:
        """Write rows without publishing them.

        ``split_by`` names a column whose values each get their own batch folder. The column itself isn't stored.
        """
        name = uuid.uuid4().hex
        columns = [self.partition_by] if self.partition_by else []
        if split_by is None:
            output_df = df.hint("rebalance", *columns) if self._cluster_writes else df
            output_df.write.options(**_WRITE_OPTIONS).parquet(
                f"{self.path}/data/{_BATCH}={name}", partitionBy=columns
            )
            folders = [f"{_BATCH}={name}"]
        else:
            split_df = df.withColumn(
                _BATCH, F.concat_ws("-", F.lit(name), split_by)
            ).drop(split_by)
            writer = split_df.hint("rebalance", _BATCH, *columns).write.options(
                **_WRITE_OPTIONS
            )
            writer.parquet(
                f"{self.path}/data", mode="append", partitionBy=[_BATCH, *columns]
            )
            folders = [entry for entry in self._folder.entries("data") if name in entry]
        schema = _to_storage_schema(
            field for field in df.schema if field.name != split_by
        )
        return Batch(
            schema, tuple(part for entry in folders for part in self._parts_in(entry))
        )

    def write_change(self, inserts: DataFrame, deletes: DataFrame) -> Batch:
        """Concurrently write new rows and position deletes for rows from :meth:`locate`, without publishing either."""
        batch, removals = run_concurrently(
            self.spark,
            [lambda: self.write(inserts), lambda: self.write_removal(deletes)],
        )
        return batch._replace(removals=removals)

    def write_removal(self, deletes: DataFrame) -> tuple[Removal, ...]:
        folder = f"removed/{uuid.uuid4().hex}"
        positions_df = deletes.selectExpr(
            POSITION, f"{self._partition_sql} AS partition"
        )
        positions_df.write.options(**_WRITE_OPTIONS).parquet(f"{self.path}/{folder}")
        partitions_df = (
            self.spark.read.schema("partition string")
            .parquet(f"{self.path}/{folder}")
            .distinct()
        )
        return tuple(
            Removal(row.partition, folder)
            for row in collect_control_rows(partitions_df, "partitions")
        )

    def publish(
        self,
        batch: Batch,
        retiring: Collection[Part] = (),
        replacing: Collection[str] = (),
        dropping: Collection[str] = (),
        batch_id: BatchId | None = None,
        notes: dict | None = None,
        folded: Collection[Removal] = (),
    ) -> None:
        """Atomically add a batch and remove the parts in ``retiring``. ``notes`` are stored with the new version only.

        Partitions in ``replacing`` are overwritten with the batch's rows and schema, and exist even if
        empty. Those in ``dropping`` are dropped. All others keep their schema. ``folded`` lists position deletes
        that have been compacted and are no longer needed.
        """
        version = self.version
        current = self._log.load(version)
        updated = dataclasses.replace(
            current,
            parent=version,
            parts=self._without(current.parts, set(retiring)),
            removals=sorted(set(current.removals) - set(folded)),
            progress=current.progress | dict([batch_id] if batch_id else []),
            notes=self._annotate() | (notes or {}),
        )
        self._store(
            version + 1,
            updated.clearing({*replacing, *dropping}).adding(batch, replacing),
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists:
            self.publish(Batch(_to_storage_schema(schema)))

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows, unless ``batch_id`` has already been applied."""
        if not self.has_applied(batch_id):
            self.publish(self.write(df), batch_id=batch_id)

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> Batch:
        """Overwrite the partitions present in ``df``, plus the listed ``partitions`` even if they receive no rows."""
        batch = self.write(df)
        self.publish(batch, replacing={*partitions, *batch.partitions})
        return batch

    def overwrite(self, df: DataFrame) -> Batch:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        batch = self.write(df)
        self.publish(batch, dropping=self.partitions())
        return batch

    def drop(self, partition: str) -> None:
        if partition in self.partitions():
            self.publish(
                Batch(_parse_schema(self._log.load().schema)), dropping=[partition]
            )

    @property
    def can_roll_back(self) -> bool:
        snapshot = self._log.load()
        return (
            bool(snapshot.parent or snapshot.partition_schemas)
            and snapshot.parent >= snapshot.oldest
        )

    def roll_back(self) -> None:
        """Roll back the latest commit without moving any data. Each further call rolls back one more commit."""
        if not self.can_roll_back:
            raise LookupError(f"{self.path} has no change to undo")
        version = self.version
        current = self._log.load(version)
        self._store(
            version + 1,
            (
                self._log.load(current.parent)
                if current.parent
                else Version(schema=current.schema)
            ),
        )

    @property
    def _partition_sql(self) -> str:
        return self.partition_by or string_sql(UNPARTITIONED)

    def _store(self, version: int, snapshot: Version) -> None:
        previous = self._log.load(version - 1)
        self._log.store(version, snapshot)
        for on_change in self._watchers:
            on_change(previous, snapshot)

    def _find_files(
        self,
        snapshot: Version,
        row_filter: RowFilter,
        partitions: Collection[str] | None,
        only: DataFrame | None = None,
    ) -> dict[Part, int]:
        parts = snapshot.parts_of(partitions)
        if not parts:
            return {}
        file_columns = {
            _BATCH: _BATCH,
            "_partition": self._partition_sql,
            "_file_name": "_metadata.file_name",
            FILE_SIZE: "_metadata.file_size",
        }
        df = self._scan(
            snapshot,
            parts,
            [f"{expr} AS {name}" for name, expr in file_columns.items()],
            only,
        )
        file_counts = collect_control_rows(
            row_filter(df).groupBy(*file_columns).count(), "files", _MAX_FILES
        )
        folders = {(part.batch, part.partition): part.folder for part in parts}
        return {
            Part(
                batch, partition, folders[batch, partition], file, size=size
            ): row_count
            for batch, partition, file, size, row_count in file_counts
        }

    def _positions(self, folders: Collection[str]) -> DataFrame:
        paths = sorted(f"{self.path}/{folder}" for folder in folders)
        return (
            self.spark.read.schema(f"{POSITION} {_POSITION_TYPE}")
            .parquet(*paths)
            .toDF("_at")
        )

    def _parts_in(self, batch_entry: str) -> list[Part]:
        batch = _parse_partition_value(batch_entry)
        folder = f"data/{batch_entry}"
        entries = self._folder.entries(folder)
        if f"{self.partition_by}=__HIVE_DEFAULT_PARTITION__" in entries:
            raise ValueError(
                f"Rows for {self.path} have a null or empty {self.partition_by}"
            )
        if self.partition_by:
            folders = {
                _parse_partition_value(entry): f"{folder}/{entry}"
                for entry in entries
                if "=" in entry
            }
        else:
            folders = {UNPARTITIONED: folder}
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            folder_stats = pool.map(self._folder.measure, folders.values())
        return [
            Part(batch, *location, "", *stats)
            for location, stats in zip(folders.items(), folder_stats, strict=True)
        ]

    def _without(self, parts: Iterable[Part], removed_parts: set[Part]) -> list[Part]:
        """Exclude ``removed_parts``. A partially removed folder is replaced by one part per remaining file."""
        affected_folders = {part.folder for part in removed_parts if part.file}
        expanded_parts = []
        for part in parts:
            if part.file or part.folder not in affected_folders:
                expanded_parts.append(part)
            else:
                names = [
                    name
                    for name in self._folder.entries(part.folder)
                    if name.endswith(".parquet")
                ]
                size = part.size // len(names)
                expanded_parts += [
                    Part(part.batch, part.partition, part.folder, name, size=size)
                    for name in names
                ]
        if not removed_parts <= set(expanded_parts):
            raise RuntimeError(
                f"Another writer has changed {self.path} since these rows were read"
            )
        return [part for part in expanded_parts if part not in removed_parts]

    def _scan(
        self,
        snapshot: Version,
        parts: Sequence[Part],
        extra_columns: Sequence[str] = (),
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the parts with the snapshot's deletes applied, optionally restricted to the positions in ``only``."""
        if not snapshot.schema:
            raise LookupError(f"There is no table at {self.path}")
        if not parts:
            return create_empty_df(self.spark, _parse_schema(snapshot.schema))
        filters = {} if only is None else {"left_semi": only}
        if folders := snapshot.removal_folders(parts):
            filters["left_anti"] = self._positions(folders)
        if filters:
            extra_columns = [*extra_columns, f"{POSITION_SQL} AS _at"]
        parts_by_schema, dfs = defaultdict(list), []
        for part in sorted(parts, key=lambda part: part.partition):
            parts_by_schema[snapshot.partition_schemas[part.partition]].append(part)
        for schema_json, schema_parts in parts_by_schema.items():
            schema = _parse_schema(schema_json)
            reader = self.spark.read.schema(
                StructType([*schema, StructField(_BATCH, StringType())])
            )
            paths = [
                f"{self.path}/{path}" for path in snapshot.fewest_paths(schema_parts)
            ]
            df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
            dfs.append(
                df.selectExpr(*map(identifier_sql, schema.names), *extra_columns)
            )
        df = union_all(dfs, allow_missing=True)
        for how, positions_df in filters.items():
            df = df.join(positions_df, "_at", how)
        return df.drop("_at") if filters else df


def _to_storage_schema(fields: Iterable[StructField]) -> StructType:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toNullable()


def _parse_partition_value(entry: str) -> str:
    return unquote(entry.partition("=")[2])


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))
