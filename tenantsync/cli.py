"""Replicate tenants' tables, and repair and maintain what has landed."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync.jobs.registry import all_jobs
from tenantsync.operators.physicians import FACILITY_LINK
from tenantsync.plans import loading, maintenance, replication, reporting
from tenantsync.runtime import collect_control_rows
from tenantsync.settings import Settings
from tenantsync.sources.catalog import TableSpec
from tenantsync.sources.mapping import (
    assign_tables,
    get_enabled_lines,
    read_mapping_csv,
)

logger = logging.getLogger(__name__)


class _Context:
    """What a command works on, as the settings file describes it."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        settings = _load_settings(args)
        self.warehouse = settings.open_warehouse(spark)
        self.source = settings.open_source(spark)
        self._tables = settings.read_tables(spark)
        self.tables = list(self._tables.values())
        self._args = args

    @property
    def table(self) -> TableSpec:
        if self._args.table not in self._tables:
            raise SystemExit(
                f"Unknown table {self._args.table}; the source has {', '.join(self._tables)}"
            )
        return self._tables[self._args.table]

    @property
    def rows(self) -> DataFrame:
        return self.source.read(self.table)


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land and consolidate the tables that a mapping file enables."""
    on = _Context(spark, args)
    _print_load_report(
        on,
        replication.replicate(
            on.source, on.warehouse, on.tables, args.mapping, args.run_id
        ),
    )


def _sync_schemas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land what is new in every table of the given schemas."""
    on = _Context(spark, args)
    _print_load_report(
        on,
        replication.sync_schemas(
            on.source, on.warehouse, on.tables, args.schemas, args.run_id
        ),
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload a table in full, whatever its marks."""
    on = _Context(spark, args)
    loads = loading.sync_table(on.warehouse, on.table, on.rows, full=True)
    print(
        f"Reloaded {sum(load.rows_extracted for load in loads)} rows of {len(loads)} tenants"
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the rows of a table created from START up to but excluding END."""
    on = _Context(spark, args)
    maintenance.backfill(on.warehouse, on.table, on.rows, args.start, args.end)


def _reload_drifted(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-create the landing tables whose columns no longer match the source."""
    on = _Context(spark, args)
    print(
        f"Re-created: {', '.join(maintenance.reload_drifted(on.warehouse, on.table, on.rows)) or 'none'}"
    )


def _flag_deletes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag the landed rows that the source has deleted."""
    on = _Context(spark, args)
    maintenance.propagate_deletes(on.warehouse, on.table, on.rows)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the small files of a landed table into few."""
    on = _Context(spark, args)
    print(f"Retired {maintenance.compact(on.warehouse, on.table)} files")


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo the latest change to a landed table, together with its marks."""
    on = _Context(spark, args)
    maintenance.roll_back(on.warehouse, on.table)


def _offboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove a tenant's marks and its landed and consolidated rows for good, and list the paths to purge."""
    on = _Context(spark, args)
    lines = get_enabled_lines(
        read_mapping_csv(spark, args.mapping), on.warehouse.database
    )
    for path in maintenance.offboard(
        on.warehouse, assign_tables(lines, on.tables), args.tenant
    ).paths_to_purge:
        print(path)


def _unused_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders and files that no table needs any more, for a retention job."""
    for path in (
        _load_settings(args).open_warehouse(spark).unused_paths(args.keep_versions)
    ):
        print(path)


def _flatten_physicians(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append physicians with their facility to a reporting table of the Spark catalog."""
    keys = dict(args.on or FACILITY_LINK)
    reporting.flatten_physicians(
        spark, args.job_name, args.physicians, args.facilities, args.target, keys
    )


def _list_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tell what each ready-made job does."""
    for name, job in all_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables, and write its result as Parquet."""
    all_jobs()[args.job](spark, args.data_dir).write.parquet(args.output)


def _load_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.load(args.settings)
    return replace(settings, database=args.database) if args.database else settings


def _print_load_report(on: _Context, report: DataFrame) -> None:
    totals = report.groupBy("source_view", "load_method").agg(
        F.count("*"), F.sum("rows_extracted"), F.max("target")
    )
    for view, method, tenants, rows, target in collect_control_rows(
        totals.orderBy("source_view"), "tables"
    ):
        print(
            f"{view} ({method}): {rows} rows of {tenants} tenants"
            + (f", into {target}" if target else "")
        )
    print(f"Every load is logged in {on.warehouse.load_log().path}")


def _column_pair(text: str) -> tuple[str, str]:
    physician_column, facility_column = text.split("=")
    return physician_column, facility_column


def _catalog_name(text: str) -> reporting.CatalogName:
    database, table = text.split(".")
    return database, table


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenantsync", description=__doc__)
    parser.add_argument(
        "--settings", default="tenantsync.toml", help="TOML file (default: %(default)s)"
    )
    parser.add_argument(
        "--database",
        help="name of the source database, instead of the one in the settings",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, on_table: bool = False) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        if on_table:
            added.add_argument("table", metavar="SCHEMA.TABLE")
        return added

    replicate = command(_replicate)
    sync_schemas = command(_sync_schemas)
    replicate.add_argument("mapping", help="CSV file with a header")
    sync_schemas.add_argument("schemas", nargs="+")
    for resumable in (replicate, sync_schemas):
        resumable.add_argument(
            "--run-id", help="name of the run; repeat it to resume a failed run"
        )
    backfill = command(_backfill, on_table=True)
    for bound in ("start", "end"):
        backfill.add_argument(
            bound,
            type=datetime.fromisoformat,
            metavar=bound.upper(),
            help="UTC, like 2024-02-01",
        )
    for run in (_repair, _reload_drifted, _flag_deletes, _compact, _roll_back):
        command(run, on_table=True)
    offboard = command(_offboard)
    offboard.add_argument("tenant")
    offboard.add_argument("mapping", help="CSV file with a header")
    command(_unused_files).add_argument("--keep-versions", type=int, default=2)
    flatten = command(_flatten_physicians)
    flatten.add_argument("--job-name", required=True)
    for table in ("--physicians", "--facilities", "--target"):
        flatten.add_argument(
            table, required=True, type=_catalog_name, metavar="DATABASE.TABLE"
        )
    flatten.add_argument(
        "--on",
        nargs="+",
        type=_column_pair,
        help="join keys (default: tenant=tenant facility_id=id)",
    )
    command(_list_jobs)
    run_job = command(_run_job)
    run_job.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_job.add_argument("data_dir", help="folder with one <table>.parquet per table")
    run_job.add_argument("output", help="folder to create")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(SparkSession.builder.appName("tenantsync").getOrCreate(), args)
    except replication.ReplicationFailed as failure:
        logger.error("%s. Resume it with --run-id %s", failure, failure.run_id)
        return 1
    return 0
