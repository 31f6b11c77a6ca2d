"""Test that recurring loads lose no data and that their cost scales with batch size."""

import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenantsync.operators.extract import prepare_landing_rows
from tenantsync.plans import loading, maintenance
from tenantsync.plans.change_feeds import merge_feed
from tenantsync.plans.loading import sync_table
from tenantsync.runtime import run_concurrently
from tenantsync.sources.mapping import Target
from tenantsync.warehouse.updates import filter_new_rows
from tests.helpers import (
    as_if_large,
    collect_multiset,
    day,
    create_df,
    get_physical_plan,
    values,
)
from tests.shop import CLICK_SCHEMA, CLICKS, ORDER_SCHEMA, ORDERS


def count_rows_on_disk(table):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    )


def test_small_merge_into_many_files_writes_only_changed_rows(spark, warehouse):
    keys = [str(uuid.uuid5(uuid.NAMESPACE_OID, str(n))) for n in range(40_000)]
    schema = "tenant string, id string, note string, updated_at timestamp_ntz"
    landing = warehouse.landing(ORDERS)
    consolidated = warehouse.consolidated(Target("insight", "sales"), ORDERS)
    landing.append(
        create_df(
            spark, schema, *(("a", key, "old", day(1)) for key in keys)
        ).repartition(40)
    )
    consolidated.follow(landing)
    original_files = set(landing.read().inputFiles())

    sync_table(
        warehouse,
        ORDERS,
        create_df(spark, schema, *(("a", key, "new", day(2)) for key in keys[::1000])),
    )
    consolidated.follow(landing)
    assert len(original_files) == 40 and original_files < set(
        landing.read().inputFiles()
    )
    for table in (landing, consolidated.rows):
        assert count_rows_on_disk(table) == 40_000 + 40 + 40
        assert collect_multiset(table.read(), "note") == {
            ("old",): 39_960,
            ("new",): 40,
        }

    assert maintenance.compact(warehouse, ORDERS) >= 40
    assert (
        len(landing.read().inputFiles()),
        collect_multiset(landing.read(), "note"),
    ) == (1, {("old",): 39_960, ("new",): 40})
    assert maintenance.compact(warehouse, ORDERS) == 0


def test_consolidated_table_retains_replaced_row_shared_with_another_tenant(
    spark, warehouse
):
    landing = warehouse.landing(ORDERS)
    consolidated = warehouse.consolidated(Target("insight", "sales"), ORDERS)
    batches = [
        ([("a", 1, "shared", day(1)), ("b", 1, "shared", day(1))], ["shared"]),
        ([("a", 1, "paid", day(2))], ["paid", "shared"]),
        ([("b", 1, "paid", day(2))], ["paid"]),
    ]
    for changes, expected in batches:
        sync_table(warehouse, ORDERS, create_df(spark, ORDER_SCHEMA, *changes))
        consolidated.follow(landing, ["a", "b"])
        assert values(consolidated.read(), "note") == expected


@pytest.mark.parametrize(
    "table", [CLICKS, replace(CLICKS, keys=())], ids=["keyed", "keyless"]
)
def test_sync_retains_externally_loaded_rows_purged_from_source(
    spark, warehouse, table
):
    preloaded_df = create_df(
        spark,
        CLICK_SCHEMA,
        ("a", 1, day(1)),
        ("a", 2, day(2)),
        ("a", None, day(2)),
        ("a", 9, day(9)),
    )
    loading.load_append(
        prepare_landing_rows(preloaded_df, table), warehouse.landing(table), table
    )
    sync_table(
        warehouse,
        table,
        create_df(
            spark, CLICK_SCHEMA, ("a", 2, day(2)), ("a", 3, day(3)), ("a", None, day(3))
        ),
    )
    sync_table(warehouse, table, create_df(spark, CLICK_SCHEMA, ("a", 9, day(9))))
    assert values(warehouse.landing(table).read(), "id") == [
        "1",
        "2",
        "3",
        "9",
        None,
        None,
    ]


def test_regular_append_does_not_read_existing_landing_files(spark, warehouse):
    sync_table(warehouse, CLICKS, create_df(spark, CLICK_SCHEMA, ("a", 1, day(1))))
    landing = warehouse.landing(CLICKS)
    # Corrupt the existing files so that the load fails if it opens any of them.
    for path in Path(landing.path).rglob("*.parquet"):
        path.write_bytes(b"not parquet")
    sync_table(
        warehouse,
        CLICKS,
        create_df(spark, CLICK_SCHEMA, ("a", 1, day(1)), ("a", 2, day(2))),
    )
    assert values(landing.read_added(landing.version), "id") == ["2"]


def test_redelivered_key_is_filtered_out_regardless_of_table_size(spark, warehouse):
    landing = warehouse.landing(CLICKS)
    landing.append(create_df(spark, CLICK_SCHEMA, ("a", 7, day(1)), ("b", 8, day(1))))
    incoming_df = create_df(spark, CLICK_SCHEMA, ("a", 7, day(20)), ("a", 8, day(20)))
    assert values(filter_new_rows(landing, incoming_df, CLICKS.row_key), "id") == [8]
    with as_if_large():
        new_rows_df = filter_new_rows(landing, incoming_df, CLICKS.row_key)
    assert values(new_rows_df, "id") == [
        8
    ] and "GreaterThanOrEqual(id,7)" in get_physical_plan(new_rows_df)


def test_full_row_comparison_prunes_files_by_id(spark, warehouse):
    table = warehouse.derived("numbers")
    table.append(spark.range(0, 80, 1, 8).selectExpr("id", "'old' AS note"))
    with as_if_large():
        new_rows_df = filter_new_rows(
            table,
            create_df(spark, "id long, note string", (5, "old"), (6, "new")),
            find_by=["id"],
        )
    assert (values(new_rows_df, "id"), len(new_rows_df.inputFiles())) == ([6], 1)


def test_concurrent_watermark_updates_are_batched(spark, warehouse):
    tables = [replace(CLICKS, name=f"clicks{n}") for n in range(8)]
    run_concurrently(
        spark,
        [partial(warehouse.status.advance, table, {"a": day(1)}) for table in tables],
    )
    assert warehouse.status.read().count() == 8 > warehouse.status.stored.version


def test_deleted_key_is_reinserted_only_by_newer_version(spark, warehouse):
    batches = [
        ([("a", 1, "first", day(1), False), ("a", 2, None, day(5), True)], ["first"]),
        ([("a", 1, None, day(5), True), ("a", 2, "late", day(4), False)], []),
        ([("a", 1, "late", day(4), False), ("a", 2, "again", day(6), None)], ["again"]),
    ]
    for changes, expected in batches:
        merge_feed(
            warehouse,
            ORDERS,
            create_df(spark, f"{ORDER_SCHEMA}, gone boolean", *changes),
            ["updated_at"],
            "gone",
        )
        assert values(warehouse.landing(ORDERS).read(), "note") == expected
