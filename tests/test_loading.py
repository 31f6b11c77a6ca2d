from dataclasses import replace
from datetime import timedelta

import pytest

from tenantsync.operators.extract import prepare_landing_rows
from tenantsync.plans import loading
from tenantsync.plans.append_only import (
    load_backlog,
    plan_backlog_batches,
    sync_with_lookback,
)
from tenantsync.plans.loading import LoadResult, sync_table
from tenantsync.sources.catalog import TableSpec
from tests.helpers import collect_multiset, day, create_df, values
from tests.shop import (
    CLICK_SCHEMA,
    CLICKS,
    COLOUR_SCHEMA,
    COLOURS,
    ORDER_SCHEMA,
    ORDERS,
)


def read_landing_ids(warehouse, table):
    return values(warehouse.landing(table).read(), "id")


def test_full_load_propagates_deletes_but_truncates_only_listed_tenants(
    spark, warehouse
):
    sync_table(
        warehouse,
        COLOURS,
        create_df(
            spark, COLOUR_SCHEMA, ("a", 1, "red"), ("a", 2, "blue"), ("b", 3, "green")
        ),
    )
    remaining_df = create_df(spark, COLOUR_SCHEMA, ("a", 1, "red"))
    sync_table(warehouse, COLOURS, remaining_df)
    assert read_landing_ids(warehouse, COLOURS) == ["1", "3"]
    assert sync_table(warehouse, COLOURS, remaining_df, ["b"]) == [
        LoadResult("b", None, 0, None)
    ]
    assert read_landing_ids(warehouse, COLOURS) == ["1"]


def test_merge_stages_only_current_batch_and_is_idempotent(spark, warehouse):
    sync_table(
        warehouse,
        ORDERS,
        create_df(
            spark, ORDER_SCHEMA, ("a", 1, "new", day(1)), ("a", 2, "new", day(2))
        ),
    )
    orders_df = create_df(
        spark, ORDER_SCHEMA, ("a", 1, "paid", day(3)), ("a", 2, "new", day(2))
    )
    assert sync_table(warehouse, ORDERS, orders_df) == [
        LoadResult("a", day(2), 1, day(3))
    ]
    assert collect_multiset(warehouse.stage(ORDERS).read()) == {
        ("a", "1", "paid", day(3)): 1
    }
    landing = warehouse.landing(ORDERS)
    version = landing.version
    sync_table(warehouse, ORDERS, orders_df)
    assert (landing.version, values(landing.read(), "note")) == (
        version,
        ["new", "paid"],
    )


def test_merge_requires_non_null_keys(spark, warehouse):
    orders_df = create_df(spark, ORDER_SCHEMA, ("a", None, "new", day(1)))
    with pytest.raises(ValueError, match="has no keys"):
        sync_table(warehouse, replace(ORDERS, keys=()), orders_df)
    with pytest.raises(ValueError, match="null key"):
        sync_table(warehouse, ORDERS, orders_df)
    assert not warehouse.landing(ORDERS).exists
    assert warehouse.status.marks(ORDERS) == {}


def test_null_cursor_rows_load_once_despite_setting_no_watermark(spark, warehouse):
    for _ in range(2):
        sync_table(
            warehouse,
            CLICKS,
            create_df(spark, CLICK_SCHEMA, ("a", 1, None), ("a", 1, None)),
        )
    assert read_landing_ids(warehouse, CLICKS) == ["1", "1"]


def test_append_recovers_from_full_reload_interrupted_before_watermark_update(
    spark, warehouse
):
    clicks_df = create_df(
        spark, CLICK_SCHEMA, ("a", 1, None), ("a", 2, day(1)), ("a", 3, day(2))
    ).coalesce(1)
    sync_table(warehouse, CLICKS, clicks_df.filter("id < 3"))
    loading.load_data(warehouse, CLICKS, clicks_df, full=True)
    sync_table(warehouse, CLICKS, clicks_df)
    assert (read_landing_ids(warehouse, CLICKS), warehouse.status.marks(CLICKS)) == (
        ["1", "2", "3"],
        {"a": day(2)},
    )


def test_rebuild_replaces_all_landed_rows_and_watermarks(spark, warehouse):
    sync_table(
        warehouse,
        CLICKS,
        create_df(spark, CLICK_SCHEMA, ("a", 1, day(9)), ("b", 2, day(9))),
    )
    loading.land_by_tenant(
        warehouse, CLICKS, create_df(spark, CLICK_SCHEMA, ("a", 3, day(1)))
    )
    assert (read_landing_ids(warehouse, CLICKS), warehouse.status.marks(CLICKS)) == (
        ["3"],
        {"a": day(1)},
    )


def test_lookback_captures_late_commits_and_tolerates_clock_skew(spark, warehouse):
    initial_rows = [("a", 1, day(5), day(5)), ("a", 2, day(30), day(5))]
    late_rows = [("a", 3, day(4.5), day(6)), ("a", 4, day(4), day(6))]
    for rows in (initial_rows, initial_rows + late_rows):
        df = create_df(spark, f"{CLICK_SCHEMA}, committed_at timestamp_ntz", *rows)
        table = TableSpec.of(df, "sales", "clicks").keyed_by(["id"])
        sync_with_lookback(warehouse, table, df, timedelta(days=1), "committed_at")
    assert (read_landing_ids(warehouse, table), warehouse.status.marks(table)) == (
        ["1", "2", "3"],
        {"a": day(5)},
    )


def test_tied_cursor_values_stay_in_one_batch_and_shift_later_batches(spark):
    timestamps = [day(1)] * 150 + [
        day(2) + timedelta(seconds=second) for second in range(250)
    ]
    backlog_df = create_df(
        spark,
        CLICK_SCHEMA,
        *(("a", click_id, timestamp) for click_id, timestamp in enumerate(timestamps)),
    )
    assert [
        load.rows_extracted
        for [load] in plan_backlog_batches(backlog_df, "created_at", {}, 4)
    ] == [150, 100, 100, 50]


def test_load_backlog_commits_each_batch_separately_after_interrupted_load(
    spark, warehouse
):
    clicks_df = create_df(
        spark,
        CLICK_SCHEMA,
        ("a", 0, None),
        *(("a", n, day(n)) for n in range(1, 6)),
        ("b", 6, day(1)),
    )
    loading.load_data(warehouse, CLICKS, clicks_df.filter("id < 3"))
    load_backlog(warehouse, CLICKS, clicks_df, 3)
    landing = warehouse.landing(CLICKS)
    assert collect_multiset(landing.read()) == collect_multiset(
        prepare_landing_rows(clicks_df, CLICKS)
    )
    assert [values(landing.read_added(version), "id") for version in (3, 4)] == [
        ["3", "4"],
        ["5"],
    ]
    assert warehouse.status.marks(CLICKS) == {"a": day(5), "b": day(1)}
