from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenantsync.plans import maintenance
from tenantsync.plans.loading import load_data, sync_table
from tenantsync.sources.catalog import TableSpec
from tenantsync.sources.mapping import Target
from tests.helpers import collect_multiset, day, create_df, values
from tests.shop import CLICK_SCHEMA, CLICKS, ORDER_SCHEMA, ORDERS

TARGET = Target("insight", "sales")


@pytest.fixture
def orders(spark, warehouse):
    df = create_df(
        spark,
        ORDER_SCHEMA,
        ("a", 1, "shared", day(1)),
        ("a", 2, "own", day(2)),
        ("b", 1, "shared", day(1)),
    )
    sync_table(warehouse, ORDERS, df)
    return df


def test_backfill_preserves_watermarks_and_next_load_adds_no_duplicates(
    spark, warehouse
):
    sync_table(
        warehouse,
        CLICKS,
        create_df(
            spark, CLICK_SCHEMA, ("a", 1, day(1)), ("a", 2, day(2)), ("a", 3, day(3))
        ),
    )
    source_df = create_df(
        spark,
        CLICK_SCHEMA,
        ("a", 3, day(3)),
        ("a", 4, day(2)),
        ("a", 5, day(4)),
        ("a", 6, day(5)),
    )
    maintenance.backfill(warehouse, CLICKS, source_df, day(2), day(5))
    assert values(warehouse.landing(CLICKS).read(), "id") == ["1", "3", "4", "5"]
    assert warehouse.status.marks(CLICKS) == {"a": day(3)}
    sync_table(warehouse, CLICKS, source_df)
    assert values(warehouse.landing(CLICKS).read(), "id") == ["1", "3", "4", "5", "6"]


def test_schema_drift_blocks_loads_until_tables_are_reloaded(spark, warehouse, orders):
    drifted_df = create_df(
        spark,
        f"{ORDER_SCHEMA}, price int",
        ("a", 1, "x", day(1), 5),
        ("b", 1, "x", day(7), 6),
    )
    table = TableSpec.of(drifted_df, "sales", "orders").keyed_by(["id"])
    with pytest.raises(ValueError, match="no longer match"):
        sync_table(warehouse, table, drifted_df)
    assert maintenance.reload_drifted(warehouse, table, drifted_df) == ["a", "b"]
    assert values(warehouse.landing(table).read(), "price") == ["5", "6"]
    assert warehouse.status.marks(table) == {"a": day(1), "b": day(7)}
    assert maintenance.reload_drifted(warehouse, table, drifted_df) == []


def test_rolled_back_rows_can_be_reloaded(spark, warehouse, orders):
    state_before = collect_multiset(
        warehouse.landing(ORDERS).read()
    ), warehouse.status.marks(ORDERS)
    changes_df = create_df(
        spark, ORDER_SCHEMA, ("a", 1, "bad", day(5)), ("c", 1, "bad", day(5))
    )
    sync_table(warehouse, ORDERS, changes_df)
    sync_table(warehouse, CLICKS, create_df(spark, CLICK_SCHEMA, ("a", 1, day(6))))
    maintenance.roll_back(warehouse, ORDERS)
    assert (
        collect_multiset(warehouse.landing(ORDERS).read()),
        warehouse.status.marks(ORDERS),
    ) == state_before
    assert warehouse.status.marks(CLICKS) == {"a": day(6)}
    assert [
        load.rows_extracted for load in sync_table(warehouse, ORDERS, changes_df)
    ] == [1, 1]


def test_compaction_preserves_rows_and_interrupted_load_recovery(spark, warehouse):
    clicks_df = create_df(
        spark,
        CLICK_SCHEMA,
        ("a", 1, day(1)),
        ("a", 1, day(1)),
        ("a", 2, day(2)),
        ("b", 3, day(1)),
    )
    sync_table(warehouse, CLICKS, clicks_df.filter("id <> 2"))
    load_data(warehouse, CLICKS, clicks_df)
    landing = warehouse.landing(CLICKS)
    rows_before = collect_multiset(landing.read())
    assert maintenance.compact(warehouse, CLICKS) >= 2
    assert (collect_multiset(landing.read()), len(landing.read().inputFiles())) == (
        rows_before,
        2,
    )
    assert maintenance.compact(warehouse, CLICKS) == 0
    sync_table(warehouse, CLICKS, clicks_df)
    assert collect_multiset(landing.read()) == rows_before


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    for n in (1, 2):
        sync_table(warehouse, CLICKS, create_df(spark, CLICK_SCHEMA, ("a", n, day(n))))
    landing = warehouse.landing(CLICKS)
    original_write = landing.write
    monkeypatch.setattr(landing, "write", lambda df: original_write(df.limit(1)))
    with pytest.raises(RuntimeError, match="row counts"):
        maintenance.compact(warehouse, CLICKS)
    assert values(landing.read(), "id") == ["1", "2"]


def test_offboarded_tenant_watermarks_are_listed_for_purge_and_not_restored_by_rollback(
    spark, warehouse
):
    for n in (1, 2):
        sync_table(
            warehouse,
            CLICKS,
            create_df(spark, CLICK_SCHEMA, ("a", n, day(n)), ("b", n, day(n))),
        )
    assert warehouse.status.unused_paths() == []
    purge_paths = tuple(maintenance.offboard(warehouse, [], "a").paths_to_purge)

    retained_files = [
        file
        for file in Path(warehouse.status.stored.path).rglob("*.parquet")
        if not str(file).startswith(purge_paths)
    ]
    assert {
        row["tenant"]
        for file in retained_files
        for row in pq.ParquetFile(file).read().to_pylist()
    } == {"b"}
    with pytest.raises(LookupError, match="given up"):
        maintenance.roll_back(warehouse, CLICKS)
    assert warehouse.status.marks(CLICKS) == {"b": day(2)}
    assert values(warehouse.landing(CLICKS).read(["b"]), "id") == ["1", "2"]
