"""Test snapshots of tables with skewed foreign keys, where most child rows reference a few parents."""

import pytest
from pyspark.sql import functions as F

from tenantsync import runtime
from tenantsync.plans import snapshot
from tenantsync.plans.snapshot import (
    CHANGED_SINCE,
    HELD_BACK,
    LANDED,
    STATE,
    SnapshotTable,
    extract_snapshot,
)
from tenantsync.sources.catalog import TableSpec
from tenantsync.sources.tenants import StackedSource
from tenantsync.warehouse import StoredTable, Warehouse
from tests.helpers import collect_multiset, day, create_df, get_physical_plan, values

CHILD_ROW_COUNT = 80_000


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to simulate large tables."""
    session = runtime.clone_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to StoredTable.overwrite, in call order."""
    captured_dfs = []
    original_overwrite = StoredTable.overwrite

    def capture_overwrite(table, df):
        captured_dfs.append(df)
        return original_overwrite(table, df)

    monkeypatch.setattr(StoredTable, "overwrite", capture_overwrite)
    return captured_dfs


def stored_orders(orders_df, warehouse_dir):
    """Snapshot the orders with a fixed customers table and return the stored orders.

    Tenant a has a duplicated customer 1 and a customer 2 updated after the cutoff; tenant b has customer 3.
    """
    spark = orders_df.sparkSession
    customers = [("a", 1, None), ("a", 1, None), ("a", 2, day(6)), ("b", 3, None)]
    dfs = {
        "customers": create_df(
            spark, "tenant string, id int, updated_at timestamp_ntz", *customers
        ),
        "orders": orders_df,
    }
    dfs = {
        name: df.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
        for name, df in dfs.items()
    }
    parent, child = (
        TableSpec.of(df, "sales", name).keyed_by(["id"]) for name, df in dfs.items()
    )
    foreign_keys = dict.fromkeys(["buyer", "payer"], parent)
    snapshot_tables = [
        SnapshotTable(parent, "created_at"),
        SnapshotTable(child, "created_at", foreign_keys),
    ]
    source = StackedSource(lambda table: dfs[table.name])
    return extract_snapshot(
        source, Warehouse(spark, str(warehouse_dir), "shop"), snapshot_tables, day(5)
    )[child].read()


def make_skewed_orders(session, payer):
    payer_expr = f"if(id % 10 = 0, id + 10, {payer}) AS payer"
    return session.range(0, CHILD_ROW_COUNT, 1, 8).selectExpr(
        "'a' AS tenant", "id", "1 AS buyer", payer_expr
    )


def test_child_rows_are_not_shuffled_when_few_parents_are_missing(
    session, tmp_path, written
):
    stored_df = stored_orders(make_skewed_orders(session, 1), tmp_path)
    assert collect_multiset(stored_df.groupBy(STATE).count()) == {
        (LANDED, 72_000): 1,
        (HELD_BACK, 8_000): 1,
    }
    assert "hashpartitioning" not in get_physical_plan(written[-1])


@pytest.mark.parametrize(
    "payer, held_back", [(1, 8_000), (4, CHILD_ROW_COUNT), ("NULL", 8_000)]
)
def test_skewed_child_rows_are_spread_across_partitions(
    session, tmp_path, written, monkeypatch, payer, held_back
):
    monkeypatch.setattr(runtime, "MAX_CONTROL_ROWS", 0)
    stored_df = stored_orders(make_skewed_orders(session, payer), tmp_path)
    assert tuple(
        stored_df.agg(F.count("*"), F.count_if(F.col(STATE) == HELD_BACK)).first()
    ) == (CHILD_ROW_COUNT, held_back)
    assert (
        max(values(written[-1].groupBy(F.spark_partition_id()).count(), "count"))
        < CHILD_ROW_COUNT / 4
    )


@pytest.mark.parametrize("hot_rows", [0, 2, 100])
def test_row_states_are_independent_of_hot_key_threshold(
    session, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(snapshot, "HOT_REFERENCE_ROWS", hot_rows)
    cases = [
        ("a", 1, 1, 1, None, LANDED),
        ("a", 1, 1, 1, None, LANDED),
        ("a", 2, None, None, None, LANDED),
        ("a", None, 1, None, None, LANDED),
        ("a", 3, 1, 2, None, HELD_BACK),
        ("a", 4, 3, 1, None, HELD_BACK),
        ("a", 4, 3, 1, None, HELD_BACK),
        ("a", 5, 3, 3, day(6), CHANGED_SINCE),
        ("b", 1, 3, 3, None, LANDED),
        ("b", 2, 1, None, None, HELD_BACK),
    ]
    schema = "tenant string, id int, buyer int, payer int, updated_at timestamp_ntz, expected string"
    orders_df = create_df(session, schema, *cases)
    expected = collect_multiset(
        orders_df.selectExpr("tenant", "string(id)", "expected")
    )
    assert (
        collect_multiset(stored_orders(orders_df, tmp_path), "tenant", "id", STATE)
        == expected
    )


def test_uses_concurrent_writers_without_modifying_caller_session(
    session, tmp_path, written
):
    stored_orders(make_skewed_orders(session, 1).limit(10), tmp_path)
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    assert int(written[-1].sparkSession.conf.get(config_key)) > len(
        (LANDED, HELD_BACK, CHANGED_SINCE)
    )
    assert session.conf.get(config_key) == "0"
