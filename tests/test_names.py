import pytest

from tenantsync.operators.extract import register_extract_view
from tenantsync.plans import maintenance
from tenantsync.plans.loading import sync_table
from tenantsync.sources.mapping import Target
from tenantsync.warehouse import Warehouse
from tests.helpers import collect_multiset, day, create_df, values
from tests.shop import (
    CLICK_SCHEMA,
    CLICKS,
    COLOUR_SCHEMA,
    COLOURS,
    ORDER_SCHEMA,
    ORDERS,
)


@pytest.fixture
def named(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "named"), "shop", named=True)


def test_other_session_reads_current_rows_after_load_merge_and_rollback(spark, named):
    reader_session = spark.newSession()

    def refresh_and_read_notes():
        named.consolidated(Target("insight", "sales"), ORDERS).follow(
            named.landing(ORDERS)
        )
        return [
            values(reader_session.table(name), "note")
            for name in ("shop_a_sales.orders", "insight_sales.orders")
        ]

    sync_table(
        named,
        ORDERS,
        create_df(
            spark, ORDER_SCHEMA, ("a", 1, "new", day(1)), ("b", 1, "other", day(1))
        ),
    )
    assert refresh_and_read_notes() == [["new"], ["new", "other"]]
    sync_table(
        named,
        ORDERS,
        create_df(
            spark, ORDER_SCHEMA, ("a", 1, "paid", day(2)), ("c", 1, "third", day(2))
        ),
    )
    assert refresh_and_read_notes() == [["paid"], ["other", "paid", "third"]]
    maintenance.roll_back(named, ORDERS)
    assert refresh_and_read_notes() == [["new"], ["new", "other"]]
    assert not reader_session.catalog.tableExists("shop_c_sales.orders")


def test_tables_are_registered_for_tenants_with_special_characters_or_no_rows(
    spark, named
):
    sync_table(
        named,
        COLOURS,
        create_df(spark, COLOUR_SCHEMA, ("B, Inc.", 2, "blue")),
        ["B, Inc.", "quiet"],
    )
    assert collect_multiset(spark.table(named.landing_name(COLOURS, "B, Inc."))) == {
        ("2", "blue"): 1
    }
    empty_df = spark.table("shop_quiet_sales.colours")
    assert (empty_df.columns, empty_df.count()) == (["id", "note"], 0)


def test_extract_view_reflects_current_watermarks(spark, named):
    clicks_df = create_df(spark, CLICK_SCHEMA, *(("a", n, day(n)) for n in (1, 2, 3)))
    register_extract_view(clicks_df, CLICKS, named.status_name)
    for max_id, pending_ids in ((1, [2, 3]), (2, [3])):
        sync_table(
            named, CLICKS, spark.table(CLICKS.view_name).filter(f"id <= {max_id}")
        )
        assert values(spark.table(CLICKS.view_name), "id") == pending_ids
    maintenance.roll_back(named, CLICKS)
    assert values(spark.table(CLICKS.view_name), "id") == [2, 3]
