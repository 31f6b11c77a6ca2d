from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenantsync.operators.merge import upsert
from tenantsync.plans.reporting import refresh_by_key
from tests.helpers import collect_multiset, create_df, get_physical_plan

ROW_SCHEMA = "key int, value string, at int"
VERSIONS = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from("abc"), st.none() | st.integers(0, 2)),
    max_size=15,
)


def merged(spark, current, changes):
    return collect_multiset(
        upsert(
            create_df(spark, ROW_SCHEMA, *current),
            create_df(spark, ROW_SCHEMA, *changes),
            ["key"],
            [F.col("at")],
        )
    )


def test_upsert_keeps_latest_version_and_prefers_incoming_row_on_tie(spark):
    current = [
        (1, "a", 1),
        (2, "a", 1),
        (4, "a", 5),
        (5, "z", 2),
        (6, "a", 1),
        (7, "z", None),
    ]
    changes = [
        (2, "b", 2),
        (2, "c", 3),
        (3, "b", 2),
        (4, "b", 2),
        (5, "b", 2),
        (6, "b", None),
        (7, "b", None),
    ]
    expected = [
        (1, "a", 1),
        (2, "c", 3),
        (3, "b", 2),
        (4, "a", 5),
        (5, "b", 2),
        (6, "a", 1),
        (7, "b", None),
    ]
    assert merged(spark, current, changes) == Counter(expected)


def test_upsert_preserves_duplicate_and_null_key_rows_unless_replaced(spark):
    unchanged = [(1, "old", 1), (1, "new", 9), (None, "x", 1), (None, "x", 1)]
    result = merged(
        spark, [*unchanged, (2, "a", 1), (2, "b", 2)], [(1, "stale", 5), (2, "c", 5)]
    )
    assert result == Counter([*unchanged, (2, "c", 5)])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(current=VERSIONS, changes=VERSIONS)
def test_upsert_matches_applying_changes_sequentially(spark, current, changes):
    def get_version(row):
        return -1 if row[2] is None else row[2]

    expected = current
    for change in sorted(changes, key=lambda row: (get_version(row), row[1])):
        if all(
            get_version(row) <= get_version(change)
            for row in expected
            if row[0] == change[0]
        ):
            expected = [row for row in expected if row[0] != change[0]] + [change]
    assert merged(spark, current, changes) == Counter(expected)


def test_upsert_into_large_table_broadcasts_small_batch(spark):
    large_df = spark.range(10**12).selectExpr(
        "int(id) AS key", "string(id) AS value", "int(id) AS at"
    )
    plan = get_physical_plan(
        upsert(
            large_df, create_df(spark, ROW_SCHEMA, (1, "a", 1)), ["key"], [F.col("at")]
        )
    )
    assert "BroadcastHashJoin [struct(key" in plan
    assert "hashpartitioning(struct(key" not in plan


def test_refresh_by_key_applies_changes_and_is_idempotent(spark, warehouse):
    table = warehouse.derived("flat")
    table.overwrite(
        create_df(spark, "id int, note string", (1, None), (2, None), (3, "gone"))
    )
    current_df = create_df(spark, "id int, note string", (1, None), (2, ""), (4, None))
    expected_actions = {
        (1, None, "unchanged"),
        (2, "", "updated"),
        (3, "gone", "deleted"),
        (4, None, "inserted"),
    }
    assert (
        set(collect_multiset(refresh_by_key(table, current_df, ["id"])))
        == expected_actions
    )
    assert collect_multiset(table.read()) == collect_multiset(current_df)
    version = table.version
    assert collect_multiset(refresh_by_key(table, current_df, ["id"]), "action") == {
        ("unchanged",): 3
    }
    assert table.version == version
