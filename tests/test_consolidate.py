from collections import Counter

import pytest
from pyspark.sql.types import StringType

from tenantsync.operators.consolidate import has_usable_uuids, union_tenants
from tenantsync.sources.catalog import ColumnSpec, TableSpec
from tenantsync.sources.mapping import Target
from tests.helpers import collect_multiset, create_df, count_rows_read, values

ROW_SCHEMA = "tenant string, id string, note string"
CODES = TableSpec(
    "ref",
    "codes",
    (ColumnSpec("id", StringType(), is_uuid=True), ColumnSpec("note", StringType())),
)
ONE, TWO = "A" * 32, "B" * 32
LANDING_ROWS = [
    *(("a", ONE, "x"), ("a", ONE.lower(), "x"), ("a", TWO, None), ("a", "short", "x")),
    *(("b", ONE, "y"), ("b", f"-{TWO}-", None), ("b", None, None), ("b", "", "y")),
]


@pytest.fixture
def consolidated(spark, warehouse):
    table = warehouse.consolidated(Target("insight", "lookup"), CODES)
    table.refresh(create_df(spark, ROW_SCHEMA, *LANDING_ROWS))
    return table


def test_deduplicates_rows_with_binary_uuids_and_quarantines_malformed_rows(
    consolidated,
):
    assert collect_multiset(consolidated.read_as_text()) == {
        (ONE, "x"): 1,
        (ONE, "y"): 1,
        (TWO, None): 1,
        (None, None): 1,
    }
    assert values(consolidated.read(), "id")[0] == b"\xaa" * 16
    assert collect_multiset(consolidated.quarantine.read()) == {
        ("a", "short", "x"): 1,
        ("b", "", "y"): 1,
    }
    assert consolidated.rows.path.endswith("/insight/lookup/codes")


@pytest.mark.parametrize(
    ("tenants", "expected"),
    [
        (["a"], {(ONE, "x"): 2, (TWO, None): 1}),
        (["a", "without_rows"], {(ONE, "x"): 1, (TWO, None): 1}),
        ([], {}),
    ],
)
def test_keeps_duplicates_only_for_single_tenant_list(
    spark, consolidated, tenants, expected
):
    consolidated.refresh(create_df(spark, ROW_SCHEMA, *LANDING_ROWS), tenants)
    assert collect_multiset(consolidated.read_as_text()) == expected


@pytest.mark.parametrize(
    ("second_id", "quarantined", "reads"), [(TWO, [], 102), ("short", ["short"], 104)]
)
def test_only_tenants_with_malformed_uuids_are_read_twice(
    spark, warehouse, second_id, quarantined, reads
):
    landing = warehouse.landing(CODES)
    consolidated = warehouse.consolidated(Target("insight", "lookup"), CODES)
    landing.append(
        create_df(
            spark,
            ROW_SCHEMA,
            *[("a", ONE, "x")] * 100,
            ("b", ONE, "x"),
            ("b", second_id, "x"),
        )
    )
    assert count_rows_read(spark, lambda: consolidated.follow(landing)) == reads
    assert values(consolidated.quarantine.read(), "id") == quarantined


@pytest.mark.parametrize(
    ("usable", "malformed"),
    [
        ([], []),
        ([], [("a", "short", "x")] * 2),
        ([("a", None, None)], [(None, "short", "x"), ("", "", None)]),
    ],
    ids=["no rows", "only malformed rows", "no tenant"],
)
def test_refresh_overwrites_quarantine_for_edge_case_inputs(
    spark, consolidated, usable, malformed
):
    consolidated.refresh(create_df(spark, ROW_SCHEMA, *usable, *malformed))
    assert collect_multiset(consolidated.quarantine.read()) == Counter(malformed)
    assert consolidated.read().count() == len(usable)


def test_union_tenants_rejects_malformed_uuids_and_empty_tenant_list(spark):
    with pytest.raises(Exception, match="malformed UUID"):
        union_tenants(create_df(spark, ROW_SCHEMA, *LANDING_ROWS), ["id"]).collect()
    with pytest.raises(ValueError, match="no tenants"):
        union_tenants(create_df(spark, ROW_SCHEMA, *LANDING_ROWS), tenants=[])


def test_extend_with_existing_rows_is_idempotent(spark, consolidated):
    before = collect_multiset(consolidated.read()), collect_multiset(
        consolidated.quarantine.read()
    )
    consolidated.extend(create_df(spark, ROW_SCHEMA, *LANDING_ROWS))
    assert (
        collect_multiset(consolidated.read()),
        collect_multiset(consolidated.quarantine.read()),
    ) == before


@pytest.mark.parametrize("tenants", [["a"], ["a", "b"]])
def test_incremental_sync_rewrites_only_when_landing_rows_are_replaced(
    spark, warehouse, consolidated, tenants
):
    def sync_and_verify():
        consolidated.follow(landing, tenants)
        valid_df = landing.read().filter(has_usable_uuids(["id"]))
        assert collect_multiset(consolidated.read()) == collect_multiset(
            union_tenants(valid_df, ["id"], tenants)
        )
        return set(consolidated.rows.parts())

    landing = warehouse.landing(CODES)
    landing.append(create_df(spark, ROW_SCHEMA, *LANDING_ROWS))
    initial_parts = sync_and_verify()
    landing.append(create_df(spark, ROW_SCHEMA, ("unlisted", ONE, "z")))
    assert sync_and_verify() == initial_parts
    landing.append(
        create_df(
            spark, ROW_SCHEMA, ("a", ONE, "x"), ("a", ONE, "new"), ("a", "bad", None)
        )
    )
    assert sync_and_verify() > initial_parts
    assert "bad" in values(consolidated.quarantine.read(), "id")
    landing.replace(create_df(spark, ROW_SCHEMA, ("a", TWO, "only")))
    assert sync_and_verify().isdisjoint(initial_parts)
    tenants = [*tenants, "unlisted"]
    sync_and_verify()


def test_refresh_by_changes_applies_inserts_and_deletes_to_match_new_union(
    spark, consolidated
):
    landing_df = create_df(
        spark,
        ROW_SCHEMA,
        ("b", ONE, "x"),
        ("b", None, None),
        ("c", TWO, "new"),
        ("d", TWO, "new"),
    )
    assert values(consolidated.refresh_by_changes(landing_df), "change") == [
        "delete",
        "delete",
        "insert",
    ]
    assert collect_multiset(consolidated.read_as_text()) == {
        (ONE, "x"): 1,
        (None, None): 1,
        (TWO, "new"): 1,
    }
    assert consolidated.refresh_by_changes(landing_df).isEmpty()


def test_retract_keeps_rows_shared_with_other_tenants(spark, consolidated):
    consolidated.retract(create_df(spark, ROW_SCHEMA, *LANDING_ROWS), "b")
    assert collect_multiset(consolidated.read_as_text()) == {
        (ONE, "x"): 1,
        (TWO, None): 1,
    }
    assert values(consolidated.quarantine.read(), "tenant") == ["a"]


def test_unions_tenants_by_column_name_across_schema_versions(
    spark, warehouse, consolidated
):
    landing = warehouse.landing(CODES)
    landing.replace(
        create_df(spark, "note string, id string, tenant string", ("x", ONE, "a"))
    )
    landing.replace(create_df(spark, "tenant string, id string", ("b", TWO)))
    consolidated.refresh(landing.read())
    assert collect_multiset(consolidated.read_as_text()) == {
        (ONE, "x"): 1,
        (TWO, None): 1,
    }
    consolidated.refresh(landing.read(["b"]))
    assert collect_multiset(consolidated.read_as_text()) == {(TWO, None): 1}
