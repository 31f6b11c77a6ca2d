"""Test history, cursor, quality and consolidation reports against hand-computed results.

All names and provider numbers are synthetic.
"""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from tenantsync.operators import (
    consolidate,
    cursors,
    history,
    matching,
    physicians,
    quality,
)
from tenantsync.operators.forecast import compute_daily_volumes
from tenantsync.operators.merge import compute_daily_merge_outcomes
from tenantsync.operators.reconcile import compare_rows
from tenantsync.sources.mapping import Assignment, Target
from tests.helpers import collect_multiset, day, create_df, get_physical_plan
from tests.shop import (
    CLICK_SCHEMA,
    CLICKS,
    COLOUR_SCHEMA,
    COLOURS,
    ORDER_SCHEMA,
    ORDERS,
)

VERSIONS = [
    *(("a", 1, "new", day(1)), ("a", 1, "new", day(1)), ("a", 1, "new", day(2))),
    *(("a", 1, None, day(3)), ("a", 1, "new", day(4)), ("b", 1, "undated", None)),
]
STORED_COLOURS = [
    *(
        ("a", 1, "red"),
        ("a", 1, "red"),
        ("a", 1, "red"),
        ("b", 1, "rose"),
        ("c", 1, "rose"),
    ),
    *(("a", 2, None), ("b", 2, "blue"), ("c", 3, "green")),
]
PHYSICIAN_SCHEMA = ", ".join(
    f"{name} string"
    for name in "tenant id ehr_id npi facility_id last_name first_name middle_name".split()
)
FACILITY_SCHEMA = "tenant string, id string, code string, description string"


def assert_rows_equal(actual_df, *expected):
    assert collect_multiset(actual_df) == Counter(expected)


def test_scd2_starts_new_period_only_when_tracked_values_change(spark):
    assert_rows_equal(
        history.build_scd2_history(
            create_df(spark, ORDER_SCHEMA, *VERSIONS), ORDERS, ["note"]
        ),
        ("a", 1, 1, "new", day(1), day(3), False),
        ("a", 1, 2, None, day(3), day(4), False),
        ("a", 1, 3, "new", day(4), None, True),
    )


def test_column_changes_include_null_transitions_and_exclude_first_versions(spark):
    changes_df = history.get_column_changes(
        create_df(spark, ORDER_SCHEMA, *VERSIONS), ORDERS, ["note"]
    )
    assert_rows_equal(
        changes_df,
        ("a", 1, day(3), "note", "new", None),
        ("a", 1, day(4), "note", None, "new"),
    )


def test_as_of_join_treats_version_start_as_inclusive(spark):
    lookups = [
        ("a", 1, day(0)),
        ("a", 1, day(1)),
        ("a", 1, day(3.5)),
        ("a", 1, None),
        ("b", 1, day(9)),
    ]
    clicks_df = create_df(spark, CLICK_SCHEMA, *lookups)
    versions_df = create_df(spark, ORDER_SCHEMA, *VERSIONS)
    expected_versions = [
        (None, None),
        ("new", day(1)),
        (None, day(3)),
        (None, None),
        (None, None),
    ]
    joined_df = history.join_as_of(
        clicks_df, versions_df, ORDERS, ["id"], "created_at", ["note", "updated_at"]
    )
    assert_rows_equal(
        joined_df, *(row + version for row, version in zip(lookups, expected_versions))
    )


def test_backlog_counts_rows_strictly_after_watermark(spark):
    report_df = cursors.backlog(
        create_df(spark, ORDER_SCHEMA, *VERSIONS), ORDERS, {"a": day(2)}, day(5)
    )
    assert_rows_equal(
        report_df, ("a", day(2), 2, 1, day(3), 48), ("b", None, 1, 1, None, None)
    )


def test_cursor_hazards_count_null_future_at_watermark_and_tied_values(spark):
    report_df = cursors.cursor_hazards(
        create_df(spark, ORDER_SCHEMA, *VERSIONS), ORDERS, {"a": day(2)}, day(3)
    )
    assert_rows_equal(report_df, ("a", 5, 0, 2, 1, 0, 2), ("b", 1, 1, 0, 0, 0, 0))


def test_row_is_missed_when_watermark_passes_it_before_commit(spark):
    missed = [("a", 3, day(1.5), day(2)), ("a", 4, None, day(2))]
    loaded = [
        ("a", 1, day(1.5), day(1.5)),
        ("a", 2, day(1), day(1.75)),
        ("a", 5, day(1.75), day(2)),
    ]
    df = create_df(
        spark, f"{CLICK_SCHEMA}, committed_at timestamp_ntz", *missed, *loaded
    )
    assert_rows_equal(
        cursors.find_missed_late_commits(df, CLICKS, "committed_at"),
        *((*row, day(1.5)) for row in missed),
    )


def test_finds_id_gaps_per_tenant_and_across_blocks(spark):
    rows = [
        ("a", 1, day(1)),
        ("a", 1023, day(2)),
        ("a", 1024, day(3)),
        ("a", 1026, day(4)),
        ("b", 5, day(5)),
    ]
    gaps_df = cursors.find_id_gaps(create_df(spark, CLICK_SCHEMA, *rows), "id")
    assert_rows_equal(
        gaps_df, ("a", 2, 1022, day(1), day(2)), ("a", 1025, 1025, day(3), day(4))
    )


def test_candidate_key_must_be_non_null_and_unique(spark):
    df = create_df(
        spark, COLOUR_SCHEMA, ("a", 1, "red"), ("b", 1, "red"), ("b", 2, None)
    )
    assert_rows_equal(
        quality.check_keys(df, [["id"], ["tenant", "id"], ["tenant", "note"]]),
        ("id", 3, 0, 2, 1, 1, False),
        ("tenant,id", 3, 0, 3, 0, 0, True),
        ("tenant,note", 3, 1, 2, 0, 0, False),
    )


def test_orphan_check_ignores_parents_from_other_tenants(spark):
    children_df = create_df(
        spark, "tenant string, parent int", ("a", 1), ("b", 1), ("b", 1), ("b", None)
    )
    assert_rows_equal(
        quality.orphans(
            children_df, "parent", create_df(spark, COLOUR_SCHEMA, ("a", 1, "red"))
        ),
        ("b", "1", 2),
    )


def test_uuids_are_counted_by_format(spark):
    valid_uuid = "123e4567-e89b-12d3-a456-426614174000"
    variants = (
        None,
        valid_uuid,
        valid_uuid.upper(),
        valid_uuid.replace("-", ""),
        "",
        f" {valid_uuid}",
        valid_uuid[1:],
    )
    df = create_df(
        spark, "tenant string, id string", *(("a", text) for text in variants)
    )
    assert_rows_equal(quality.profile_uuid_formats(df, ["id"]), ("id", "a", 1, 1, 2, 3))


def test_flags_future_and_sentinel_birth_dates(spark):
    birth_dates = [
        None,
        date(2024, 1, 1),
        date(2100, 1, 1),
        date(2100, 1, 2),
        date(1900, 1, 1),
    ]
    assert_rows_equal(
        quality.find_suspect_birth_dates(
            create_df(spark, "id int, dob date", *enumerate(birth_dates)),
            ["id"],
            date(2024, 1, 1),
        ),
        (2, "future", "2100-01-01", "2100-01-01"),
        (3, "replaced", "2100-01-02", "1900-01-01"),
        (4, "sentinel", "1900-01-01", "1900-01-01"),
    )


def test_text_profile_counts_only_strict_format_matches(spark):
    texts = (None, "", "-7", "-7", " 7", "2024-01-01", "true", "TRUE")
    df = create_df(
        spark, "tenant string, note string", *(("a", text) for text in texts)
    )
    assert_rows_equal(
        quality.profile_text(df, ["note"]), ("a", "note", 8, 1, 1, 6, 10, 2, 1, 1)
    )


def test_reports_tenants_missing_from_mapping(spark):
    assignment = Assignment(COLOURS, ["a", "b"], ["a", "c"], Target("insight", "sales"))
    gaps_df = quality.find_mapping_gaps(
        create_df(spark, COLOUR_SCHEMA, *STORED_COLOURS), assignment
    )
    assert_rows_equal(
        gaps_df,
        ("sales", "colours", "b", "not_consolidated", 2),
        ("sales", "colours", "c", "not_landed", 2),
    )


def test_daily_merge_outcomes_count_inserted_updated_and_stale_keys(spark):
    arrivals = [
        (1, 5, day(1)),
        (1, 4, day(1)),
        (1, 5, day(2)),
        (2, None, day(2)),
        (1, 3, day(3)),
        (2, 1, day(3)),
    ]
    df = create_df(
        spark,
        "tenant string, id int, version int, at timestamp_ntz",
        *(("a", *row) for row in arrivals),
    )
    outcomes_df = compute_daily_merge_outcomes(
        df, ["tenant", "id"], [F.col("version")], "at"
    )
    expected = [(2, 1, 0, 0), (2, 1, 0, 1), (2, 0, 1, 1)]
    assert_rows_equal(
        outcomes_df,
        *(
            ("a", day(day_number).date(), *counts)
            for day_number, counts in enumerate(expected, 1)
        ),
    )


def test_reconciliation_classifies_each_mismatch_type(spark):
    source_df = create_df(
        spark,
        ORDER_SCHEMA,
        *(("a", order_id, "x", day(order_id)) for order_id in (1, 2, 3, 4)),
    )
    landed_rows = [
        ("1", "x", day(1)),
        ("2", None, day(2)),
        ("3", "x", day(3)),
        ("3", "x", day(3)),
        ("5", "x", None),
    ]
    landed_df = create_df(
        spark,
        ORDER_SCHEMA.replace("id int", "id string"),
        *(("a", *row) for row in landed_rows),
    )
    assert_rows_equal(
        compare_rows(source_df, landed_df, ORDERS, {"a": day(3)}),
        ("a", "2", "different", "note", False),
        ("a", "3", "duplicated", None, False),
        ("a", "4", "missing", None, True),
        ("a", "5", "deleted", None, False),
    )


def test_lineage_counts_tenants_and_copies_separately(spark):
    lineage_df = consolidate.with_lineage(
        create_df(spark, COLOUR_SCHEMA, *STORED_COLOURS[:5])
    )
    assert_rows_equal(lineage_df, (1, "red", "a", 1, 3), (1, "rose", "b|c", 2, 2))


def test_majority_vote_counts_each_tenant_once_and_prefers_non_null_on_tie(spark):
    resolved_df = consolidate.resolve_by_majority(
        create_df(spark, COLOUR_SCHEMA, *STORED_COLOURS), "id"
    )
    assert_rows_equal(
        resolved_df, (1, "rose", 2, 3), (2, "blue", 1, 2), (3, "green", 1, 1)
    )


def test_null_conflicts_with_non_null_value(spark):
    conflicts_df = consolidate.find_key_conflicts(
        create_df(spark, COLOUR_SCHEMA, *STORED_COLOURS), "id"
    )
    assert_rows_equal(conflicts_df, (1, 2, 3, "note"), (2, 2, 2, "note"))


def test_flags_every_issue_in_physician_record(spark):
    records = [
        ("a", "1", "e", "1111111111", "f", "Doe", "Sam", None),
        ("a", "2", "e", "0000000000", None, " ", "Sam", None),
        ("b", "3", "e", "1111111111", "f", "Doe", "Sam", None),
    ]
    facilities_df = create_df(spark, FACILITY_SCHEMA, ("a", "f", "W", "Ward"))
    flagged_df = physicians.flag_record_issues(
        create_df(spark, PHYSICIAN_SCHEMA, *records), facilities_df
    )
    assert_rows_equal(
        flagged_df.select("id", "facility_code", "problems"),
        ("1", "W", "shared_ehr_id"),
        ("2", None, "no_facility,bad_npi,no_name,shared_ehr_id"),
        ("3", None, "unknown_facility"),
    )


def test_identity_groups_link_transitively_by_npi_and_ehr_id(spark):
    npi_1, npi_2 = "1111111111", "2222222222"
    linked = [
        ("a", "1", None, npi_1),
        ("b", "2", "e", npi_1),
        ("b", "3", "e", npi_2),
        ("c", "4", "", npi_2),
    ]
    unlinked = [("c", "5", "e", None), ("c", "6", "", "0000000000")]
    groups_df = physicians.build_identity_groups(
        create_df(
            spark, PHYSICIAN_SCHEMA, *((*row, *[None] * 4) for row in linked + unlinked)
        )
    )
    assert_rows_equal(
        groups_df,
        *((*row[:2], "a", "1", 4, 3) for row in linked),
        *((*row[:2] * 2, 1, 1) for row in unlinked),
    )


def test_facility_join_uses_facility_description_and_does_not_require_tenant(spark):
    records_df = create_df(
        spark,
        "site string, code string, description string",
        ("f", "own code", "own text"),
    )
    facilities_df = create_df(spark, FACILITY_SCHEMA, (None, "f", "W", "Ward")).drop(
        "tenant"
    )
    joined_df = physicians.with_facility(records_df, facilities_df, {"site": "id"})
    assert_rows_equal(
        joined_df.select("facility_code", "facility_description"), ("W", "Ward")
    )


def test_blocking_pairs_same_name_records_and_splits_large_blocks_by_facility(spark):
    def get_candidate_pairs(physician_count):
        records = [
            ("a", str(n), None, f"{n + 1:010}", f"ward {n}", "Doe", "Sam", None)
            for n in range(physician_count)
        ]
        known_df = create_df(spark, PHYSICIAN_SCHEMA, *records)
        return {
            (int(row.id), int(row.candidate) - 1)
            for row in build_features(known_df).collect()
        }

    def build_features(known_df):
        return matching.build_candidate_features(
            known_df.drop("npi"), matching.build_blocking_index(known_df)
        )

    assert get_candidate_pairs(2) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert get_candidate_pairs(40) == {(n, n) for n in range(40)}


def test_daily_volumes_push_down_date_filter(spark, awkward_dir):
    df = spark.read.parquet(f"{awkward_dir}/observation.parquet")
    volumes_df = compute_daily_volumes(
        df, ["id"], "created_at", date(2024, 1, 1), date(2024, 1, 31)
    )
    assert "GreaterThanOrEqual(created_at,2024-01-01" in get_physical_plan(volumes_df)
