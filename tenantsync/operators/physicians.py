"""Physician record flattening, validation and entity resolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.text import is_valid_npi, concat_matching_names
from tenantsync.operators.columns import ColumnMapping, apply_mapping
from tenantsync.operators.graph import connected_components
from tenantsync.operators.joins import join_by_key, join_dimension
from tenantsync.runtime import materialize

PHYSICIAN_KEY = (TENANT, "id")
FACILITY_LINK = {TENANT: TENANT, "facility_id": "id"}

# The columns of the flat physician table, in order. All are strings.
FLAT_COLUMNS = (
    "ehr_id",
    "npi",
    "facility_description",
    "last_name",
    "middle_name",
    "facility_code",
    "first_name",
)
FLAT_MAPPING = [ColumnMapping(name, "string", name, "string") for name in FLAT_COLUMNS]
KEYED_FLAT_MAPPING = [
    *(ColumnMapping(name, "string", name, "string") for name in PHYSICIAN_KEY),
    *FLAT_MAPPING,
]


def with_facility(
    physicians: DataFrame,
    facilities: DataFrame,
    on: Mapping[str, str] = FACILITY_LINK,
    how: str = "inner",
) -> DataFrame:
    """Join physicians to facilities, adding only ``facility_code``, ``facility_description`` and ``has_facility``.

    ``on`` maps physician join columns to facility join columns.
    """
    added_columns = {
        "facility_code": F.col("code"),
        "facility_description": F.col("description"),
        "has_facility": F.lit(True),
    }
    join_keys = {f"_facility_{name}": F.col(name) for name in on.values()}
    lookup_df = facilities.select(
        *(column.alias(name) for name, column in (join_keys | added_columns).items())
    )
    return join_dimension(
        physicians.drop(*added_columns),
        lookup_df,
        dict(zip(on, join_keys, strict=True)),
        how,
    ).drop(*join_keys)


def build_keyed_flat_rows(physicians: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return a flat row for each physician with a matching facility, with the physician key columns first."""
    return apply_mapping(with_facility(physicians, facilities), KEYED_FLAT_MAPPING)


def flag_record_issues(physicians: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return every physician with their facility, if any, and the data quality issues affecting their flat row."""
    by_ehr_id = physicians.filter("ehr_id <> ''").groupBy(TENANT, "ehr_id")
    duplicate_ehr_ids = by_ehr_id.agg(F.count("*").alias("sharers")).filter(
        "sharers > 1"
    )
    joined_df = with_facility(
        join_by_key(physicians, duplicate_ehr_ids, [TENANT, "ehr_id"]),
        facilities,
        how="left",
    )
    issue_conditions = {
        "no_facility": F.expr("facility_id IS NULL"),
        "unknown_facility": F.expr("facility_id IS NOT NULL AND has_facility IS NULL"),
        "bad_npi": ~is_valid_npi(F.col("npi")),
        "no_name": F.expr(
            "(trim(last_name) <> '' AND trim(first_name) <> '') IS NOT TRUE"
        ),
        "shared_ehr_id": F.expr("sharers IS NOT NULL"),
    }
    return joined_df.select(
        *PHYSICIAN_KEY,
        "npi",
        "facility_id",
        "facility_code",
        "facility_description",
        concat_matching_names(issue_conditions).alias("problems"),
    )


def build_identity_groups(physicians: DataFrame) -> DataFrame:
    """Group records that are transitively linked by a valid NPI, or by an ``ehr_id`` within a tenant.

    Avoids pairwise record comparison. The graph has one node per NPI, with edges only between NPIs that share an
    ``ehr_id``, so it is far smaller than the table. Each group is identified by its minimum record key.
    """
    ehr_key = [TENANT, "ehr_id"]
    records = physicians.select(
        *PHYSICIAN_KEY,
        F.expr("nullif(ehr_id, '') AS ehr_id"),
        F.when(is_valid_npi(F.col("npi")), F.col("npi")).cast("bigint").alias("npi"),
    )
    min_npis = records.dropna().groupBy(*ehr_key).agg(F.min("npi").alias("anchor"))
    with_min_npi = join_by_key(records, min_npis, ehr_key)
    components = connected_components(with_min_npi.select("npi", "anchor"))
    with_component = join_by_key(
        with_min_npi.withColumn("node", F.coalesce("npi", "anchor")),
        components,
        ["node"],
    )
    person_key_sql = f"""
        CASE WHEN node IS NOT NULL THEN array('npi', CAST(coalesce(component, node) AS STRING))
             WHEN ehr_id IS NOT NULL THEN array('ehr_id', {TENANT}, ehr_id)
             ELSE array('record', {TENANT}, id) END AS person
    """
    members = materialize(
        with_component.selectExpr(*PHYSICIAN_KEY, person_key_sql), "persons"
    )
    groups = members.groupBy("person").agg(
        F.expr(f"min(struct({TENANT} AS group_tenant, id AS group_id)) AS least"),
        F.count("*").alias("group_size"),
        F.count_distinct(TENANT).alias("group_tenants"),
    )
    with_group = join_by_key(members, groups, ["person"], "inner")
    return with_group.select(*PHYSICIAN_KEY, "least.*", "group_size", "group_tenants")
